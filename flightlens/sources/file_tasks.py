"""Low-level file I/O that runs on executors: list, unzip, read headers, write and move.

Spark's built-in file sources cannot open ZIP archives, and they skip empty files and names that
start with ``_`` or ``.``, all of which ingestion must account for. Each task takes rows of file
metadata and yields plain dicts. Files are streamed, so they do not need to fit in memory.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import sys
import uuid
import zipfile
from collections import deque
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Rows = Iterator[dict]

# A row holds at most about one block of text, so these two settings bound per-task memory.
BLOCK_BYTES = 256 << 10
BATCH_ROWS = 128

FOLDERS_PER_WALK = 64

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_URI = re.compile(r"(?s)([a-z0-9+.-]+):(?://([^/]*))?(/.*)")
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def map_partitions_in_arrow(
    rows: DataFrame, map_fn: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each partition's rows and return its output to Spark in Arrow batches."""

    def process_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        output = map_fn(row for pdf in pdfs for row in pdf.to_dict("records"))
        while batch := list(itertools.islice(output, BATCH_ROWS)):
            yield pd.DataFrame(batch)

    return rows.mapInPandas(process_partition, schema)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    root_uri = f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _connections[root_uri]
    return filesystem, base_path.rstrip("/") + path


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task must be retried."""


class _StorageReader(io.RawIOBase):
    """A seekable reader that raises ``StorageError`` to tell read failures from corrupt data."""

    def __init__(self, uri: str):
        filesystem, path = locate(uri)
        self._file = filesystem.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile seeks before the start of short archives and expects an OSError.
            raise OSError(str(error)) from error

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        if hasattr(self, "_file"):
            self._file.close()
        super().close()


def open_file(uri: str) -> BinaryIO:
    """Open a file as a buffered, seekable binary stream."""
    return io.BufferedReader(_StorageReader(uri), 64 << 10)


def write_file(uri: str, content: BinaryIO) -> dict:
    """Write a stream to ``uri`` and return its ``size_bytes`` and ``sha256``.

    A temporary file is renamed on completion, so a failed task leaves no partial file at ``uri``.
    """
    filesystem, path = locate(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    size, digest = 0, hashlib.sha256()
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        while chunk := content.read(BLOCK_BYTES):
            size += output.write(chunk)
            digest.update(chunk)
    filesystem.move(temp_path, path)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def list_entries(folders: Rows, name_regex: str, want_files: bool) -> Rows:
    """Yield folder entries matching ``name_regex``: files if ``want_files``, else subfolders."""
    for folder in folders:
        for entry in _list_entries(folder["uri"]):
            name = entry["uri"].rpartition("/")[2]
            if entry["is_file"] == want_files and re.match(name_regex, name):
                yield entry


def walk_folders(folders: Rows) -> Rows:
    """Run a bounded breadth-first walk of each folder, yielding files, then unvisited folders."""
    for folder in folders:
        queue = deque([folder])
        for _ in range(FOLDERS_PER_WALK):
            for entry in _list_entries(queue.popleft()["uri"]) if queue else ():
                if entry["is_file"]:
                    yield entry
                else:
                    queue.append(entry)
        yield from queue


def move_files(moves: Rows) -> Rows:
    """Move each ``uri`` to its ``target``, unless the source is missing or the target exists."""
    for move in moves:
        filesystem, source = locate(move["uri"])
        _, target = locate(move["target"])
        source_exists, target_exists = (
            entry.type != fs.FileType.NotFound
            for entry in filesystem.get_file_info([source, target])
        )
        if source_exists and not target_exists:
            filesystem.create_dir(target.rpartition("/")[0])
            filesystem.move(source, target)
        yield {"uri": move["uri"], "blocked": source_exists and target_exists}


def file_away(moves: Rows) -> Rows:
    """Move each ``uri`` to ``folder``/``name``, using a numbered subfolder on a name collision.

    A missing source is assumed to have been moved by a failed task attempt, so the last existing
    candidate path is reported as its target.
    """
    for move in moves:
        filesystem, source = locate(move["uri"])
        target_uri = candidate_uri = f"{move['folder']}/{move['name']}"
        for number in itertools.count(2):
            if not _exists(candidate_uri):
                break
            target_uri = candidate_uri
            candidate_uri = f"{move['folder']}/{number}/{move['name']}"
        if _exists(move["uri"]):
            target_uri, (_, target) = candidate_uri, locate(candidate_uri)
            filesystem.create_dir(target.rpartition("/")[0])
            filesystem.move(source, target)
        yield {"uri": move["uri"], "target": target_uri}


def read_headers(files: Rows) -> Rows:
    """Add each file's ``header`` and its line number, ``header_lines``, without reading records."""
    for file in files:
        with open_file(file["uri"]) as stream:
            header, header_lines = _read_header(stream)
        yield {**file, "header": header, "header_lines": header_lines}


def read_blocks(files: Rows) -> Rows:
    """Yield one row per block of lines, with the file's metadata, ``block_no`` and ``text``.

    The first block holds empty placeholder lines for the header and any empty lines before it.
    """
    for file in files:
        with open_file(file["uri"]) as stream:
            blocks = itertools.chain(
                [b"\n" * _read_header(stream)[1]], _iter_blocks(stream)
            )
            for block_no, text in enumerate(blocks):
                yield {**file, "block_no": block_no, "text": text}


def inspect_archives(archives: Rows) -> Rows:
    """Verify each archive's checksums and add its CSV ``members`` metadata (null if corrupt)."""
    for archive in archives:
        with open_file(archive["uri"]) as stream:
            try:
                members = list(_describe_members(zipfile.ZipFile(stream)))
            except (StorageError, MemoryError):
                raise
            except Exception:
                # Corrupt data can raise almost any exception type, depending on the codec.
                members = None
        yield {**archive, "members": members}


def read_members(members: Rows, numbered: bool) -> Rows:
    """Yield each member's lines in blocks, tracking each block's record offset if ``numbered``."""
    for member, stream in _open_members(members):
        _read_header(stream)
        record_offset = 0
        for block_no, text in enumerate(_iter_blocks(stream)):
            yield {
                **member,
                "block_no": block_no,
                "records_before": record_offset,
                "text": text,
            }
            record_offset += count_records(text) if numbered else 0


def unpack_members(members: Rows) -> Rows:
    """Extract each member to its ``target``."""
    for member, stream in _open_members(members):
        metadata = {name: member[name] for name in ("archive_path", "member", "target")}
        yield {**metadata, **write_file(member["target"], stream)}


def count_records(text: bytes) -> int:
    """Count the non-empty lines in a block."""
    data = np.frombuffer(text, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n"))
    lengths = np.diff(line_ends, prepend=-1) - 1
    is_empty = (lengths == 0) | (lengths == 1) & (data[line_ends - 1] == ord("\r"))
    return (
        len(line_ends) - int(is_empty.sum()) + (not text.endswith(b"\n") and bool(text))
    )


def _list_entries(folder: str) -> Rows:
    filesystem, path = locate(folder)
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            yield {
                "uri": f"{folder}/{entry.base_name}",
                "is_file": entry.is_file,
                "size_bytes": entry.size or 0,
                "modified_micros": (entry.mtime_ns or 0) // 1000,
            }


def _exists(uri: str) -> bool:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def _describe_members(archive: zipfile.ZipFile) -> Rows:
    for member_no, entry in enumerate(archive.infolist()):
        with archive.open(entry) as stream:
            if not entry.filename.endswith(".csv"):
                while stream.read(BLOCK_BYTES):
                    pass
                continue
            header, _ = _read_header(stream)
            record_count = sum(map(count_records, _iter_blocks(stream)))
        yield {
            "member_no": member_no,
            "member": entry.filename,
            "size_bytes": entry.file_size,
            "header": header,
            "records": record_count,
        }


def _open_members(members: Rows) -> Iterator[tuple[dict, BinaryIO]]:
    for uri, group in itertools.groupby(members, key=lambda member: member["uri"]):
        with open_file(uri) as file, zipfile.ZipFile(file) as archive:
            for member in group:
                with archive.open(archive.infolist()[member["member_no"]]) as stream:
                    yield member, stream


def _read_header(stream: BinaryIO) -> tuple[str | None, int]:
    """Return the first non-empty line and the number of lines read, including that line."""
    line = stream.readline().removeprefix(_BYTE_ORDER_MARK)
    line_count = 1
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
        line_count = line_count + 1
    header = line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace")
    return header or None, line_count


def _iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the rest of the stream in blocks aligned to line boundaries."""
    while text := stream.read(BLOCK_BYTES):
        yield text if text.endswith(b"\n") else text + stream.readline()
