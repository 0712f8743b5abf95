"""Hadoop file system utilities for managing folders and small metadata files, not table data."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder path on any Hadoop file system. The folder does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def child(self, relative_path: str) -> Folder:
        """Resolve a file or subfolder path relative to this folder."""
        child = copy.copy(self)
        child.uri = f"{self.uri.removesuffix('/')}/{relative_path}"
        child._path = self._hadoop_path(child.uri)
        return child

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def move_into(self, target: Folder) -> None:
        """Move this path to ``target``, merging contents if the target folder already exists.

        Existing files are never overwritten and missing sources are skipped, so an interrupted
        move is safe to retry.
        """
        if not self.exists():
            return
        if not target.exists():
            self._system.mkdirs(target._path.getParent())
            try:
                is_moved = self._system.rename(self._path, target._path)
            except Py4JJavaError:
                if self.exists():
                    raise
            else:
                if not is_moved and self.exists():
                    raise OSError(f"Could not move {self.uri} to {target.uri}")
        elif self.is_folder():
            for name in self.find("*"):
                self.child(name).move_into(target.child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a Hadoop glob."""
        statuses = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        ]

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._hadoop_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str) -> Folder:
        """Rename the folder within its parent, raising ``FileExistsError`` if the target exists."""
        parent, current_name = self.uri.rsplit("/", 1)
        target = Folder(self._spark, f"{parent}/{name}")
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {name}")
        # If a concurrent writer created the target after the check, Hadoop moves the folder *into* it.
        if target.find(escape_glob(current_name)):
            raise FileExistsError(target.uri)
        return target

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        child.create()
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique subfolder path and delete it when the context exits."""
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    @contextmanager
    def create_atomically(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and rename it to this path on success.

        Readers never see partial output. If the target exists at commit time, it is left unchanged
        and ``FileExistsError`` is raised.
        """
        parent, name = self.uri.rsplit("/", 1)
        with Folder(self._spark, f"{parent}/").temporary_child("_draft") as staging_dir:
            yield staging_dir
            staging_dir.rename(name)
