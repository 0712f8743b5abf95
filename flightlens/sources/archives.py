"""Read zipped CSV files on the executors without extracting them to storage.

Reading takes two passes. ``inspect_archives`` verifies checksums and collects member metadata, so
an archive is accepted or rejected as a whole before any of its records are used. ``read_members``
then streams the accepted members. Decompressing twice is far cheaper than persisting the text
between passes. Python handles only decompression; Spark splits and parses the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import csv_text
from flightlens.operators.distribution import (
    core_count,
    repartition_by_size,
    task_count,
)
from flightlens.schemas import RAW_COLUMNS
from flightlens.scratch import checkpoint
from flightlens.sources import file_tasks
from flightlens.sources.csv_records import parse_records, with_layout
from flightlens.sources.listing import list_files

LARGE_MEMBER_BYTES = 2 << 20

# Surrogate key for a member, unique within one inspection and much smaller than its path and name.
MEMBER_KEY = ("archive_no", "member_no")

_MEMBER_FIELDS = "member_no: int, member: string, size_bytes: bigint, header: string, records: bigint"
_INSPECTED_SCHEMA = (
    f"archive_path string, uri string, members array<struct<{_MEMBER_FIELDS}>>"
)
_BLOCK_SCHEMA = "block_no bigint, records_before bigint, text binary"
_UNPACKED_SCHEMA = "archive_path string, member string, target string, size_bytes bigint, sha256 string"


def read_zipped_csv(
    spark: SparkSession,
    root: str,
    pattern: str = "**.zip",
    columns: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Read matching archives as ``archive_path``, ``member``, ``record_no`` and string columns.

    Members ending in ``.csv`` are read at any depth. Corrupt archives are skipped.
    """
    members = csv_members(inspect_archives(list_files(spark, root, pattern)))
    return read_members(members, ["archive_path", "member", "record_no"], columns)


def inspect_archives(
    files_df: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per archive with its CSV ``members`` (null if corrupt) and its ``fault``.

    ``fault`` is ``corrupt``, ``no_csv``, ``bad_header`` or null. A header is invalid if any of
    ``required_columns`` is missing or duplicated.
    """
    archives_df = repartition_by_size(files_df).select(
        F.col("path").alias("archive_path"), "uri"
    )
    inspected_df = file_tasks.map_partitions_in_arrow(
        archives_df, file_tasks.inspect_archives, _INSPECTED_SCHEMA
    )
    new_cols = {
        "archive_no": F.monotonically_increasing_id(),
        "fault": _classify_fault(required_columns),
    }
    return checkpoint(inspected_df.withColumns(new_cols))


def csv_members(inspected_df: DataFrame) -> DataFrame:
    """Return one row per CSV member, excluding corrupt archives."""
    return inspected_df.select("archive_no", "archive_path", "uri", F.inline("members"))


def read_members(
    members: DataFrame, metadata_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read records with ``metadata_cols`` (member columns or ``record_no``) and ``columns``.

    Compressed streams are not splittable, so each member is decompressed by a single task. If a
    member is large relative to the per-core workload, its blocks are shuffled to parse in parallel.
    """
    max_fields = F.size(F.split("header", ","))
    aggs = (F.count("*"), F.sum("size_bytes"), F.max("size_bytes"), F.max(max_fields))
    count, total_bytes, max_bytes, max_width = members.agg(
        *map(F.zeroifnull, aggs)
    ).first()
    size_threshold = max(LARGE_MEMBER_BYTES, total_bytes // core_count(members) // 4)

    def decompress(df: DataFrame) -> DataFrame:
        read_fn = partial(
            file_tasks.read_members, numbered="record_no" in metadata_cols
        )
        schema = f"{df.schema.toDDL()}, {_BLOCK_SCHEMA}"
        return file_tasks.map_partitions_in_arrow(
            _repartition_members(df, (count, total_bytes)), read_fn, schema
        )

    blocks_df = decompress(members.filter(F.col("size_bytes") <= size_threshold))
    if max_bytes > size_threshold:
        large_df = decompress(members.filter(F.col("size_bytes") > size_threshold))
        num_partitions = task_count(members, count, total_bytes)
        blocks_df = blocks_df.unionByName(
            large_df.repartition(num_partitions, *MEMBER_KEY, "block_no")
        )
    non_empty_lines = F.array_remove(
        csv_text.split_lines(F.col("text").cast("string")), ""
    )
    lines_df = with_layout(blocks_df, columns).select(
        "*", F.posexplode(non_empty_lines).alias("place", "line")
    )
    numbered_df = lines_df.withColumn("record_no", F.expr("records_before + place + 1"))
    return parse_records(numbered_df, max(max_width, 0), metadata_cols, columns)


def unpack_members(members: DataFrame, target: Column) -> DataFrame:
    """Extract each member to its ``target`` URI and return its ``size_bytes`` and ``sha256``."""
    targets_df = _repartition_members(members.withColumn("target", target))
    return checkpoint(
        file_tasks.map_partitions_in_arrow(
            targets_df, file_tasks.unpack_members, _UNPACKED_SCHEMA
        )
    )


def _repartition_members(
    members: DataFrame, totals: tuple[int, int] | None = None
) -> DataFrame:
    """Repartition members by size and sort them so that a task opens each archive only once."""
    return repartition_by_size(members, totals=totals).sortWithinPartitions(
        "uri", "member_no"
    )


def _classify_fault(required_columns: Sequence[str]) -> Column:
    def has_valid_header(member: Column) -> Column:
        return csv_text.has_each_column_once(
            csv_text.parse_column_keys(member.header), required_columns
        )

    members = F.col("members")
    fault = F.when(members.isNull(), "corrupt").when(F.size(members) == 0, "no_csv")
    return (
        fault.when(~F.forall(members, has_valid_header), "bad_header")
        if required_columns
        else fault
    )
