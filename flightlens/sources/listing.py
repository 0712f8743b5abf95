"""File listings as DataFrames.

A listing has one row per file: ``path`` (relative to the listed directory), ``size_bytes``
and ``modified_at``. Filesystem listings also include the ``uri`` used to read each file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.folders import Folder
from flightlens.functions import paths
from flightlens.operators.distribution import core_count, union_all
from flightlens.scratch import checkpoint
from flightlens.sources import file_tasks

_ENTRY_SCHEMA = "uri string, is_file boolean, size_bytes bigint, modified_micros bigint"


def list_files(spark: SparkSession, root: str, pattern: str = "**") -> DataFrame:
    """List files under ``root`` whose relative path matches ``pattern``. Timestamps are in UTC.

    The listing runs on executors, one glob level at a time. Empty files are included, and the
    result is empty if nothing matches. It is a snapshot, so files that arrive later never appear.
    """
    base_uri = Folder(spark, root).uri
    segments = pattern.split("/")
    start_uri = base_uri
    while len(segments) > 1 and not paths.has_wildcard(segments[0]):
        start_uri += "/" + segments.pop(0)

    folders = spark.range(1, numPartitions=1).select(F.lit(start_uri).alias("uri"))
    while len(segments) > 1 and "**" not in segments[0]:
        folders = _list_level(folders, segments.pop(0), want_files=False)
        folders = folders.repartition(core_count(folders))

    path = F.expr(f"substring(uri, {len(base_uri) + 2})")
    if "**" in segments[0]:
        files = _list_recursively(folders, path.rlike(paths.glob_to_regex(pattern)))
    else:
        files = checkpoint(_list_level(folders, segments[0], want_files=True))
    modified_at = F.expr(
        "timestampadd(MICROSECOND, modified_micros, TIMESTAMP_NTZ'1970-01-01')"
    )
    return files.select(
        path.alias("path"), "size_bytes", modified_at.alias("modified_at"), "uri"
    )


def list_stored_files(files: DataFrame, pattern: str = "**") -> DataFrame:
    """List matching files stored as rows of ``file_path``, ``modified_at`` and ``content``."""
    return files.filter(paths.matches_pattern("file_path", pattern)).select(
        F.col("file_path").alias("path"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
    )


def exclude_processed_files(
    listing: DataFrame, processed_paths: DataFrame
) -> DataFrame:
    """Drop files whose path appears in the single-column DataFrame ``processed_paths``."""
    return listing.join(processed_paths.toDF("path"), "path", "left_anti")


def build_manifest(
    listing: DataFrame, extensions: Sequence[str] = ("csv",)
) -> DataFrame:
    """Return name, size and modification minute of files matching ``extensions`` (case-sensitive)."""
    modified_at = F.col("modified_at")
    modified_minute = F.make_timestamp_ntz(
        *(
            extract(modified_at)
            for extract in (F.year, F.month, F.day, F.hour, F.minute)
        ),
        F.lit(0),
    )
    return listing.select(
        F.col("path").alias("file_path"),
        paths.file_name("path").alias("file_name"),
        paths.extension("path").alias("extension"),
        "size_bytes",
        modified_minute.alias("modified_minute"),
    ).filter(F.col("extension").isin(*extensions))


def _list_level(folders: DataFrame, pattern: str, want_files: bool) -> DataFrame:
    name_regex = paths.glob_to_regex(pattern)
    task = partial(
        file_tasks.list_entries, name_regex=name_regex, want_files=want_files
    )
    return file_tasks.map_partitions_in_arrow(
        folders.select("uri"), task, _ENTRY_SCHEMA
    )


def _list_recursively(folders: DataFrame, file_filter: Column) -> DataFrame:
    """List matching files at any depth, repartitioning unvisited directories between passes."""
    pass_results = []
    while True:
        entries = file_tasks.map_partitions_in_arrow(
            folders.select("uri"), file_tasks.walk_folders, _ENTRY_SCHEMA
        )
        pass_results.append(checkpoint(entries.filter(~F.col("is_file") | file_filter)))
        folders = pass_results[-1].filter("NOT is_file")
        if folders.isEmpty():
            return union_all(pass_results).filter("is_file")
        folders = folders.repartition(core_count(folders))
