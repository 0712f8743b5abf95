"""Read CSV files, stored in folders or as table rows, into records or blocks of lines.

Lines end in LF or CRLF. A leading byte-order mark and empty lines are ignored, and the first
non-empty line is the header. Headers are read first; Spark then scans and parses the records.

File format checks need the raw lines, so they operate on *blocks*: rows of ``file_path``,
``header`` (null if the file has none), ``block_no`` (ascending within the file) and ``lines``.
Every file has at least one block and every line belongs to one; the header becomes an empty line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.folders import escape_glob
from flightlens.functions.csv_text import split_lines
from flightlens.operators.columns import empty_dataframe, trim_column_names
from flightlens.operators.distribution import (
    BROADCAST_LIMIT_BYTES,
    core_count,
    repartition_by_size,
    union_all,
)
from flightlens.schemas import RAW_COLUMNS, STRING, schema_of
from flightlens.scratch import checkpoint
from flightlens.session import limit_listing_parallelism
from flightlens.sources import file_tasks
from flightlens.sources.csv_records import FieldGroups, parse_records, with_layout
from flightlens.sources.listing import list_files

BLOCK_LINES = 2000

# Spark skips hidden and in-progress files, and Hadoop cannot open paths that contain a colon.
_SPARK_UNREADABLE_PATH_REGEX = re.compile(r"(?s)/[_.][^/]*\Z|\._COPYING_\Z|[^:/]/.*:")

# Matches from the start of the text to the end of the header line. Group 2 captures the header.
_HEADER_REGEX = r"\A\x{FEFF}?+((?:\r?\n)*+)((?:[^\r\n]++|\r(?!\n))*+)"


def read_csv(
    spark: SparkSession, root: str, pattern: str, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Read matching files under ``root`` into one DataFrame of ``file_path`` and string columns."""
    return read_records(
        checkpoint(read_headers(list_files(spark, root, pattern))), columns
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with Spark's schema inference. Mismatched headers raise an error."""
    reader = spark.read.options(
        header=True, inferSchema=True, enforceSchema=False, escape='"'
    )
    return trim_column_names(reader.csv(path))


def read_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` and its line number, ``header_lines``, without reading records."""
    schema = f"{files_df.schema.toDDL()}, header string, header_lines bigint"
    repartitioned_df = files_df.repartition(core_count(files_df))
    return file_tasks.map_partitions_in_arrow(
        repartitioned_df, file_tasks.read_headers, schema
    )


def read_records(
    files_df: DataFrame, columns: Sequence[str], groups: FieldGroups | None = None
) -> DataFrame:
    """Read ``file_path``, ``columns`` and ``groups``, given materialized ``read_headers`` output.

    File URIs are collected to the driver because Spark needs them to plan the scan. Files up to
    half of ``maxPartitionBytes`` are read whole; larger ones are read by line and can be split.
    """
    spark = files_df.sparkSession
    files_df = files_df.selectExpr(
        "path AS file_path", "uri", "size_bytes", "header", "header_lines"
    )
    layouts_df = with_layout(files_df, columns, groups)
    file_stats = layouts_df.select("uri", "size_bytes", "layout.width").collect()
    lookup_bytes = sum(
        2 * len(uri) + 4 * (len(columns) + width) for uri, _, width in file_stats
    )
    lookup_df = (
        F.broadcast(layouts_df) if lookup_bytes <= BROADCAST_LIMIT_BYTES else layouts_df
    )

    fallback_uris = {
        uri for uri, _, _ in file_stats if _SPARK_UNREADABLE_PATH_REGEX.search(uri)
    }
    size_by_uri = {
        uri: size for uri, size, _ in file_stats if size and uri not in fallback_uris
    }
    size_threshold = _get_max_partition_bytes(spark) // 2
    dfs = [empty_dataframe(spark, schema_of(layouts_df.schema, line=STRING))]
    if small_uris := [
        uri for uri, size in size_by_uri.items() if size <= size_threshold
    ]:
        text_df = _scan_text_files(lookup_df, small_uris, wholetext=True)
        lines = text_df.select(
            "*", F.posexplode(split_lines(F.col("value"))).alias("row_no", "line")
        )
        dfs.append(lines.filter("row_no >= header_lines"))
    if large_uris := [
        uri for uri, size in size_by_uri.items() if size > size_threshold
    ]:
        dfs.append(
            _drop_header_lines(_scan_text_files(lookup_df, large_uris, lineSep="\n"))
        )
    if fallback_uris:
        text_df = _read_text_blocks(
            files_df.filter(F.col("uri").isin(fallback_uris))
        ).select("uri", "text")
        lines = F.explode(split_lines(F.col("text").cast("string")))
        dfs.append(text_df.join(lookup_df, "uri").withColumn("line", lines))

    lines = union_all(df.select("file_path", "layout", "line") for df in dfs)
    max_width = max((width for _, _, width in file_stats), default=0)
    return parse_records(lines, max_width, ["file_path"], columns)


def read_blocks(files_df: DataFrame) -> DataFrame:
    """Split the listed files into blocks of lines, repartitioned to avoid skew from large files."""
    text = F.regexp_replace(F.col("text").cast("string"), r"\r?\n\z", "")
    blocks_df = _read_text_blocks(checkpoint(read_headers(files_df))).repartition(
        "path", "block_no"
    )
    return blocks_df.select(
        F.col("path").alias("file_path"),
        "header",
        "block_no",
        split_lines(text).alias("lines"),
    )


def split_stored_files_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split files stored as rows of ``file_path`` and ``content`` into blocks.

    Unlike a file, a row is not splittable, so blocks are repartitioned to parallelize large files.
    """
    body = F.regexp_replace("content", _HEADER_REGEX, "$1")
    lines = split_lines(body)
    lines_df = files_df.select(
        "file_path", _extract_header().alias("header"), lines.alias("lines")
    )
    blocks = F.transform(
        F.sequence(F.lit(1), F.size("lines"), F.lit(BLOCK_LINES)),
        lambda start: F.slice("lines", start, BLOCK_LINES),
    )
    blocks_df = lines_df.select(
        "file_path", "header", F.posexplode(blocks).alias("block_no", "lines")
    )
    num_partitions = max(core_count(files_df), files_df.rdd.getNumPartitions())
    return blocks_df.repartition(num_partitions, "file_path", "block_no")


def read_stored_headers(files_df: DataFrame) -> DataFrame:
    """Return ``path``, ``modified_at`` and ``header`` for files stored as table rows."""
    return files_df.select(
        F.col("file_path").alias("path"),
        "modified_at",
        _extract_header().alias("header"),
    )


def _scan_text_files(
    layouts_df: DataFrame, uris: list[str], **options: object
) -> DataFrame:
    """Scan files with Spark's text source and join each ``value`` to ``layouts_df`` on URI."""
    spark = layouts_df.sparkSession
    with limit_listing_parallelism(spark):
        raw_df = spark.read.text(
            list(map(escape_glob, uris)), recursiveFileLookup=True, **options
        )
    path = F.col("_metadata.file_path")
    uri = F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    )
    text_df = raw_df.select(
        "value",
        "_metadata.file_block_start",
        (F.monotonically_increasing_id() % (1 << 33)).alias("row_in_task"),
        uri.otherwise(path).alias("uri"),
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("Spark has read a file that was not listed: "), "uri")
    )
    header_lines = F.coalesce("header_lines", unlisted_error.cast("bigint"))
    return text_df.join(layouts_df, "uri", "left").withColumn(
        "header_lines", header_lines
    )


def _drop_header_lines(text_df: DataFrame) -> DataFrame:
    """Drop each file's header by position, since an identical later line is a data record.

    Spark packs splits into partitions largest first, so a file larger than half of
    ``maxPartitionBytes`` always starts at the beginning of a partition.
    """
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    records_df = text_df.filter("row_in_task >= header_lines OR file_block_start > 0")
    return records_df.withColumn("line", line)


def _read_text_blocks(files_df: DataFrame) -> DataFrame:
    schema = f"{files_df.schema.toDDL()}, block_no bigint, text binary"
    return file_tasks.map_partitions_in_arrow(
        repartition_by_size(files_df), file_tasks.read_blocks, schema
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes Spark packs into one input partition."""
    if spark.conf.get("spark.sql.files.maxPartitionNum", None):
        raise ValueError(
            "Reading CSV files needs spark.sql.files.maxPartitionNum to be unset"
        )
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(limit)


def _extract_header() -> Column:
    return F.nullif(F.regexp_extract("content", _HEADER_REGEX, 2), F.lit(""))
