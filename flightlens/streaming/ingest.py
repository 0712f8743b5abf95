"""Streaming ingestion of staged CSV files."""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.folders import Folder, escape_glob
from flightlens.functions.paths import matches_pattern
from flightlens.operators.cleaning import clean_records
from flightlens.plans.fact_table import FactTable
from flightlens.plans.staged_load import (
    INCOMING_FILES_GLOB,
    FILES_PER_BATCH,
    load_listed_files,
)
from flightlens.schemas import FACT_SCHEMA, MONTH_KEY, RAW_COLUMNS, STRING, schema_of
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources.csv_files import read_records
from flightlens.sources.listing import list_files
from flightlens.streaming.runner import StreamRun

EMPTY_FILE_SCAN_INTERVAL_SECONDS = 3600

# By default, the file source ignores files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def get_fact_table_with_lineage(spark: SparkSession, path: str) -> ParquetTable:
    """Return a Parquet fact table that also records each row's source ``file_path``."""
    return ParquetTable(
        spark, path, schema_of(schema_of(file_path=STRING), FACT_SCHEMA), MONTH_KEY
    )


def clean_each_file(records: DataFrame) -> DataFrame:
    """Apply the standard cleaning to the records within each ``file_path``."""
    return clean_records(records, within=["file_path"])


def ingest_arriving_files(
    root: str,
    table: FactTable,
    run_config: StreamRun,
    clean_fn: Callable[[DataFrame], DataFrame] = clean_each_file,
    pattern: str = INCOMING_FILES_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each file that arrives under ``root`` exactly once, and record its status.

    ``clean_fn`` receives the records of whole files (``file_path`` and the raw string columns) and
    returns rows for the table. The table's receipts track loaded files, so nothing is loaded twice
    even if the checkpoint is lost. Files must appear atomically, for example through a rename.

    Spark's file source skips empty files. Their status comes from a separate listing, which runs
    with the first micro-batch of a run and then at most once an hour.
    """
    next_scan_time = time.monotonic()

    def read_and_clean(files: DataFrame) -> DataFrame:
        return clean_fn(read_records(files, RAW_COLUMNS))

    def load_batch(new_files: DataFrame) -> None:
        nonlocal next_scan_time
        if time.monotonic() >= next_scan_time:
            next_scan_time = time.monotonic() + EMPTY_FILE_SCAN_INTERVAL_SECONDS
            empty_files = list_files(table.spark, root, pattern).filter(
                "size_bytes = 0"
            )
            new_files = new_files.unionByName(empty_files.select(*new_files.columns))
        # If a path in the batch has square brackets, the stream emits duplicates of every file.
        load_listed_files(new_files.distinct(), table, read_and_clean)

    return run_config.for_each_batch(
        stream_file_listing(table.spark, root, pattern, files_per_batch), load_batch
    )


def stream_file_listing(
    spark: SparkSession, root: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``path``, ``uri`` and ``size_bytes`` of new files without reading their content."""
    if "**" in pattern:
        raise ValueError("A stream of files needs a pattern of fixed depth, without **")
    base_uri = Folder(spark, root).uri
    dir_glob, _, file_glob = re.sub(r"([\\\[\]{},])", r"\\\1", pattern).rpartition("/")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=file_glob, maxFileAge=_UNLIMITED_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Braces turn each directory into a glob, which unlike a literal path need not exist yet.
    glob_segments = [f"{{{segment}}}" for segment in dir_glob.split("/") if segment]
    files = reader.load("/".join([escape_glob(base_uri), *glob_segments])).select(
        F.expr(f"substring(path, {len(base_uri) + 2}) AS path"),
        F.col("path").alias("uri"),
        F.col("length").alias("size_bytes"),
    )
    return files.filter(matches_pattern("path", pattern))
