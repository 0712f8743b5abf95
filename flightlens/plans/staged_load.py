"""Load CSV files from a staging folder. Files are identified by path and are not moved."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import csv_text
from flightlens.functions.text_values import canonical_number
from flightlens.operators.cleaning import clean_records
from flightlens.plans.archive_load import status_from_reason
from flightlens.plans.fact_table import FactTable
from flightlens.schemas import (
    DATASET_PREFIX,
    DOWNLOAD_PREFIX,
    NUMERIC_EXTRA_COLUMNS,
    FACT_COLUMNS,
    STRING,
    schema_of,
)
from flightlens.scratch import checkpoint
from flightlens.sources import csv_files
from flightlens.sources.listing import list_files, exclude_processed_files

log = logging.getLogger(__name__)

STAGED_FILES_GLOB = f"staging/{DATASET_PREFIX}*.csv"
INCOMING_FILES_GLOB = f"staging/{DOWNLOAD_PREFIX}*.csv"

# Spark needs the full list of file paths to plan a scan, so a large backlog is loaded in batches.
FILES_PER_BATCH = 20_000

FILE_STATUS_SCHEMA = schema_of(file_path=STRING, status=STRING, reason=STRING)


def load_staged_files(
    root: str, table: FactTable, pattern: str = STAGED_FILES_GLOB
) -> DataFrame:
    """Append flights from new staged files under ``root`` and return each new file's status.

    Deduplication is conservative: a record is dropped only if it matches another in the same file
    on every source column, so flights that differ only in a discarded column are both loaded.
    """
    return load_listed_files(
        list_files(table.spark, root, pattern), table, _clean_conservatively
    )


def load_listed_files(
    listing: DataFrame, table: FactTable, read_batch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the listed files that have no receipt using ``read_batch``, and append their rows.

    A file whose header has a missing or duplicate fact column is skipped and recorded as an error.
    Each batch commits its rows and statuses together. Returns the file statuses from this call.
    """
    pending = exclude_processed_files(
        listing, table.receipts(FILE_STATUS_SCHEMA).select("file_path")
    )
    checked_files = check_headers(pending)
    for files, statuses in in_steps(checked_files):
        table.append(read_batch(files), statuses)
    return _file_status(checked_files)


def in_steps(checked_files: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split files into batches, yielding each batch's valid files and all of its file statuses."""
    num_files, num_rejected = checked_files.agg(F.count("*"), F.count("reason")).first()
    log.info("%d new files, of which %d cannot be loaded", num_files, num_rejected)
    num_batches = math.ceil(num_files / FILES_PER_BATCH)
    for batch_index in range(num_batches):
        batch = checked_files.filter(
            F.pmod(F.xxhash64("path"), num_batches) == batch_index
        )
        yield batch.filter("reason IS NULL"), _file_status(batch)


def check_headers(listing: DataFrame) -> DataFrame:
    """Read file headers, setting ``reason`` for no header or missing or duplicate fact columns."""
    keys = F.col("keys")
    error_messages = [
        F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", ")))
        for prefix, names in (
            ("lacks ", csv_text.find_missing_columns(keys, FACT_COLUMNS)),
            ("repeats ", csv_text.find_duplicate_columns(keys, FACT_COLUMNS)),
        )
    ]
    reason = F.when(F.col("header").isNull(), "no header").otherwise(
        F.nullif(F.concat_ws("; ", *error_messages), F.lit(""))
    )
    headers = csv_files.read_headers(listing.select("path", "uri", "size_bytes"))
    parsed_headers = headers.withColumn(
        "keys", csv_text.parse_column_keys(F.col("header"))
    )
    return checkpoint(parsed_headers.withColumn("reason", reason).drop("keys"))


def _file_status(checked_files: DataFrame) -> DataFrame:
    return checked_files.select("path", status_from_reason("reason"), "reason").toDF(
        *FILE_STATUS_SCHEMA.names
    )


def _clean_conservatively(files: DataFrame) -> DataFrame:
    extra_column_filters = {
        "other_numbers": lambda name: name.isin(*NUMERIC_EXTRA_COLUMNS),
        "other_texts": lambda name: ~name.isin(*FACT_COLUMNS, *NUMERIC_EXTRA_COLUMNS),
    }
    records = csv_files.read_records(files, FACT_COLUMNS, extra_column_filters)
    extra_dedup_keys = [
        F.transform("other_numbers", canonical_number),
        F.col("other_texts"),
    ]
    return clean_records(records, ["file_path"], extra_dedup_keys)
