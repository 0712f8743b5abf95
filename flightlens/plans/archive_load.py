"""Jobs that validate, stage or load the ZIP archives in the input folder.

Archives are identified by path. Each job records the archives it has processed and skips them in
later runs; the archives are not moved.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.analytics.profiles import build_chart_series
from flightlens.folders import Folder
from flightlens.functions.paths import base_name
from flightlens.operators.cleaning import clean_records
from flightlens.operators.distribution import core_count
from flightlens.plans.fact_table import FactTable
from flightlens.schemas import (
    BIGINT,
    DOWNLOAD_PREFIX,
    FACT_COLUMNS,
    INT,
    STRING,
    schema_of,
)
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources import archives
from flightlens.sources.listing import list_files, exclude_processed_files

log = logging.getLogger(__name__)

ALL_ARCHIVES_GLOB = "input/*.zip"
FLIGHT_ARCHIVES_GLOB = f"input/{DOWNLOAD_PREFIX}*.zip"

ARCHIVE_STATUS_SCHEMA = schema_of(
    archive_path=STRING, status=STRING, reason=STRING, csv_members=INT, records=BIGINT
)
STAGING_LOG_SCHEMA = schema_of(
    archive_path=STRING,
    member=STRING,
    status=STRING,
    size_bytes=BIGINT,
    sha256=STRING,
    reason=STRING,
    target=STRING,
)

# About 15 minutes of processing, which bounds the work an interrupted load has to repeat.
BATCH_RECORDS_PER_CORE = 20_000_000

# File name length limit on most file systems.
_MAX_FILENAME_BYTES = 255


def load_archives(
    root: str, table: FactTable, pattern: str = FLIGHT_ARCHIVES_GLOB
) -> DataFrame:
    """Append flights from new archives under ``root`` and return each new archive's status.

    Each archive loads atomically, and an invalid one does not block the others. Records are
    deduplicated within each CSV member. A large backlog is loaded in batches. Each batch commits
    its rows and statuses together, so a restarted run keeps the batches already completed.
    """
    inspected = _inspect_new_archives(
        table.spark, root, pattern, table.receipts(ARCHIVE_STATUS_SCHEMA)
    )
    for batch in split_into_batches(inspected):
        table.append(read_clean_flights(batch), archive_status(batch))
    return archive_status(inspected)


def split_into_batches(inspected: DataFrame) -> list[DataFrame]:
    """Split inspected archives into batches sized by record count and available cores."""
    totals = inspected.agg(F.count("*"), F.count("fault"), F.sum(_record_count()))
    num_archives, num_rejected, num_records = totals.first()
    log.info(
        "%d new archives, of which %d cannot be loaded", num_archives, num_rejected
    )
    num_batches = min(
        num_archives,
        1 + (num_records or 0) // (BATCH_RECORDS_PER_CORE * core_count(inspected)),
    )
    return [
        inspected.filter(F.pmod(F.xxhash64("archive_path"), num_batches) == n)
        for n in range(num_batches)
    ]


def read_clean_flights(inspected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read and clean flights from valid archives, prepending the archives' ``keep`` columns."""
    group_cols = [*archives.MEMBER_KEY, *keep]
    members = archives.csv_members(inspected.filter("fault IS NULL"))
    return clean_records(
        archives.read_members(members, group_cols, FACT_COLUMNS), within=group_cols
    )


def load_and_report(
    root: str, table: FactTable, pattern: str = FLIGHT_ARCHIVES_GLOB
) -> DataFrame:
    """Load new archives, then return both delay analyses for the table."""
    load_archives(root, table, pattern)
    return build_chart_series(table.read())


def record_archive_status(
    spark: SparkSession, root: str, status_path: str, pattern: str = ALL_ARCHIVES_GLOB
) -> DataFrame:
    """Validate new archives under ``root`` without loading them; return the full status table."""
    table = ParquetTable(spark, status_path, ARCHIVE_STATUS_SCHEMA)
    inspected = _inspect_new_archives(spark, root, pattern, table.read())
    if not inspected.isEmpty():
        table.append(archive_status(inspected))
    return table.read()


def stage_members(
    spark: SparkSession,
    root: str,
    staging_dir: str,
    log_path: str,
    pattern: str = ALL_ARCHIVES_GLOB,
) -> DataFrame:
    """Extract the CSV members of new archives into ``staging_dir``; return the full staging log.

    The log has one row per staged member, and one per archive that is corrupt or has no CSV members.
    If a run is interrupted before logging, a retry rewrites the same files under the same names.
    """
    staging_log = ParquetTable(spark, log_path, STAGING_LOG_SCHEMA)
    inspected = _inspect_new_archives(
        spark, root, pattern, staging_log.read(), required_columns=()
    )
    if not inspected.isEmpty():
        target = F.concat(F.lit(f"{Folder(spark, staging_dir).uri}/"), _staged_name())
        staged = archives.unpack_members(archives.csv_members(inspected), target)
        errors = inspected.selectExpr("archive_path", "fault AS reason")
        entries = staged.unionByName(
            errors.filter("reason IS NOT NULL"), allowMissingColumns=True
        )
        staging_log.append(entries.withColumn("status", status_from_reason("reason")))
    return staging_log.read()


def archive_status(inspected: DataFrame) -> DataFrame:
    """Return each inspected archive's status, error reason, CSV member count and record count."""
    return inspected.select(
        "archive_path",
        status_from_reason("fault").alias("status"),
        F.col("fault").alias("reason"),
        F.array_size("members").alias("csv_members"),
        _record_count().alias("records"),
    )


def status_from_reason(reason_col: str) -> Column:
    """Return ``completed`` where ``reason_col`` is null, otherwise ``error``."""
    return F.when(F.col(reason_col).isNull(), "completed").otherwise("error")


def _inspect_new_archives(
    spark: SparkSession,
    root: str,
    pattern: str,
    processed: DataFrame,
    required_columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    pending = exclude_processed_files(
        list_files(spark, root, pattern), processed.select("archive_path")
    )
    return archives.inspect_archives(pending, required_columns)


def _record_count() -> Column:
    return F.expr("aggregate(members, 0L, (total, member) -> total + member.records)")


def _staged_name() -> Column:
    """Build a unique file name: ``<archive name>.<archive path hash>-<member number>.csv``.

    Long archive names are truncated at the end, so the load jobs' glob patterns still match.
    """
    path_hash = F.substring(F.sha2("archive_path", 256), 1, 16)
    suffix = F.format_string(".%s-%d.csv", path_hash, "member_no")
    stem = F.regexp_replace(base_name("archive_path"), r"\.zip\z", "").cast("binary")
    truncated_stem = F.substring(
        stem, F.lit(1), _MAX_FILENAME_BYTES - F.length(suffix)
    ).cast("string")
    # Truncating by bytes can split a multibyte character, so drop any incomplete trailing one.
    valid_stem = F.regexp_replace(F.make_valid_utf8(truncated_stem), r"\x{FFFD}\z", "")
    return F.concat(valid_stem, suffix)
