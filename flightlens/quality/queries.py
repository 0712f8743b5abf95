"""Queries that run the quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.quality import deliveries, facts, keys, layouts
from flightlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from flightlens.sources.csv_files import (
    split_stored_files_into_blocks,
    read_stored_headers,
)
from flightlens.sources.tables import read_extracts, read_flights, read_table


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file to detect schema drift between deliveries."""
    return layouts.inferred_types(
        split_stored_files_into_blocks(_landed_csv_files(spark, data_dir))
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CSV files by header layout and flag the layouts that cannot be loaded."""
    return layouts.header_layouts(
        read_stored_headers(_landed_csv_files(spark, data_dir))
    )


def ragged_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV records with the wrong field count, which a load would silently pad or truncate."""
    return layouts.ragged_records(
        split_stored_files_into_blocks(_landed_csv_files(spark, data_dir))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source records as dropped duplicates, loaded, or loaded with actuals masked."""
    return deliveries.reconcile(read_extracts(spark, data_dir))


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source files that share flights, which would be loaded twice."""
    return deliveries.file_overlaps(read_extracts(spark, data_dir))


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient casting sets to null or truncates, per file and column."""
    return deliveries.cast_losses(read_extracts(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per file and column, to show which preliminary values are reliable."""
    return deliveries.corrected_columns(read_extracts(spark, data_dir))


def cause_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late arrivals whose five causes do not sum to their delay, per source file."""
    return deliveries.cause_attribution(read_extracts(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track late-arriving records per flight month, to show when its reports are final."""
    return deliveries.arrival_progress(read_table(spark, data_dir, "flight_extracts"))


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and value range of each fact table column."""
    return facts.profile_columns(read_flights(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a carrier has no stored flights, a sign of missing files."""
    return facts.find_missing_days(read_flights(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw area, airport and carrier tables."""
    tables = {name: read_table(spark, data_dir, name) for name in PRIMARY_KEYS}
    return keys.primary_key_violations(tables)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in the eight declared foreign keys."""
    names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    return keys.foreign_key_violations(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def _landed_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files").filter(
        F.col("file_path").endswith(".csv")
    )
