"""Predefined queries that run the cleaning pipeline, or one of its steps, on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.clocks import clock_hour
from flightlens.functions.text_values import parse_date, is_one, typed_value
from flightlens.operators import cleaning, columns
from flightlens.operators.ordering import preview
from flightlens.operators.sampling import stratified_sample
from flightlens.schemas import (
    CAUSES,
    EXPLORATION_SCHEMA,
    FACT_SCHEMA,
    FACT_COLUMNS,
    RAW_COLUMNS,
    SCHEDULED_FLIGHT_KEY,
)
from flightlens.sources.tables import read_extracts, read_flights, read_table

_RECORD_KEY = ("source_file", "line_no")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw records to fact rows, deduplicate per file and mask cancelled flights' actuals."""
    return cleaning.clean_records(read_extracts(spark, data_dir))


def clean_flights_raw_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights conservatively, dropping only records duplicated across all raw columns."""
    raw_df = read_extracts(spark, data_dir)
    return cleaning.clean_records(
        raw_df, also_compare=cleaning.normalized_extra_columns()
    )


def dedup_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records across all deliveries, counting each record's copies and files."""
    return cleaning.count_copies(read_extracts(spark, data_dir), RAW_COLUMNS)


def dedup_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate records per file, without masking cancelled flights' actuals."""
    return cleaning.deduplicate_records(read_extracts(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flights with a null in any column, as an optional strict cleaning step."""
    return columns.filter_all_not_null(read_flights(spark, data_dir))


def filter_any_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep flights usable for analysis: those with a non-null cancelled flag or delay cause."""
    return columns.keep_any_filled(
        read_flights(spark, data_dir), [*CAUSES, "cancelled"]
    )


def null_if_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored flights with actual times and delays set to null where cancelled."""
    return cleaning.mask_cancelled(read_flights(spark, data_dir))


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 25 fact columns from raw records in schema order, without casting."""
    return columns.select_columns(
        read_table(spark, data_dir, "flight_extracts"), FACT_COLUMNS
    )


def project_exploration_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 17 exploration columns from raw records, without casting."""
    return columns.select_columns(
        read_table(spark, data_dir, "flight_extracts"), EXPLORATION_SCHEMA.names
    )


def lenient_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the 22 integer columns, truncating fractions and setting unparseable values to null."""
    int_cols = [
        typed_value(FACT_SCHEMA[name])
        for name in cleaning.NUMERIC_FACT_COLUMNS
        if name != "cancelled"
    ]
    return read_extracts(spark, data_dir).select(*_RECORD_KEY, *int_cols)


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's cancelled flag to a boolean that is true only for the number 1."""
    raw_df = read_table(spark, data_dir, "flight_extracts")
    return raw_df.select(*_RECORD_KEY, is_one("cancelled").alias("cancelled"))


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's flight date as yyyyMMdd or yyyy-MM-dd; invalid dates become null."""
    raw_df = read_table(spark, data_dir, "flight_extracts")
    return raw_df.select(*_RECORD_KEY, parse_date("flightdate").alias("flightdate"))


def hhmm_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the actual departure hour of each stored flight."""
    hour = clock_hour("deptime").alias("deptimehour")
    return read_flights(spark, data_dir).select(*SCHEDULED_FLIGHT_KEY, "deptime", hour)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first five raw records by file and line number."""
    return preview(read_table(spark, data_dir, "flight_extracts"), order=_RECORD_KEY)


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample of raw records that covers every carrier."""
    raw_df = read_table(spark, data_dir, "flight_extracts").drop("delivered_at")
    return stratified_sample(raw_df, "operating_airline", _RECORD_KEY)
