"""Reports updated incrementally from flight streams. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.analytics.profiles import SERIES_KEY, compute_series_totals
from flightlens.analytics.punctuality import with_departure_times
from flightlens.functions.clocks import year_month_key
from flightlens.functions.delays import flight_counts, total_delay
from flightlens.operators.cleaning import to_comparable_records, mask_cancelled
from flightlens.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MONTH_KEY,
    STRING,
    TIMESTAMP,
    schema_of,
)
from flightlens.scratch import temporary_copy
from flightlens.sinks.merging import find_rows_not_in_table
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.streaming.runner import StreamRun

_REPORT_SCHEMA = schema_of(
    analysis=STRING, group_key=INT, cause=STRING, avg_delay=DOUBLE
)
_TOTALS_SCHEMA = schema_of(_REPORT_SCHEMA[:3], minutes=BIGINT, reports=BIGINT)
_BOARD_SCHEMA = schema_of(
    originairportid=BIGINT,
    period_start=TIMESTAMP,
    flights=BIGINT,
    cancelled_flights=BIGINT,
    delay_minutes=BIGINT,
    period_month=INT,
)


def get_or_create_report_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the target table for ``start_report_stream``, creating it if needed."""
    return ParquetTable(spark, path, _REPORT_SCHEMA)


def get_or_create_board_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the month-partitioned table for ``start_board_stream``, creating it if needed."""
    return ParquetTable(spark, path, _BOARD_SCHEMA, ["period_month"])


def start_report_stream(
    records: DataFrame, report: ParquetTable, run_config: StreamRun
) -> StreamingQuery:
    """Clean a stream of raw records and overwrite both delay analyses after each micro-batch.

    Duplicates within a file may arrive in any later batch, so a state table stored with the report
    tracks every distinct record. The running totals are committed together with a batch's new
    records, which makes replaying a batch idempotent.
    """
    normalized_df = to_comparable_records(records, ["source_file"])
    state_table = ParquetTable(
        report.spark, f"{report.uri}/_state/records", normalized_df.schema, MONTH_KEY
    )

    def update_report(batch_df: DataFrame) -> None:
        with temporary_copy(
            state_table.spark, find_rows_not_in_table(state_table, batch_df)
        ) as new_df:
            subtotals = compute_series_totals(mask_cancelled(new_df)).unionByName(
                state_table.receipts(_TOTALS_SCHEMA)
            )
            sum_exprs = (F.sum(name).alias(name) for name in ("minutes", "reports"))
            state_table.append_with_summary(
                new_df, subtotals.groupBy(*SERIES_KEY).agg(*sum_exprs)
            )
        avg_delay = F.try_divide("minutes", "reports")
        report.replace(
            state_table.receipts(_TOTALS_SCHEMA).withColumn("avg_delay", avg_delay)
        )

    return run_config.for_each_batch(normalized_df, update_report)


def aggregate_airport_windows(
    flights: DataFrame,
    window_duration: str = "6 hours",
    slide_duration: str = "3 hours",
) -> DataFrame:
    """Sum departures, cancellations and delay per airport over sliding windows of scheduled time."""
    departures = with_departure_times(
        flights.filter("originairportid IS NOT NULL")
    ).select(
        "originairportid",
        "scheduled_departure",
        "cancelled",
        total_delay().alias("delay"),
    )
    grouped = departures.groupBy(
        "originairportid",
        F.window("scheduled_departure", window_duration, slide_duration).start.alias(
            "period_start"
        ),
    )
    return grouped.agg(*flight_counts(), F.sum("delay").alias("delay_minutes"))


def start_board_stream(
    flights: DataFrame, board: ParquetTable, run_config: StreamRun
) -> StreamingQuery:
    """Upsert ``aggregate_airport_windows`` results for a stream of typed flights into ``board``.

    Late rows update earlier windows. The state store holds one entry per airport and window. Each
    micro-batch rewrites only the month partitions it changes.
    """

    def upsert_batch(updates_df: DataFrame) -> None:
        existing_df = board.read_partitions_of(updates_df)
        unchanged_df = existing_df.join(
            updates_df, ["originairportid", "period_start"], "left_anti"
        )
        board.replace(updates_df.unionByName(unchanged_df))

    windowed_df = aggregate_airport_windows(flights).withColumn(
        "period_month", year_month_key("period_start")
    )
    return run_config.for_each_batch(windowed_df, upsert_batch, "update")
