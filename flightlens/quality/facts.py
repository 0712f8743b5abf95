"""Fact table quality checks: column profiles, validation rules and date gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clocks import is_valid_clock
from flightlens.functions.delays import sum_or_zero
from flightlens.functions.text_values import quote_identifier
from flightlens.operators.columns import filter_all_not_null, add_missing_labels
from flightlens.operators.distribution import union_all
from flightlens.operators.ordering import with_running_total
from flightlens.schemas import ACTUAL_COLUMNS, CAUSES, CLOCK_COLUMNS
from flightlens.scratch import checkpoint


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's non-null, null and exact distinct counts, minimum and maximum.

    Columns of the same type are profiled together from their value counts, so each column is
    scanned once and only its distinct values are shuffled.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)

    value = F.col("value")
    occurrences = F.col("count")
    aggregations = [
        sum_or_zero(F.when(value.isNotNull(), occurrences)).alias("filled_rows"),
        sum_or_zero(F.when(value.isNull(), occurrences)).alias("null_rows"),
        F.count(value).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    ]
    profiles = union_all(
        df.unpivot(
            [], [quote_identifier(name) for name in names], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(*aggregations)
        for names in columns_by_type.values()
    )
    return add_missing_labels(profiles, "column_name", df.columns).fillna(0)


def flight_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    date_mismatch = """year != year(flightdate) OR month != month(flightdate)
                  OR dayofmonth != day(flightdate) OR dayofweek != weekday(flightdate) + 1"""
    return {
        "calendar": F.expr(date_mismatch),
        "clock": ~F.least(*map(is_valid_clock, CLOCK_COLUMNS)),
        "negative_delay": F.least(*CAUSES) < 0,
        "not_positive": F.least(
            "distance", "crselapsedtime", "actualelapsedtime", "airtime"
        )
        <= 0,
        "airtime": F.col("airtime") > F.col("actualelapsedtime"),
        "cancelled_with_actuals": F.col("cancelled")
        & F.coalesce(*ACTUAL_COLUMNS).isNotNull(),
    }


def with_broken_rules(flights: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the rules that each row violates."""
    violations = [
        F.when(is_violated, name) for name, is_violated in flight_rules().items()
    ]
    return flights.withColumn("broken_rules", F.concat_ws(",", *violations))


def find_missing_days(flights: DataFrame) -> DataFrame:
    """Find the gaps between each carrier's flight dates.

    ``all_carriers`` flags gaps during which no carrier has any flights.
    """
    key_columns = ["operating_airline", "flightdate"]
    active_days = checkpoint(
        filter_all_not_null(flights.select(*key_columns)).distinct()
    )
    # Rank the dates that have flights; consecutive ranks mean that no carrier flew in between.
    ranked_dates = with_running_total(
        active_days.select("flightdate").distinct(),
        [],
        F.unix_date("flightdate"),
        F.lit(1),
    )
    carrier_window = Window.partitionBy("operating_airline").orderBy("flightdate")
    next_date, next_rank = (
        F.lead(c).over(carrier_window) for c in ("flightdate", "running_total")
    )
    return (
        active_days.join(ranked_dates, "flightdate")
        .select(
            "operating_airline",
            F.date_add("flightdate", 1).alias("first_date"),
            F.date_sub(next_date, 1).alias("last_date"),
            (F.datediff(next_date, "flightdate") - 1).alias("n_days"),
            (next_rank == F.col("running_total") + 1).alias("all_carriers"),
        )
        .filter("n_days > 0")
    )
