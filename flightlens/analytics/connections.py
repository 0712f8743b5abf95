"""Impact of delays and cancellations on scheduled flight connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.delays import is_cancelled
from flightlens.operators.columns import filter_all_not_null

_HUB_KEY = ("airportid", "operating_airline", "anchor_airportid")
_OUTCOMES = ("cancelled", "unknown", "missed", "made")


def compute_connection_outcomes(
    timeline: DataFrame, min_layover: int = 30, max_layover: int = 180
) -> DataFrame:
    """Count scheduled connections and their outcomes by airport, carrier and month.

    ``timeline`` holds flights in their anchor airport's local time, with ``flightdate`` and
    ``cancelled``. A connection pairs an arrival with a same-carrier departure scheduled
    ``min_layover`` to ``max_layover`` minutes later that does not return to the inbound origin.
    It is *cancelled* if either flight is, *unknown* if either actual time is null, *missed* if the
    actual layover is under ``min_layover`` minutes, and otherwise *made*. ``miss_rate`` is
    ``missed / (missed + made)``.

    To avoid enumerating flight pairs, flights with equal times are pre-aggregated across all remote
    airports and their counts multiplied; round trips are then subtracted. The range join is bucketed
    by time, so even the busiest hub is distributed across many tasks.
    """
    flights = filter_all_not_null(
        timeline, ["operating_airline", "scheduled_departure"]
    ).filter("originairportid != destairportid")
    bucket_minutes = max_layover - min_layover + 1
    month = F.trunc("flightdate", "month").alias("month_start")
    buckets = F.sequence(
        *(
            F.floor((F.col("due") + offset) / bucket_minutes)
            for offset in (min_layover, max_layover)
        )
    )
    arrivals = _count_movements(
        flights, "arrival", "destairportid", "originairportid", month
    )
    departures = _count_movements(
        flights, "departure", "originairportid", "destairportid"
    )
    pairs = (
        arrivals.withColumn("stretch", F.explode(buckets))
        .alias("a")
        .join(
            departures.withColumn(
                "stretch", F.floor(F.col("due") / bucket_minutes)
            ).alias("d"),
            [*_HUB_KEY, "only_far", "far_airport", "stretch"],
        )
        .filter(F.expr("d.due - a.due").between(min_layover, max_layover))
    )

    actual_layover = F.expr("d.actual - a.actual")
    outcome = (
        F.when(F.expr("a.cancelled OR d.cancelled"), "cancelled")
        .when(actual_layover.isNull(), "unknown")
        .when(actual_layover < min_layover, "missed")
        .otherwise("made")
    )
    signed_count = F.expr("a.flights * d.flights * if(only_far, -1, 1)")
    outcome_counts = (
        F.sum(F.when(outcome == name, signed_count).otherwise(0)).alias(
            f"{name}_connections"
        )
        for name in _OUTCOMES
    )
    missed_or_made = F.expr("missed_connections + made_connections")
    return (
        pairs.groupBy("airportid", "operating_airline", "month_start")
        .agg(F.sum(signed_count).alias("connections"), *outcome_counts)
        .filter("connections > 0")
        .withColumn("miss_rate", F.try_divide("missed_connections", missed_or_made))
    )


def _count_movements(
    flights: DataFrame,
    event: str,
    hub_column: str,
    remote_column: str,
    *extra_keys: Column,
) -> DataFrame:
    """Count flights by hub and event times, both across all remote airports and for each one."""

    def to_epoch_minutes(prefix: str) -> Column:
        # Unlike timestampdiff, subtraction ignores daylight saving time in the session time zone.
        return F.expr(
            f"({prefix}_{event} - TIMESTAMP_NTZ'1970-01-01') DIV INTERVAL 1 MINUTE"
        )

    return (
        flights.filter(f"scheduled_{event} IS NOT NULL")
        .selectExpr(
            "*",
            f"stack(2, false, 0L, true, {remote_column}) AS (only_far, far_airport)",
        )
        .groupBy(
            F.col(hub_column).alias("airportid"),
            *_HUB_KEY[1:],
            "only_far",
            "far_airport",
            to_epoch_minutes("scheduled").alias("due"),
            to_epoch_minutes("actual").alias("actual"),
            is_cancelled().alias("cancelled"),
            *extra_keys,
        )
        .agg(F.count("*").alias("flights"))
    )
