"""Approximate statistics over the full history. Each scans once and shuffles only aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.causes import PERCENTILES
from flightlens.functions.delays import sum_or_zero, total_delay
from flightlens.operators.columns import filter_all_not_null
from flightlens.schemas import ROUTE_KEY, SCHEDULED_FLIGHT_KEY
from flightlens.scratch import checkpoint


def estimate_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of positive delay per origin and overall (null ``originairportid``).

    Each estimate is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delayed = filter_all_not_null(flights, ["originairportid"]).filter(
        total_delay() > 0
    )
    quantiles = F.percentile_approx(
        total_delay(), [pct / 100 for pct in PERCENTILES], accuracy
    )
    origin_quantiles = delayed.rollup("originairportid").agg(
        F.count("*").alias("delayed_flights"),
        F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
    )
    return origin_quantiles.select(
        "*", F.explode("quantiles").alias("pct", "delay_minutes")
    ).select("originairportid", "pct", "delayed_flights", "delay_minutes")


def distinct_flights(flights: DataFrame, precision_bits: int = 16) -> DataFrame:
    """Count rows and estimate distinct flights per month and overall (null ``month_start``).

    The monthly HyperLogLog sketches are merged for the total. Their standard error is about
    ``1.04 / sqrt(2 ** precision_bits)``, by default 0.4%.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    flight_hash = F.xxhash64(
        *SCHEDULED_FLIGHT_KEY, *map(F.isnull, SCHEDULED_FLIGHT_KEY)
    )
    monthly_sketches = checkpoint(
        filter_all_not_null(flights, ["flightdate"])
        .select(
            F.trunc("flightdate", "month").alias("month_start"),
            flight_hash.alias("flight"),
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("flight", precision_bits).alias("sketch"),
        )
    )
    overall_sketch = monthly_sketches.agg(
        sum_or_zero("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself: a merged sketch's estimate is independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias(
        "distinct_flights"
    )
    all_sketches = monthly_sketches.unionByName(
        overall_sketch, allowMissingColumns=True
    )
    return all_sketches.select("month_start", "row_count", estimate)


def find_frequently_delayed_routes(
    flights: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return routes that account for at least ``1 / inverse_support`` of all delayed flights.

    The counts are exact, because a counter per route costs no more than a sketch would.
    """
    delayed = filter_all_not_null(flights, ROUTE_KEY).filter(total_delay() > 0)
    route_counts = checkpoint(
        delayed.groupBy(*ROUTE_KEY).agg(F.count("*").alias("estimated_flights"))
    )
    total_delayed = route_counts.agg(F.sum("estimated_flights")).scalar()
    return route_counts.filter(
        F.col("estimated_flights") * inverse_support >= total_delayed
    )
