"""Compare flights with reported traffic, aggregating both by month, carrier and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.delays import is_cancelled, sum_or_zero, total_delay
from flightlens.operators.columns import filter_all_not_null
from flightlens.schemas import ROUTE_KEY

CARRIER_MONTH_KEY = ("year", "month", "uniquecarrier")
SEGMENT_KEY = (*CARRIER_MONTH_KEY, *ROUTE_KEY)


def compute_passenger_minutes(
    flights_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Sum passenger delay minutes (passengers times average route delay) per carrier and month.

    ``traffic_df`` must already be typed. ``matched_passengers`` counts the passengers on routes
    with matching flights.
    """
    passengers_df = (
        filter_all_not_null(traffic_df.filter("passengers > 0"), SEGMENT_KEY)
        .groupBy(*SEGMENT_KEY)
        .agg(F.sum("passengers").alias("passengers"))
    )
    delays_df = (
        _with_segment_key(flights_df.filter(~is_cancelled()))
        .groupBy(*SEGMENT_KEY)
        .agg(F.avg(total_delay()).alias("delay"))
    )
    passengers = F.col("passengers")
    delay = F.col("delay")
    return (
        passengers_df.join(delays_df, list(SEGMENT_KEY), "left")
        .groupBy(*CARRIER_MONTH_KEY)
        .agg(
            F.sum(passengers).alias("passengers"),
            sum_or_zero(F.when(delay.isNotNull(), passengers)).alias(
                "matched_passengers"
            ),
            F.sum(passengers * delay).alias("passenger_minutes"),
        )
    )


def compute_route_coverage(flights_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Count the routes present in both sources or in only one, per carrier and month."""
    flight_segments_df = _with_segment_key(flights_df).select(
        *SEGMENT_KEY, F.lit(True).alias("is_flight")
    )
    traffic_segments_df = filter_all_not_null(traffic_df, SEGMENT_KEY).select(
        *SEGMENT_KEY, F.lit(False).alias("is_flight")
    )
    return (
        flight_segments_df.unionByName(traffic_segments_df)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.expr("any(is_flight) AS flown"), F.expr("any(NOT is_flight) AS reported")
        )
        .groupBy("year", "month", F.col("uniquecarrier").alias("carrier_code"))
        .agg(
            F.expr("count_if(flown AND reported) AS routes_in_both"),
            F.expr("count_if(NOT reported) AS routes_only_flights"),
            F.expr("count_if(NOT flown) AS routes_only_traffic"),
        )
    )


def _with_segment_key(flights_df: DataFrame) -> DataFrame:
    return filter_all_not_null(
        flights_df.withColumnRenamed("operating_airline", "uniquecarrier"), SEGMENT_KEY
    )
