"""Average delay per cause, grouped by distance, departure hour or airport.

Averages cover the flights that report the cause: nulls are ignored, zeros are included, and an
all-null group has a null average. Null grouping keys form their own group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clocks import clock_hour
from flightlens.functions.delays import cause_averages
from flightlens.operators.columns import keep_any_filled
from flightlens.operators.dimensions import current_airports
from flightlens.operators.ordering import with_running_total
from flightlens.schemas import CAUSE_LABELS, CAUSES

SERIES_KEY = ("analysis", "group_key", "cause")


def filter_reported_flights(flights_df: DataFrame) -> DataFrame:
    """Keep flights with a non-null cancelled flag or at least one non-null delay cause."""
    return keep_any_filled(flights_df, [*CAUSES, "cancelled"])


def compute_delay_by_distance(flights_df: DataFrame) -> DataFrame:
    """Compute the average delay per cause for each distinct ``distance``."""
    return (
        filter_reported_flights(flights_df).groupBy("distance").agg(*cause_averages())
    )


def compute_delay_by_departure_hour(flights_df: DataFrame) -> DataFrame:
    """Compute the average delay per cause for each actual departure hour (``deptimehour``)."""
    departure_hour = clock_hour("deptime").alias("deptimehour")
    return (
        filter_reported_flights(flights_df)
        .groupBy(departure_hour)
        .agg(*cause_averages())
    )


def in_distance_order(profile_df: DataFrame) -> DataFrame:
    """Sort by ascending distance with nulls last, for plotting."""
    return profile_df.orderBy(F.asc_nulls_last("distance"))


def add_distance_sort_order(profile_df: DataFrame) -> DataFrame:
    """Sort with ``in_distance_order`` and add each row's 1-based position as ``sort_order``."""
    numbered_df = with_running_total(profile_df, [], F.col("distance"), F.lit(1))
    sort_order = F.col("running_total").cast("int").alias("sort_order")
    return in_distance_order(numbered_df.select(*profile_df.columns, sort_order))


def build_chart_series(flights_df: DataFrame) -> DataFrame:
    """Compute the distance and departure hour profiles in a single scan.

    Returns ``analysis`` (``distance`` or ``dep_hour``), ``group_key``, ``cause`` and ``avg_delay``.
    """
    return _aggregate_by_series(flights_df, F.avg, "avg_delay")


def compute_series_totals(flights_df: DataFrame) -> DataFrame:
    """Compute ``minutes`` and ``reports`` for the same groups as ``build_chart_series``.

    Unlike averages, these totals are additive across batches.
    """

    def sum_and_count(cause: str) -> Column:
        return F.struct(F.sum(cause).alias("minutes"), F.count(cause).alias("reports"))

    return _aggregate_by_series(flights_df, sum_and_count, "totals").select(
        *SERIES_KEY, "totals.*"
    )


def compute_delay_by_airport(
    flights_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Compute the average delay per cause by ``side`` (``origin`` or ``dest``) and airport.

    The result includes each airport's code and name.
    """
    stacked_airports = F.expr(
        "stack(2, 'origin', originairportid, 'dest', destairportid) AS (side, airportid)"
    )
    averages_df = (
        flights_df.select(stacked_airports, *CAUSES)
        .groupBy("side", "airportid")
        .agg(F.count("*").alias("flights"), *cause_averages())
    )
    names_df = current_airports(airports_df).select(
        "airportid", "airport", "airportname"
    )
    return averages_df.join(names_df, "airportid", "left").select(
        "side", *names_df.columns, *averages_df.columns[2:]
    )


def _aggregate_by_series(
    flights_df: DataFrame, agg_func: Callable[[str], Column], value_col: str
) -> DataFrame:
    reported_df = filter_reported_flights(flights_df).withColumn(
        "dep_hour", clock_hour("deptime")
    )
    aggregated_df = reported_df.groupingSets(
        [["distance"], ["dep_hour"]], "distance", "dep_hour"
    ).agg(
        F.expr("if(grouping(distance) = 0, 'distance', 'dep_hour') AS analysis"),
        *(agg_func(cause).alias(label) for cause, label in CAUSE_LABELS.items()),
    )
    group_key = F.coalesce("distance", "dep_hour").alias("group_key")
    return aggregated_df.unpivot(
        ["analysis", group_key], list(CAUSE_LABELS.values()), "cause", value_col
    )
