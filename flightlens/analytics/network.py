"""Graph analyses of the route network. Flights are aggregated into edges once, before iterating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.delays import is_cancelled
from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.components import label_components
from flightlens.operators.propagation import page_rank, shortest_paths, vertices
from flightlens.schemas import ROUTE_KEY
from flightlens.scratch import checkpoint


def build_route_edges(flights: DataFrame) -> DataFrame:
    """Build directed edges from ``src`` to ``dst``, excluding self-loops.

    Each edge carries its flight count (``weight``) and minimum distance (``miles``).
    """
    flown = flights.filter(
        ~is_cancelled() & (F.col("originairportid") != F.col("destairportid"))
    )
    routes = flown.groupBy(*ROUTE_KEY).agg(F.count("*"), F.min("distance"))
    return checkpoint(routes.toDF("src", "dst", "weight", "miles"))


def compute_airport_centrality(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departure count and flight-weighted PageRank ``score``."""
    edges = build_route_edges(flights)
    ranked = page_rank(edges, damping).join(_count_departures(edges), "id", "left")
    return ranked.selectExpr(
        "id AS airportid", "coalesce(departures, 0) AS departures", "score"
    )


def find_shortest_paths_from_hub(flights: DataFrame) -> DataFrame:
    """Find the fewest legs and fewest miles from the busiest origin; null if unreachable."""
    edges = build_route_edges(flights.filter("distance > 0"))
    hub = _count_departures(edges).orderBy(F.desc("departures"), "id").limit(1)
    path_lengths = shortest_paths(
        edges.withColumn("legs", F.lit(1)), hub, ["legs", "miles"]
    )
    return (
        vertices(edges)
        .join(path_lengths, "id", "left")
        .selectExpr(
            "id AS airportid",
            "CAST(legs AS int) AS fewest_legs",
            "miles AS fewest_miles",
        )
    )


def find_daily_airport_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each carrier's daily route network."""
    group_keys = ["operating_airline", "flightdate"]
    edges = (
        filter_all_not_null(flights.filter(~is_cancelled()), [*group_keys, *ROUTE_KEY])
        .groupBy(
            *group_keys,
            F.least(*ROUTE_KEY).alias("low"),
            F.greatest(*ROUTE_KEY).alias("high"),
        )
        .agg(F.count("*").alias("flights"))
    )
    endpoints = label_components(edges, group_keys).selectExpr(
        *group_keys,
        "component AS first_airportid",
        "stack(2, low, flights, high, 0L) AS (airportid, flights)",
    )
    return endpoints.groupBy(*group_keys, "first_airportid").agg(
        F.count_distinct("airportid").alias("airports"),
        F.sum("flights").alias("flights"),
    )


def _count_departures(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("departures")
    )
