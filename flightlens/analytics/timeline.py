"""Infer airport time zone offsets from schedules and convert flights to a common time zone.

Source times are local and there is no time zone lookup table. However, scheduled arrival minus
departure minus duration gives the offset between two airports, which can be propagated along routes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.punctuality import with_departure_times
from flightlens.functions import clocks
from flightlens.operators.distribution import broadcast_if_small
from flightlens.operators.propagation import propagate, with_self_loops
from flightlens.schemas import ROUTE_KEY
from flightlens.scratch import checkpoint

# Time zone offsets are multiples of 15 minutes; any other difference indicates bad data.
ZONE_STEP_MINUTES = 15

# Times of day carry no date, so offsets are wrapped to within 12 hours in either direction.
_MIN_OFFSET_MINUTES = -clocks.MINUTES_PER_DAY // 2


def infer_clock_offsets(flights_df: DataFrame) -> DataFrame:
    """Return one row per airport with its offset in minutes ahead of its anchor airport.

    The anchor is the busiest airport in each connected component; offsets with different anchors
    are not comparable. Each offset follows the best-supported path from the anchor, which makes it
    robust to a few incorrect times. ``flights`` counts the airport's usable flights and
    ``agreeing_share`` is the fraction consistent with the result. A low share indicates an ID
    shared by several locations, or an airport whose daylight saving rules differ from its
    neighbours'; in the latter case, run each season separately.
    """
    observations_df = _count_offset_observations(flights_df)
    # Initialise each airport as its own anchor. The minimum struct selects the busiest anchor,
    # then the lowest-cost path to it (the "doubt" field).
    initial_df = observations_df.groupBy(F.col("src").alias("id")).agg(
        F.expr(
            "struct(-sum(votes) AS rank, min(src) AS anchor, 0L AS doubt, 0 AS ahead) AS best"
        )
    )
    edges_df = observations_df.selectExpr(
        "src", "dst", "shift", "ceil(1e9 / pow(votes, 2)) AS doubt"
    )
    candidate_path = F.struct(
        "best.rank",
        "best.anchor",
        (F.col("best.doubt") + F.col("doubt")).alias("doubt"),
        clocks.wrap_minutes(
            F.col("best.ahead") + F.col("shift"), _MIN_OFFSET_MINUTES
        ).alias("ahead"),
    )
    converged_df = propagate(
        initial_df, with_self_loops(edges_df), [F.min(candidate_path).alias("best")]
    )

    is_consistent = (
        clocks.wrap_minutes(F.expr("offset_minutes + shift - dst_offset")) == 0
    )
    src_offsets_df = converged_df.selectExpr(
        "id AS src", "best.anchor AS anchor_airportid", "best.ahead AS offset_minutes"
    )
    return (
        observations_df.join(src_offsets_df, "src")
        .join(converged_df.selectExpr("id AS dst", "best.ahead AS dst_offset"), "dst")
        .groupBy(F.col("src").alias("airportid"), "anchor_airportid", "offset_minutes")
        .agg(
            F.sum("votes").alias("flights"),
            (F.sum(is_consistent.cast("int") * F.col("votes")) / F.sum("votes")).alias(
                "agreeing_share"
            ),
        )
    )


def convert_to_anchor_time(
    flights_df: DataFrame, offsets_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each scheduled flight's departure and arrival to its anchor airport's local time.

    Timestamps are null if the origin has no offset. The ``keep`` columns are appended to the output.
    """
    origin_offsets_df = offsets_df.selectExpr(
        "airportid AS originairportid", "anchor_airportid", "offset_minutes"
    )
    joined_df = with_departure_times(flights_df).join(
        broadcast_if_small(origin_offsets_df), ROUTE_KEY[0], "left"
    )
    timestamp_cols = []
    for prefix, duration_col in (
        ("scheduled", "crselapsedtime"),
        ("actual", "actualelapsedtime"),
    ):
        departure = clocks.add_minutes(
            F.col(f"{prefix}_departure"), -F.col("offset_minutes")
        )
        arrival = F.when(
            F.col(duration_col) > 0, clocks.add_minutes(departure, F.col(duration_col))
        )
        timestamp_cols += [
            departure.alias(f"{prefix}_departure"),
            arrival.alias(f"{prefix}_arrival"),
        ]
    return joined_df.select(
        "operating_airline", *ROUTE_KEY, "anchor_airportid", *timestamp_cols, *keep
    )


def _count_offset_observations(flights_df: DataFrame) -> DataFrame:
    """Count flights in either direction that imply ``dst`` is ``shift`` minutes ahead of ``src``."""
    duration = F.col("crselapsedtime").cast("bigint")
    offset = clocks.minutes_between("crsdeptime", "crsarrtime") - duration
    observations_df = (
        flights_df.filter("originairportid != destairportid AND crselapsedtime > 0")
        .filter(offset % ZONE_STEP_MINUTES == 0)
        .groupBy(*ROUTE_KEY, clocks.wrap_minutes(offset).cast("int").alias("shift"))
        .agg(F.count("*").alias("votes"))
    )
    bidirectional_edges = F.stack(
        F.lit(2),
        *ROUTE_KEY,
        "shift",
        *reversed(ROUTE_KEY),
        clocks.wrap_minutes(-F.col("shift")),
    )
    return checkpoint(
        observations_df.select(
            bidirectional_edges.alias("src", "dst", "shift"), "votes"
        )
        .groupBy("src", "dst", "shift")
        .agg(F.sum("votes").alias("votes"))
    )
