"""Delay propagation per aircraft and day. Tail numbers are only available in the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.clocks import minutes_between
from flightlens.functions.delays import total_delay
from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.corrections import (
    FLIGHT_KEY,
    RECENCY_COLUMNS,
    current_flights,
    flight_versions,
)
from flightlens.operators.distribution import detect_hot_keys, shuffle_partitions
from flightlens.operators.ordering import latest_per_key

AIRCRAFT_DAY_KEY = ("tail_number", "flightdate")
LEG_KEY = (*AIRCRAFT_DAY_KEY, "crsdeptime")

_ARRIVAL_COLUMNS = ("destairportid", "crsarrtime", "cancelled", "delay")
_MAX_OVERLAP_MINUTES = 360


def deduplicate_legs(raw: DataFrame) -> DataFrame:
    """Return the current flights, deduplicated by aircraft, date and scheduled departure.

    This caps the legs per aircraft-day at the number of distinct clock times, regardless of input.
    The result is partitioned by aircraft-day and sorted by scheduled departure, so a window over
    the aircraft-day needs no further shuffle or sort.
    """
    versions = (
        flight_versions(raw, ["tail_number"])
        .withColumn("delay", total_delay())
        .select(
            *FLIGHT_KEY,
            *RECENCY_COLUMNS,
            "tail_number",
            "crsdeptime",
            "lateaircraftdelay",
            *_ARRIVAL_COLUMNS,
        )
    )
    flights = filter_all_not_null(current_flights(versions), LEG_KEY)
    is_hot_key = detect_hot_keys(
        filter_all_not_null(versions, AIRCRAFT_DAY_KEY), AIRCRAFT_DAY_KEY
    )
    if is_hot_key is not None:
        # Deduplicate hot keys (e.g. placeholder tail numbers) before repartitioning to limit skew.
        deduplicated_hot_legs = latest_per_key(
            flights.filter(is_hot_key), LEG_KEY, RECENCY_COLUMNS
        )
        flights = flights.filter(~is_hot_key).unionByName(deduplicated_hot_legs)
    # Without an explicit partition count, Spark coalesces these highly compressed partitions,
    # resulting in fewer, larger sorts.
    partitioned = flights.repartition(shuffle_partitions(flights), *AIRCRAFT_DAY_KEY)
    return latest_per_key(partitioned, LEG_KEY, RECENCY_COLUMNS)


def find_delay_propagation_chains(raw: DataFrame) -> DataFrame:
    """Return the root leg of each late-aircraft delay chain, with its knock-on legs and minutes.

    A leg continues a chain if it reports late-aircraft delay and departs from the previous leg's
    destination.
    """
    day_window = _aircraft_day_window()
    continues_chain = (F.col("lateaircraftdelay") > 0) & (
        F.col("originairportid") == F.lag("destairportid").over(day_window)
    )
    is_root = F.col("is_root")
    return (
        deduplicate_legs(raw)
        .withColumn("is_root", ~continues_chain.eqNullSafe(True))
        .withColumn(
            "root_time", F.max(F.when(is_root, F.col("crsdeptime"))).over(day_window)
        )
        .withColumn("is_followed", ~F.lead(is_root, default=True).over(day_window))
        .filter(~is_root | F.col("is_followed"))
        .groupBy(*AIRCRAFT_DAY_KEY, F.col("root_time").alias("crsdeptime"))
        .agg(
            F.max(F.when(is_root, F.col("originairportid"))).alias("originairportid"),
            F.max(F.when(is_root, F.col("delay"))).alias("root_delay"),
            F.count_if(~is_root).cast("int").alias("knock_on_legs"),
            F.sum(F.when(~is_root, F.col("lateaircraftdelay"))).alias(
                "knock_on_minutes"
            ),
        )
    )


def compute_turnaround_risk(raw: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Compute how often an arrival delay propagates to the next leg, by scheduled ground time.

    A turnaround is two consecutive non-cancelled legs that connect at the same airport, so both
    times share a time zone. ``ground_minutes`` is the bucket's lower bound and is negative for
    overlapping schedules. ``pass_on_rate`` is the share of delayed arrivals whose next leg reported
    late-aircraft delay.
    """
    day_window = _aircraft_day_window()
    inbound_columns = {
        f"inbound_{name}": F.lag(name).over(day_window) for name in _ARRIVAL_COLUMNS
    }
    ground_time = minutes_between(
        "inbound_crsarrtime", "crsdeptime", earliest=-_MAX_OVERLAP_MINUTES
    )
    bucket = (F.floor(ground_time / bucket_minutes) * bucket_minutes).cast("int")
    arrived_late = F.col("inbound_delay") > 0
    knock_on_delay = F.when(
        arrived_late & (F.col("lateaircraftdelay") > 0), F.col("lateaircraftdelay")
    )
    return (
        deduplicate_legs(raw)
        .withColumns(inbound_columns)
        .filter(
            "originairportid = inbound_destairportid AND NOT (cancelled OR inbound_cancelled)"
        )
        .filter(ground_time.isNotNull())
        .groupBy(bucket.alias("ground_minutes"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.count_if(arrived_late).alias("delayed_arrivals"),
            F.try_divide(F.count(knock_on_delay), F.count_if(arrived_late)).alias(
                "pass_on_rate"
            ),
            F.avg(knock_on_delay).alias("avg_knock_on_minutes"),
        )
    )


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy(*AIRCRAFT_DAY_KEY).orderBy("crsdeptime")
