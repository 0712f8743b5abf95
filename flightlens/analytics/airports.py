"""Airport delay metrics: geographic rollups, daily trends, congestion and taxi times.

Flights are pre-aggregated by day or minute before any window function is applied, so window size
depends on the time range rather than the airport's traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.analytics.punctuality import filter_scheduled_flights
from flightlens.functions.clocks import MINUTES_PER_DAY, clock_minutes, minutes_between
from flightlens.functions.delays import is_cancelled, sum_or_zero, total_delay
from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.dimensions import airports_with_areas
from flightlens.schemas import CAUSES
from flightlens.scratch import checkpoint


def compute_geographic_totals(
    flights: DataFrame, airports: DataFrame, areas: DataFrame
) -> DataFrame:
    """Roll up flights and minutes per cause by ``geo_level``: origin airport, area, country, all."""
    per_airport = checkpoint(
        flights.groupBy(F.col("originairportid").alias("airportid")).agg(
            F.count("*").alias("flights"),
            *(F.sum(c).alias(f"{c}_minutes") for c in CAUSES),
        )
    )
    totals = [sum_or_zero(name).alias(name) for name in per_airport.columns[1:]]
    geo_keys = ["countrycode", "wac", "airportid"]
    geo_lookup = airports_with_areas(airports, areas).select(*geo_keys)
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'airport' WHEN 1 THEN 'area' ELSE 'country' END"
    )
    subtotals = (
        per_airport.join(geo_lookup, "airportid", "left")
        .groupingSets([geo_keys, geo_keys[:2], geo_keys[:1]], *geo_keys)
        .agg(level.alias("geo_level"), *totals)
        .select("geo_level", *geo_keys, *per_airport.columns[1:])
    )
    grand_total = per_airport.agg(F.lit("all").alias("geo_level"), *totals)
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def compute_daily_totals(flights: DataFrame) -> DataFrame:
    """Aggregate departures, cancelled or delayed flights, and delay minutes by airport and day."""
    group_keys = ["originairportid", "flightdate"]
    return (
        filter_all_not_null(flights, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled() | (total_delay() > 0)).alias("affected_flights"),
            F.sum(total_delay()).alias("delay_minutes"),
            sum_or_zero("weatherdelay").alias("weather_minutes"),
        )
    )


def compute_rolling_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute flights and delay per airport, daily and over the trailing ``days`` calendar days."""
    window = (
        Window.partitionBy("originairportid")
        .orderBy(F.unix_date("flightdate"))
        .rangeBetween(1 - days, 0)
    )
    flight_count = F.sum("flights").over(window)
    delay_minutes = F.sum("delay_minutes").over(window)
    return compute_daily_totals(flights).select(
        "originairportid",
        "flightdate",
        "flights",
        "delay_minutes",
        flight_count.alias(f"flights_{days}d"),
        delay_minutes.alias(f"delay_minutes_{days}d"),
        (delay_minutes / flight_count).alias(f"avg_delay_{days}d"),
    )


def find_disruption_streaks(flights: DataFrame, factor: int = 2) -> DataFrame:
    """Find streaks of days when an airport's affected share exceeds ``factor`` times its baseline.

    A flight is affected if it is cancelled or delayed. A day without flights ends a streak.
    """
    window = Window.partitionBy("originairportid")
    # Cross-multiply as decimals so the share comparison stays exact for any flight count.
    daily_affected, daily_flights = (
        F.col(c).cast("decimal(19,0)") for c in ("affected_flights", "flights")
    )
    total_affected = F.sum(daily_affected).over(window)
    total_flights = F.sum(daily_flights).over(window)
    is_disrupted = (
        daily_affected * total_flights > daily_flights * factor * total_affected
    )
    streak_id = F.unix_date("flightdate") - F.row_number().over(
        window.orderBy("flightdate")
    )
    daily_totals = compute_daily_totals(flights)
    return (
        daily_totals.withColumn("disrupted", is_disrupted)
        .filter("disrupted")
        .withColumn("run", streak_id)
        .groupBy("originairportid", "run")
        .agg(
            F.min("flightdate").alias("first_date"),
            F.max("flightdate").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            *(F.sum(name).alias(name) for name in daily_totals.columns[2:]),
        )
        .drop("run")
    )


def compute_congestion_profile(
    flights: DataFrame, radius_minutes: int = 30
) -> DataFrame:
    """Aggregate NAS delay by airport and number of other departures within ``radius_minutes``.

    Departures are counted per scheduled minute and summed in a sliding window partitioned by airport
    and day. Rows near midnight are replicated to the adjacent day so its windows count them too.
    """
    midnight = F.unix_date("flightdate").cast("bigint") * MINUTES_PER_DAY
    epoch_minute = midnight + clock_minutes("crsdeptime")
    minute_totals = (
        filter_scheduled_flights(filter_all_not_null(flights, ["originairportid"]))
        .select("originairportid", "nasdelay", epoch_minute.alias("minute"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.floor((F.col("minute") - radius_minutes) / MINUTES_PER_DAY),
                    F.floor((F.col("minute") + radius_minutes) / MINUTES_PER_DAY),
                )
            ),
        )
        .groupBy("originairportid", "day", "minute")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("nasdelay") > 0).alias("nas_delayed_flights"),
            sum_or_zero("nasdelay").alias("nas_minutes"),
        )
    )
    day_window = Window.partitionBy("originairportid", "day")
    sliding_window = day_window.orderBy("minute").rangeBetween(
        -radius_minutes, radius_minutes
    )
    return (
        minute_totals.withColumn(
            "nearby_departures", F.sum("flights").over(sliding_window) - 1
        )
        .filter(F.col("day") == F.floor(F.col("minute") / MINUTES_PER_DAY))
        .groupBy("originairportid", "nearby_departures")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("nas_delayed_flights").alias("nas_delayed_flights"),
            (F.sum("nas_minutes") / F.sum("flights")).alias("avg_nas_minutes"),
        )
    )


def compute_taxi_times(flights: DataFrame) -> DataFrame:
    """Aggregate taxi minutes by airport: gate to take-off (``out``) and landing to gate (``in``)."""
    phases = F.stack(
        F.lit(2),
        *("originairportid", F.lit("out"), minutes_between("deptime", "wheelsoff")),
        *("destairportid", F.lit("in"), minutes_between("wheelson", "arrtime")),
    )
    taxi_times = flights.filter(~is_cancelled()).select(
        phases.alias("airportid", "phase", "minutes")
    )
    return (
        filter_all_not_null(taxi_times)
        .groupBy("airportid", "phase")
        .agg(
            F.count("*").alias("flights"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )
