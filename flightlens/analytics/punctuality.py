"""On-time performance by carrier, marketing network and schedule, plus departure timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import clocks, delays
from flightlens.functions.text_values import is_one, parse_double
from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.dimensions import carrier_names
from flightlens.schemas import ROUTE_KEY

# A departure that appears earlier than this relative to schedule is treated as next-day.
MIN_DEPARTURE_DELAY_MINUTES = -180


def filter_scheduled_flights(flights_df: DataFrame) -> DataFrame:
    """Keep flights with a non-null date and a valid scheduled departure time."""
    return flights_df.filter(
        F.col("flightdate").isNotNull() & clocks.is_valid_clock("crsdeptime")
    )


def with_departure_times(flights_df: DataFrame) -> DataFrame:
    """Apply ``filter_scheduled_flights`` and add local departure timestamps and delay in minutes.

    ``actual_departure`` and ``departure_delay`` are null for cancelled flights and invalid times.
    """
    scheduled_departure = clocks.local_timestamp("flightdate", "crsdeptime")
    delay = F.when(
        ~delays.is_cancelled(),
        clocks.minutes_between("crsdeptime", "deptime", MIN_DEPARTURE_DELAY_MINUTES),
    )
    return filter_scheduled_flights(flights_df).withColumns(
        {
            "scheduled_departure": scheduled_departure,
            "actual_departure": clocks.add_minutes(scheduled_departure, delay),
            "departure_delay": delay,
        }
    )


def rank_carriers_by_year(flights_df: DataFrame, carriers_df: DataFrame) -> DataFrame:
    """Rank operating carriers by on-time rate per year and total their carrier-caused delay."""
    metrics_df = (
        filter_all_not_null(flights_df, ["year", "operating_airline"])
        .groupBy("year", "operating_airline")
        .agg(
            *delays.punctuality_aggregates(),
            delays.sum_or_zero("carrierdelay").alias("own_minutes"),
        )
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("on_time_rate")))
    names_df = carrier_names(carriers_df)
    return metrics_df.join(names_df, "operating_airline", "left").select(
        "year",
        *names_df.columns,
        *metrics_df.columns[2:],
        rank.alias("punctuality_rank"),
    )


def compute_punctuality_by_schedule(flights_df: DataFrame) -> DataFrame:
    """Compute on-time metrics per ``weekday`` (Monday is 1) and ``scheduled_hour``.

    ``avg_delay`` covers all non-cancelled flights, including those that were on time.
    """
    group_cols = [
        (F.weekday("flightdate") + 1).alias("weekday"),
        clocks.clock_hour("crsdeptime").alias("scheduled_hour"),
    ]
    avg_delay = F.avg(F.when(~delays.is_cancelled(), delays.total_delay())).alias(
        "avg_delay"
    )
    return (
        filter_scheduled_flights(flights_df)
        .groupBy(*group_cols)
        .agg(*delays.punctuality_aggregates(), avg_delay)
    )


def compute_padding_by_route(flights_df: DataFrame) -> DataFrame:
    """Compare scheduled and actual gate-to-gate minutes per carrier and route.

    Schedule padding masks delay, so on-time rates are only comparable when padding is similar.
    ``overrun_share`` is the fraction of flights that took longer than scheduled.
    """
    valid_df = flights_df.filter(~delays.is_cancelled()).filter(
        "crselapsedtime > 0 AND actualelapsedtime > 0"
    )
    group_cols = ["operating_airline", *ROUTE_KEY]
    padding = F.col("crselapsedtime") - F.col("actualelapsedtime")
    return (
        filter_all_not_null(valid_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flights"),
            F.avg("crselapsedtime").alias("avg_scheduled_minutes"),
            F.avg(padding).alias("avg_padding_minutes"),
            (F.count_if(padding < 0) / F.count("*")).alias("overrun_share"),
        )
    )


def compute_punctuality_by_network(raw_df: DataFrame) -> DataFrame:
    """Aggregate departure and arrival delays per marketing network and operating carrier.

    ``raw_df`` holds unparsed string columns.
    """
    group_cols = ["marketing_airline_network", "operating_airline"]
    is_cancelled = is_one("cancelled")
    parsed_df = raw_df.select(
        *group_cols,
        is_cancelled.alias("cancelled"),
        *(
            F.when(~is_cancelled, parse_double(name)).alias(name)
            for name in ("depdelay", "arrdelay")
        ),
    )
    return parsed_df.groupBy(*group_cols).agg(
        *delays.flight_counts(),
        F.avg("depdelay").alias("avg_dep_delay"),
        F.avg("arrdelay").alias("avg_arr_delay"),
        F.count_if(F.col("arrdelay") >= delays.LATE_ARRIVAL_MINUTES).alias(
            "late_arrivals"
        ),
    )
