"""Breakdown of the five delay causes by time, route and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.delays import explode_causes, sum_or_zero, total_delay
from flightlens.operators.columns import (
    filter_all_not_null,
    keep_any_filled,
    add_missing_labels,
)
from flightlens.operators.ordering import top_per_group, with_running_total
from flightlens.schemas import CAUSES, ROUTE_KEY

PERCENTILES = (50, 90, 99)


def unpivot_positive_delays(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Unpivot positive delays to one row per flight and cause: ``keys``, ``cause``, ``delay``."""
    delayed = flights.filter(" OR ".join(f"{cause} > 0" for cause in CAUSES))
    return delayed.unpivot(list(keys), list(CAUSES), "cause", "delay").filter(
        "delay > 0"
    )


def compute_cause_shares(flights: DataFrame) -> DataFrame:
    """Compute each cause's delay minutes and share of total delay.

    Also count the flights for which the cause is non-null, positive and the main cause. Ties for a
    flight's main cause resolve to the first column in ``CAUSES``.
    """
    max_delay = F.greatest(*CAUSES)
    main_cause = F.coalesce(
        *(F.when(F.col(cause) == max_delay, cause) for cause in CAUSES)
    )
    with_main_cause = flights.withColumn(
        "main_cause", F.when(max_delay > 0, main_cause)
    )
    return with_main_cause.select(
        explode_causes(
            lambda cause: {
                "minutes": sum_or_zero(cause),
                "reporting_flights": F.count(cause),
                "affected_flights": F.count_if(F.col(cause) > 0),
                "main_cause_flights": F.count_if(F.col("main_cause") == cause),
                "share": _share_of_minutes(cause),
            }
        )
    )


def compute_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compute each cause's monthly delay minutes, mean and share, with the prior-year mean."""
    cause_metrics = explode_causes(
        lambda cause: {
            "minutes": sum_or_zero(cause),
            "reporting_flights": F.count(cause),
            "avg_delay": F.avg(cause),
            "share": _share_of_minutes(cause),
        }
    )
    window = Window.partitionBy("month", "cause").orderBy("year")
    has_prior_year = F.lag("year").over(window) == F.col("year").cast("bigint") - 1
    prior_year_avg = F.when(
        has_prior_year & F.col("month").isNotNull(), F.lag("avg_delay").over(window)
    )
    monthly_metrics = flights.groupBy("year", "month").agg(cause_metrics)
    return monthly_metrics.withColumn("avg_delay_year_before", prior_year_avg)


def get_top_routes_by_delay(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by total delay minutes for each month and cause."""
    valid_flights = filter_all_not_null(flights, ["flightdate", *ROUTE_KEY])
    route_delays = (
        unpivot_positive_delays(
            valid_flights,
            F.trunc("flightdate", "month").alias("month_start"),
            *ROUTE_KEY,
        )
        .groupBy("month_start", "cause", *ROUTE_KEY)
        .agg(F.sum("delay").alias("minutes"), F.count("*").alias("affected_flights"))
    )
    top_routes = top_per_group(
        route_delays, ["month_start", "cause"], [F.desc("minutes"), *ROUTE_KEY], top_n
    )
    return top_routes.select(
        "month_start", "cause", "place", *ROUTE_KEY, "minutes", "affected_flights"
    )


def fit_distance_regression(flights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of delay on distance per cause, with Pearson correlation."""
    variables = ("delay", "distance")
    # Comparing min and max is exact; a constant column's floating-point variance may be nonzero.
    delay_varies, distance_varies = (F.min(name) < F.max(name) for name in variables)
    stddev_product = F.stddev_pop("delay") * F.stddev_pop("distance")
    observations = keep_any_filled(flights, CAUSES).unpivot(
        "distance", list(CAUSES), "cause", "delay"
    )
    regressions = (
        filter_all_not_null(observations)
        .groupBy("cause")
        .agg(
            F.count("*").alias("flights"),
            F.when(distance_varies, F.regr_slope(*variables)).alias("slope"),
            F.when(distance_varies, F.regr_intercept(*variables)).alias("intercept"),
            F.when(
                distance_varies & delay_varies, F.covar_pop(*variables) / stddev_product
            ).alias("correlation"),
        )
    )
    return add_missing_labels(regressions, "cause", CAUSES).fillna(0, ["flights"])


def compute_carrier_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of positive delays by carrier and cause.

    Using a cumulative histogram avoids collecting or sorting each carrier's individual flights.
    """
    group_keys = ["operating_airline", "cause"]
    histogram = (
        unpivot_positive_delays(flights, "operating_airline")
        .groupBy(*group_keys, "delay")
        .count()
    )
    cumulative = with_running_total(
        histogram, group_keys, F.col("delay"), F.col("count")
    )
    percentiles = [
        F.expr(
            f"min(if(running_total * 100 >= group_total * {pct}, delay, NULL)) AS p{pct}"
        )
        for pct in PERCENTILES
    ]
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("affected_flights"),
        *percentiles,
        F.max("delay").alias("max_delay"),
    )


def _share_of_minutes(cause: str) -> Column:
    return F.try_divide(sum_or_zero(cause), F.sum(total_delay()))
