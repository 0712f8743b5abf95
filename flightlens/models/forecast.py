"""Forecast daily delay minutes per airport.

Daily totals are too noisy to extrapolate per airport, so the forecast is a product of components
that can each be estimated reliably: the airport's flights per day, its delay per flight, and
network-wide weekday and month seasonality.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.airports import compute_daily_totals
from flightlens.functions.lookups import lookup
from flightlens.models.holdout import report_quality, split_at
from flightlens.scratch import checkpoint

# Smoothing prior: each airport, weekday and month rate includes this many extra average flights.
PRIOR_FLIGHTS = 200

# Aggregate volume over whole weeks so that all weekdays are weighted equally.
_PERIOD_DAYS = 28
_AIRPORT_DAY_KEY = ["originairportid", "forecast_date"]


def forecast(
    history: DataFrame,
    start_date: datetime.date,
    days: int = 28,
    half_life_days: float = 56,
    same_day_correlation: float = 0.1,
) -> DataFrame:
    """Return ``forecast_minutes`` per airport and ``forecast_date``.

    ``history`` is the output of ``compute_daily_totals`` for earlier dates. All of it is used, with
    weights that halve every ``half_life_days``. Volumes are averaged on a square-root scale to
    stabilize their variance. Flights from the same airport and day are correlated through weather,
    so n of them have an effective sample size of ``n / (1 + (n - 1) * same_day_correlation)``
    when estimating the delay per flight.
    """
    age_days = F.datediff(F.lit(start_date), "flightdate") - 1
    n_flights = F.col("flights")
    history = history.withColumns(
        {
            "period": F.floor(age_days / _PERIOD_DAYS),
            "evidence": n_flights / (1 + (n_flights - 1) * same_day_correlation),
            "minutes": F.col("delay_minutes")
            / (1 + (n_flights - 1) * same_day_correlation),
        }
    )
    total_minutes, effective_flights, max_period = history.agg(
        F.sum("minutes"), F.sum("evidence"), F.max("period")
    ).first()
    mean_delay = total_minutes / effective_flights if effective_flights else 0.0

    def estimate_delay(weight: Column | float = 1.0) -> Column:
        minutes, flights = (
            F.sum(weight * F.col(name)) for name in ("minutes", "evidence")
        )
        return (minutes + PRIOR_FLIGHTS * mean_delay) / (flights + PRIOR_FLIGHTS)

    def estimate_seasonality(date_part: str) -> Column:
        rates = (
            history.groupBy(F.expr(f"{date_part}(flightdate)"))
            .agg(estimate_delay())
            .collect()
        )
        factors = {
            str(key): max(rate / mean_delay, 0.0)
            for key, rate in rates
            if mean_delay > 0
        }
        return lookup(factors, F.expr(f"{date_part}(forecast_date)"), 1.0)

    decay = 0.5 ** (_PERIOD_DAYS / half_life_days)
    decay_weight = F.pow(decay, "period")
    total_weight = sum(decay**period for period in range((max_period or 0) + 1))
    flights_per_day = (
        F.sum(decay_weight * F.sqrt("flights")) / total_weight
    ) ** 2 / _PERIOD_DAYS
    levels = (
        history.groupBy("originairportid", "period")
        .agg(*(F.sum(name).alias(name) for name in ("flights", "evidence", "minutes")))
        .groupBy("originairportid")
        .agg(
            F.greatest(
                flights_per_day * estimate_delay(decay_weight), F.lit(0.0)
            ).alias("level")
        )
    )
    dates = F.explode(
        F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), days - 1))
    )
    prediction = (
        F.col("level") * estimate_seasonality("weekday") * estimate_seasonality("month")
    )
    return levels.withColumn("forecast_date", dates).select(
        *_AIRPORT_DAY_KEY, prediction.alias("forecast_minutes")
    )


def backtest(
    flights: DataFrame, start_date: datetime.date, report_dir: str, days: int = 28
) -> DataFrame:
    """Forecast from ``start_date`` using only earlier flights, and join the ``actual_minutes``.

    Reports the squared error of the model and two baselines: repeating the last week, and zero.
    """
    daily_totals = checkpoint(compute_daily_totals(flights))
    history, holdout = split_at(daily_totals, start_date)
    actuals = holdout.selectExpr(
        "originairportid",
        "flightdate AS forecast_date",
        "delay_minutes AS actual_minutes",
    )
    last_week = history.filter(
        F.datediff(F.lit(start_date), "flightdate") <= 7
    ).selectExpr(
        "originairportid",
        "weekday(flightdate) AS weekday",
        "double(delay_minutes) AS last_week",
    )
    comparison = checkpoint(
        forecast(history, start_date, days)
        .join(actuals, _AIRPORT_DAY_KEY, "left")
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(last_week, ["originairportid", "weekday"], "left")
        .fillna(0, ["actual_minutes", "last_week"])
    )
    predictors = [
        F.col("forecast_minutes").alias("model"),
        "last_week",
        F.lit(0.0).alias("zero"),
    ]
    predictions = comparison.unpivot(
        "actual_minutes", predictors, "predictor", "minutes"
    )
    squared_error = F.expr("sum(pow(actual_minutes - minutes, 2)) AS squared_error")
    report_quality(predictions.groupBy("predictor").agg(squared_error), report_dir)
    return comparison.select(*_AIRPORT_DAY_KEY, "actual_minutes", "forecast_minutes")
