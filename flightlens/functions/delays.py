"""Delay metrics over typed fact rows, shared by all analyses to keep results consistent."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.schemas import CAUSES

# Minimum arrival delay at which a flight counts as late and its delay causes are reported.
LATE_ARRIVAL_MINUTES = 15


def total_delay() -> Column:
    """Return the sum of a flight's five delay causes in minutes, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({cause}, 0L)" for cause in CAUSES))


def is_cancelled() -> Column:
    """Return true for cancelled flights, treating a null flag as not cancelled."""
    return F.col("cancelled").eqNullSafe(True)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def cause_averages() -> list[Column]:
    """Return an ``avg<cause>`` aggregate per cause, averaged over the flights that report it."""
    return [F.avg(cause).alias(f"avg{cause}") for cause in CAUSES]


def flight_counts() -> list[Column]:
    """Return the ``flights`` and ``cancelled_flights`` aggregates."""
    return [
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
    ]


def punctuality_aggregates() -> list[Column]:
    """Return the ``flight_counts`` aggregates plus ``delayed_flights`` and ``on_time_rate``.

    A flight is on time if it is neither cancelled nor delayed.
    """
    is_flown = ~is_cancelled()
    is_delayed = total_delay() > 0
    return [
        *flight_counts(),
        F.count_if(is_flown & is_delayed).alias("delayed_flights"),
        (F.count_if(is_flown & ~is_delayed) / F.count("*")).alias("on_time_rate"),
    ]


def explode_causes(metrics_fn: Callable[[str], Mapping[str, Column]]) -> Column:
    """Explode each row into one row per cause, with ``cause`` and the ``metrics_fn`` columns."""

    def build_cause_struct(cause: str) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics_fn(cause).items()]
        return F.struct(F.lit(cause).alias("cause"), *metric_cols)

    return F.inline(F.array(*map(build_cause_struct, CAUSES)))
