"""Imputation of missing values in stored flights using existing data in the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.distribution import broadcast_if_small
from flightlens.schemas import FACT_COLUMNS, ROUTE_KEY

_SCHEDULE_KEY = (*ROUTE_KEY, "crsdeptime", "crsarrtime")


def impute_missing_values(flights: DataFrame) -> DataFrame:
    """Impute nulls where possible and list the imputed columns in ``repaired_columns``.

    Calendar fields are derived from the date, and the date from those fields if they are valid.
    Distance uses the mode per route, and scheduled duration the mode per route and scheduled
    times; ties resolve to the smallest value. Imputation uses only original values, never imputed
    ones. Non-null values are preserved even if incorrect, and the row count is unchanged.
    """
    date_string = F.format_string("%04d-%02d-%02d", "year", "month", "dayofmonth")
    fill_exprs = {
        "flightdate": F.when(
            F.col("year").between(1, 9999), date_string.try_cast("date")
        ),
        "year": F.year("flightdate"),
        "month": F.month("flightdate"),
        "dayofmonth": F.dayofmonth("flightdate"),
        "dayofweek": F.weekday("flightdate") + 1,
        "crselapsedtime": F.col("usual_crselapsedtime"),
        "distance": F.col("usual_distance"),
    }
    imputed_names = (
        F.when(F.isnull(name) & value.isNotNull(), name)
        for name, value in fill_exprs.items()
    )
    return (
        flights.join(
            _mode_per_key(flights, "distance", ROUTE_KEY), list(ROUTE_KEY), "left"
        )
        .join(
            _mode_per_key(flights, "crselapsedtime", _SCHEDULE_KEY),
            list(_SCHEDULE_KEY),
            "left",
        )
        .select(
            *(
                F.coalesce(name, fill_exprs.get(name, name)).alias(name)
                for name in FACT_COLUMNS
            ),
            F.concat_ws(",", *imputed_names).alias("repaired_columns"),
        )
    )


def _mode_per_key(flights: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent positive value as ``usual_<column>``, only for groups with nulls."""
    counts = (
        filter_all_not_null(flights, keys)
        .groupBy(*keys, column)
        .agg(F.count("*").alias("uses"))
    )
    sort_key = F.when(F.col(column) > 0, F.struct(-F.col("uses"), column))
    modes = counts.groupBy(*keys).agg(
        F.min(sort_key)[column].alias(f"usual_{column}"),
        F.bool_or(F.isnull(column)).alias("has_gap"),
    )
    return broadcast_if_small(modes.filter("has_gap").drop("has_gap"))
