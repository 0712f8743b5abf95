"""Apply flight corrections by keeping the latest delivered version of each flight key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.text_values import parse_integer
from flightlens.operators.cleaning import convert_records
from flightlens.operators.ordering import latest_per_key

# A flight's business key, and the columns that order its versions.
FLIGHT_KEY = (
    "flightdate",
    "marketing_airline_network",
    "flight_number",
    "originairportid",
)
RECENCY_COLUMNS = ("delivered_at", "source_file", "line_no")


def flight_versions(
    raw_df: DataFrame, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert each raw record to a fact row with its ``FLIGHT_KEY`` and ``RECENCY_COLUMNS``."""
    flight_number = parse_integer("flight_number_marketing_airline").alias(
        "flight_number"
    )
    return convert_records(
        raw_df,
        ["marketing_airline_network", flight_number, *RECENCY_COLUMNS, *passthrough],
    )


def has_complete_key() -> Column:
    """Return a predicate that is true when all ``FLIGHT_KEY`` columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY))


def current_flights(versions: DataFrame) -> DataFrame:
    """Return the full latest record for each flight, dropping records with an incomplete key."""
    return latest_per_key(
        versions.filter(has_complete_key()), FLIGHT_KEY, RECENCY_COLUMNS
    )
