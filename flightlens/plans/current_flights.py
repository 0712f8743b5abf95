"""A table with one row per flight, where corrections are upserted over earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.clocks import year_month_key
from flightlens.operators.corrections import (
    current_flights,
    flight_versions,
    has_complete_key,
)
from flightlens.schemas import BIGINT, FACT_SCHEMA, INT, STRING, TIMESTAMP, schema_of
from flightlens.sinks.merging import append_new_rows, merge
from flightlens.sinks.parquet_table import ParquetTable

_PROVENANCE_SCHEMA = schema_of(
    marketing_airline_network=STRING,
    flight_number=INT,
    delivered_at=TIMESTAMP,
    source_file=STRING,
    line_no=BIGINT,
)


class CurrentFlights:
    """The flights table under ``folder``, plus a quarantine for records with an incomplete key.

    Rows are partitioned by the month of ``flightdate``. Unlike the reported month, the date is part
    of the flight key, so a correction always lands in the same partition as the row it replaces.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = schema_of(_PROVENANCE_SCHEMA, FACT_SCHEMA, flight_month=INT)
        self.table = ParquetTable(spark, f"{folder}/flights", schema, ["flight_month"])
        self.quarantine = ParquetTable(
            spark, f"{folder}/unidentified", schema_of(_PROVENANCE_SCHEMA, FACT_SCHEMA)
        )

    def upsert(self, raw: DataFrame) -> None:
        """Merge delivered records into the table. Calls are idempotent and order-independent.

        Stored rows keep their delivery time, so a late-arriving older record cannot overwrite them.
        """
        versions = flight_versions(raw)
        append_new_rows(self.quarantine, versions.filter(~has_complete_key()))
        updates = versions.withColumn("flight_month", year_month_key("flightdate"))
        merge(self.table, updates, current_flights)

    def read(self) -> DataFrame:
        """Return one row per flight, including its provenance columns."""
        return self.table.read().drop("flight_month")
