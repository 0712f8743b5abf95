"""Load jobs for the area, airport and carrier dimensions and the traffic table.

Each job creates its typed table if it does not exist and returns the table's updated contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlens.operators.cleaning import convert_traffic
from flightlens.operators.dimensions import (
    current_airports,
    current_areas,
    distinct_carriers,
)
from flightlens.schemas import (
    AIRPORTS_SCHEMA,
    AREAS_SCHEMA,
    BOOLEAN,
    CARRIERS_SCHEMA,
    TRAFFIC_SCHEMA,
    schema_of,
)
from flightlens.sinks.merging import merge
from flightlens.sinks.parquet_table import ParquetTable


def store_areas(versions: DataFrame, path: str) -> DataFrame:
    """Upsert versions into the current areas table. Order and batching do not matter."""
    table = ParquetTable(versions.sparkSession, path, AREAS_SCHEMA)
    merge(table, versions, current_areas)
    return table.read()


def store_airports(versions: DataFrame, path: str) -> DataFrame:
    """Upsert versions into the current airports table. Order and batching do not matter."""
    table = ParquetTable(versions.sparkSession, path, AIRPORTS_SCHEMA)
    merge(table, versions, current_airports)
    return table.read()


def store_carriers(carriers: DataFrame, path: str) -> DataFrame:
    """Insert new carrier rows and recompute ``key_ok`` for all rows."""
    table = ParquetTable(
        carriers.sparkSession, path, schema_of(CARRIERS_SCHEMA, key_ok=BOOLEAN)
    )
    table.replace(distinct_carriers(carriers.unionByName(table.read().drop("key_ok"))))
    return table.read()


def store_traffic(raw_traffic: DataFrame, path: str, load_id: str) -> DataFrame:
    """Append monthly traffic data once per ``load_id``. Duplicate rows are preserved."""
    table = ParquetTable(raw_traffic.sparkSession, path, TRAFFIC_SCHEMA)
    table.append_once(convert_traffic(raw_traffic), load_id)
    return table.read()
