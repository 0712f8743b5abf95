"""DuckDB reference queries that the tests compare with the streaming jobs' final output."""

from flightlens.analytics.duckdb_sql import FLIGHTS, build_chart_series_sql
from flightlens.operators.duckdb_sql import (
    CLEAN_FLIGHTS,
    FACT_SELECT_LIST,
    FLIGHT_VERSIONS,
)

DELIVERED_CHART_SERIES = build_chart_series_sql(CLEAN_FLIGHTS)

DISTINCT_FLIGHTS = f"SELECT DISTINCT {FACT_SELECT_LIST} FROM ({CLEAN_FLIGHTS})"

UNKNOWN_KEYS = f"""
SELECT * FROM (
    SELECT source_file, line_no, originairportid, destairportid, operating_airline,
           originairportid IS NOT NULL AND NOT EXISTS (
               FROM master_coordinates WHERE airportid = originairportid) AS unknown_origin,
           destairportid IS NOT NULL AND NOT EXISTS (
               FROM master_coordinates WHERE airportid = destairportid) AS unknown_dest,
           operating_airline IS NOT NULL AND NOT EXISTS (
               FROM carrier_decode WHERE uniquecarrier = operating_airline) AS unknown_airline
    FROM ({FLIGHT_VERSIONS}))
WHERE unknown_origin OR unknown_dest OR unknown_airline"""

AIRPORT_WINDOWS = f"""
SELECT originairportid, period_start, count(*) AS flights,
       count(*) FILTER (cancelled) AS cancelled_flights, sum(delay)::BIGINT AS delay_minutes
FROM (SELECT *, flightdate + to_minutes(crsdeptime_min // 180 * 180 - unnest([0, 180]))
                AS period_start
      FROM {FLIGHTS})
WHERE originairportid IS NOT NULL AND period_start IS NOT NULL GROUP BY ALL"""
