"""DuckDB reference queries for the load jobs. Tests compare their results with the loaded tables."""

from flightlens.operators.duckdb_sql import (
    CARRIER_NAMES,
    CLEAN_FLIGHTS,
    CURRENT_AIRPORTS,
    CURRENT_AREAS,
    DISTINCT_CARRIERS,
    EXPLORATION_COLUMNS,
    FACT_SELECT_LIST,
    LATEST_FLIGHT_VERSIONS,
    expand_template,
)
from flightlens.schemas import ACTUAL_COLUMNS, CAUSES, CLOCK_COLUMNS, ROUTE_KEY

_RULES = {
    "calendar": """year <> year(flightdate) OR month <> month(flightdate)
                   OR dayofmonth <> day(flightdate) OR dayofweek <> isodow(flightdate)""",
    "clock": expand_template(
        "$ < 0 OR $ > 2400 OR $ % 100 > 59", CLOCK_COLUMNS, " OR "
    ),
    "negative_delay": expand_template("$ < 0", CAUSES, " OR "),
    "not_positive": """distance <= 0 OR crselapsedtime <= 0 OR actualelapsedtime <= 0
                       OR airtime <= 0""",
    "airtime": "airtime > actualelapsedtime",
    "cancelled_with_actuals": f"cancelled AND ({expand_template('$ IS NOT NULL', ACTUAL_COLUMNS, ' OR ')})",
}

DELIVERED_FLIGHTS = f"SELECT {FACT_SELECT_LIST} FROM ({CLEAN_FLIGHTS})"

EXPLORATION_TABLE = f"SELECT {EXPLORATION_COLUMNS} FROM flight_extracts"

DIMENSION_SIZES = f"""
SELECT 'world_area_codes' AS table_name, count(*) AS stored_rows, count(DISTINCT wac) AS stored_keys
FROM ({CURRENT_AREAS})
UNION ALL SELECT 'master_coordinates', count(*), count(DISTINCT airportid) FROM ({CURRENT_AIRPORTS})
UNION ALL
SELECT 'carrier_decode', count(*), count(DISTINCT uniquecarrier) FROM ({DISTINCT_CARRIERS})"""

STAR_SCHEMA_COUNTS = f"""
WITH airports AS (
    SELECT airportid, airportwac IS NULL OR airportwac IN (SELECT wac FROM world_area_codes) AS ok
    FROM ({CURRENT_AIRPORTS})
), carriers AS (
    SELECT uniquecarrier, wac IS NULL OR wac IN (SELECT wac FROM world_area_codes) AS ok
    FROM ({DISTINCT_CARRIERS})
), movements AS (
    SELECT is_flight,
           (origin IS NULL OR origin IN (SELECT airportid FROM airports WHERE ok))
           AND (dest IS NULL OR dest IN (SELECT airportid FROM airports WHERE ok))
           AND (code IS NULL OR code IN (SELECT uniquecarrier FROM carriers WHERE ok)) AS passes
    FROM (SELECT true, originairportid, destairportid, operating_airline FROM ({CLEAN_FLIGHTS})
          UNION ALL SELECT false, originairportid, destairportid, uniquecarrier FROM t_100_carrier
         ) AS candidates(is_flight, origin, dest, code)
)
SELECT *, candidate_rows - loaded_rows AS rejected_rows FROM (
    SELECT 'world_area_codes', count(DISTINCT wac), count(DISTINCT wac) FROM world_area_codes
    UNION ALL SELECT 'master_coordinates', count(*), count(*) FILTER (ok) FROM airports
    UNION ALL
    SELECT 'carrier_decode', count(*), count(DISTINCT uniquecarrier) FILTER (ok) FROM carriers
    UNION ALL
    SELECT 'on_time_performance', count(*), count(*) FILTER (passes) FROM movements WHERE is_flight
    UNION ALL
    SELECT 't_100_carrier', count(*), count(*) FILTER (passes) FROM movements WHERE NOT is_flight
) AS counts(table_name, candidate_rows, loaded_rows)"""

UNSEEN_FLIGHTS = f"{DELIVERED_FLIGHTS} EXCEPT SELECT * FROM on_time_performance"

COMPACTION_COUNTS = """
SELECT year, month, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(copies - 1)::BIGINT AS rows_removed
FROM (SELECT *, count(*) AS copies FROM on_time_performance GROUP BY ALL) GROUP BY ALL"""

RULE_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT *, '{name}' AS broken_rule FROM on_time_performance WHERE {condition}"
    for name, condition in _RULES.items()
)

WIDE_FLIGHTS = f"""
WITH places AS (FROM ({CURRENT_AIRPORTS}) LEFT JOIN ({CURRENT_AREAS}) ON airportwac = wac)
SELECT f.*, carrier_name,
       o.airport AS origin_code, o.airportcityname AS origin_city, o.wacname AS origin_area,
       d.airport AS dest_code, d.airportcityname AS dest_city, d.wacname AS dest_area
FROM on_time_performance f
LEFT JOIN ({CARRIER_NAMES}) names ON f.operating_airline = names.operating_airline
LEFT JOIN places o ON originairportid = o.airportid
LEFT JOIN places d ON destairportid = d.airportid"""

CURRENT_FLIGHTS = (
    f"SELECT * EXCLUDE (delivered_at, tail_number) FROM ({LATEST_FLIGHT_VERSIONS})"
)

DELAY_SUMMARY = f"""
SELECT year, month, originairportid, count(*) AS flights, {expand_template("avg($) AS avg$", CAUSES)}
FROM (FROM on_time_performance UNION ALL {DELIVERED_FLIGHTS}) GROUP BY ALL"""

CARRIER_CONTROL_TOTALS = f"""
SELECT year, month, operating_airline, count(*) AS flights,
       count(*) FILTER (cancelled) AS cancelled_flights,
       coalesce(sum(distance), 0)::BIGINT AS miles,
       sum({expand_template("coalesce($, 0)::BIGINT", CAUSES, " + ")})::BIGINT AS delay_minutes
FROM ({CLEAN_FLIGHTS}) GROUP BY ALL"""


def _mode_sql(column: str, keys: tuple[str, ...]) -> str:
    return f"""(
        SELECT o.{column} FROM on_time_performance o
        WHERE o.{column} > 0 AND {expand_template("o.$ = f.$", keys, " AND ")}
        GROUP BY o.{column} ORDER BY count(*) DESC, o.{column} LIMIT 1)"""


_IMPUTATION_EXPRESSIONS = {
    "flightdate": "if(year BETWEEN 1 AND 9999, try(make_date(year, month, dayofmonth)), NULL)",
    "year": "year(flightdate)::INT",
    "month": "month(flightdate)::INT",
    "dayofmonth": "day(flightdate)::INT",
    "dayofweek": "isodow(flightdate)::INT",
    "crselapsedtime": _mode_sql(
        "crselapsedtime", (*ROUTE_KEY, "crsdeptime", "crsarrtime")
    ),
    "distance": _mode_sql("distance", ROUTE_KEY),
}

REPAIRED_FLIGHTS = f"""
SELECT {FACT_SELECT_LIST}, repaired_columns FROM (
    SELECT * REPLACE ({expand_template("coalesce($, new_$) AS $", _IMPUTATION_EXPRESSIONS)}) FROM (
        SELECT *, concat_ws(',', {expand_template("if($ IS NULL AND new_$ IS NOT NULL, '$', NULL)", _IMPUTATION_EXPRESSIONS)})
                  AS repaired_columns
        FROM (SELECT *, {", ".join(f"{value} AS new_{name}" for name, value in _IMPUTATION_EXPRESSIONS.items())}
              FROM on_time_performance f)))"""
