"""What the cleaning queries return, stated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from collections.abc import Iterable

from flightlens.schemas import (
    ACTUAL_COLUMNS,
    CAUSES,
    EXPLORATION_SCHEMA,
    EXTRA_COLUMNS,
    NUMERIC_EXTRA_COLUMNS,
    FACT_COLUMNS,
    RAW_COLUMNS,
    ROUTE_KEY,
    TRAFFIC_MEASURES,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, with ``$`` standing for the name."""
    return separator.join(template.replace("$", name) for name in names)


def number_sql(text: str) -> str:
    """A plain decimal in one spelling per value, such as ``-012.5``; otherwise null."""
    digits = f"ltrim(trim({text}), '+-')"
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN
        if(regexp_matches({text}, '-.*[1-9]'), '-0', '0')
        || ltrim(split_part({digits}, '.', 1), '0')
        || '.' || rtrim(split_part({digits}, '.', 2), '0') END"""


def date_sql(text: str) -> str:
    """A real date in either accepted format; otherwise null."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *(\d{{8}}|\d{{4}}-\d\d-\d\d) *')
        AND trim({text}) NOT LIKE '0000%'
        THEN try_strptime(replace(trim({text}), '-', ''), '%Y%m%d')::DATE END"""


def truncate_sql(number: str, sql_type: str = "INTEGER") -> str:
    """The whole part of a ``number_value``; null if it does not fit."""
    return f"TRY_CAST(split_part({number}, '.', 1) AS {sql_type})"


def _fact_value_sql(name: str) -> str:
    if name == "operating_airline":
        return name
    return f"{date_sql(name) if name == 'flightdate' else number_sql(name)} AS {name}"


def _fact_column_sql(name: str) -> str:
    if name in ("flightdate", "operating_airline"):
        return name
    if name == "cancelled":
        return "coalesce(cancelled = '01.', false) AS cancelled"
    return (
        f"{truncate_sql(name, 'BIGINT' if name in ROUTE_KEY else 'INTEGER')} AS {name}"
    )


def _exploration_column_sql(name: str) -> str:
    readings = {
        "string": name,
        "date": date_sql(name),
        "int": truncate_sql(number_sql(name)),
        "double": f"({number_sql(name)})::DOUBLE",
    }
    return f"{readings[EXPLORATION_SCHEMA[name].dataType.simpleString()]} AS {name}"


FACT_SELECT_LIST = expand_template("$", FACT_COLUMNS)
EXPLORATION_COLUMNS = ", ".join(map(_exploration_column_sql, EXPLORATION_SCHEMA.names))


def typed_rows_sql(records: str, keep: str, also_compare: str = "NULL") -> str:
    """``keep`` and the typed fact columns of the records that differ in any compared value."""
    return f"""
        SELECT {keep}, {", ".join(map(_fact_column_sql, FACT_COLUMNS))}
        FROM (SELECT DISTINCT {keep}, {also_compare}, {", ".join(map(_fact_value_sql, FACT_COLUMNS))}
              FROM {records})"""


def mask_cancelled_sql(flights: str) -> str:
    """The rows of a query, without the actuals of cancelled flights."""
    return f"SELECT * REPLACE ({expand_template('if(cancelled, NULL, $) AS $', ACTUAL_COLUMNS)}) FROM ({flights})"


DISTINCT_RECORDS = typed_rows_sql("flight_extracts", "source_file")

CLEAN_FLIGHTS = mask_cancelled_sql(DISTINCT_RECORDS)

CONSERVATIVELY_CLEANED_FLIGHTS = mask_cancelled_sql(
    typed_rows_sql(
        "flight_extracts",
        "source_file",
        ", ".join(
            number_sql(c) if c in NUMERIC_EXTRA_COLUMNS else c for c in EXTRA_COLUMNS
        ),
    )
)

FLIGHT_VERSIONS = mask_cancelled_sql(
    typed_rows_sql(
        f"""(SELECT *, {truncate_sql(number_sql("flight_number_marketing_airline"))} AS flight_number
             FROM flight_extracts)""",
        "marketing_airline_network, flight_number, source_file, line_no, delivered_at, tail_number",
    )
)

LATEST_FLIGHT_VERSIONS = f"""
SELECT * FROM ({FLIGHT_VERSIONS})
WHERE flightdate IS NOT NULL AND marketing_airline_network IS NOT NULL
  AND flight_number IS NOT NULL AND originairportid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flightdate, marketing_airline_network, flight_number, originairportid
    ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1"""

RECORD_COPIES = f"""
SELECT {expand_template("$", RAW_COLUMNS)}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM flight_extracts GROUP BY ALL"""

COMPLETE_FLIGHTS = "SELECT * FROM on_time_performance WHERE COLUMNS(*) IS NOT NULL"

REPORTED_FLIGHTS = f"""
SELECT * FROM on_time_performance
WHERE cancelled IS NOT NULL OR coalesce({expand_template("$", CAUSES)}) IS NOT NULL"""

MASKED_FLIGHTS = mask_cancelled_sql("FROM on_time_performance")

FACT_TEXT = f"SELECT {FACT_SELECT_LIST} FROM flight_extracts"

EXPLORATION_TEXT = (
    f"SELECT {expand_template('$', EXPLORATION_SCHEMA.names)} FROM flight_extracts"
)

RECORD_INTEGERS = f"""
SELECT * EXCLUDE (flightdate, operating_airline, cancelled)
FROM ({typed_rows_sql("flight_extracts", "source_file, line_no")})"""

RECORD_FLAGS = f"""
SELECT source_file, line_no, coalesce({number_sql("cancelled")} = '01.', false) AS cancelled
FROM flight_extracts"""

RECORD_DATES = f"""
SELECT source_file, line_no, {date_sql("flightdate")} AS flightdate FROM flight_extracts"""

DEPARTURE_HOURS = """
SELECT flightdate, operating_airline, originairportid, destairportid, crsdeptime, deptime,
       trunc(deptime / 100)::INTEGER AS deptimehour
FROM on_time_performance"""

FIRST_RECORDS = "SELECT * FROM flight_extracts ORDER BY source_file, line_no LIMIT 5"

CURRENT_AREAS = """
SELECT * FROM world_area_codes
QUALIFY row_number() OVER (PARTITION BY wac ORDER BY islatest IS TRUE DESC, wacseqid2 DESC) = 1"""

CURRENT_AIRPORTS = """
SELECT * FROM master_coordinates
QUALIFY row_number() OVER (PARTITION BY airportid
                           ORDER BY airportislatest IS TRUE DESC, airportseqid DESC) = 1"""

DISTINCT_CARRIERS = """
SELECT *, count(uniquecarrier) OVER (PARTITION BY uniquecarrier) = 1 AS key_ok
FROM (SELECT DISTINCT * FROM carrier_decode)"""

CARRIER_NAMES = """
SELECT uniquecarrier AS operating_airline, min(uniquecarriername) AS carrier_name
FROM carrier_decode GROUP BY ALL"""

TYPED_TRAFFIC = f"""
SELECT * REPLACE ({expand_template("TRY_CAST(trunc($) AS INTEGER) AS $", TRAFFIC_MEASURES)})
FROM t_100_carrier"""
