"""What the checks return, stated in DuckDB SQL. The tests compare the two."""

from flightlens.operators.cleaning import NUMERIC_FACT_COLUMNS
from flightlens.operators.duckdb_sql import (
    CONSERVATIVELY_CLEANED_FLIGHTS,
    CLEAN_FLIGHTS,
    DISTINCT_RECORDS,
    FLIGHT_VERSIONS,
    date_sql,
    expand_template,
    number_sql,
    truncate_sql,
)
from flightlens.schemas import (
    ACTUAL_COLUMNS,
    CAUSES,
    FACT_COLUMNS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
)
from flightlens.sources.duckdb_sql import CSV_FIELDS

INFERRED_TYPES = rf"""
WITH {CSV_FIELDS}, cells AS (
    SELECT file_path, column_no::INTEGER AS column_no, nullif(name, '') AS column_name,
           fields[column_no] AS cell, regexp_full_match(cell, ' *[+-]?[0-9]+ *') AS is_integer
    FROM (SELECT file_path, unnest(names) AS name, generate_subscripts(names, 1) AS column_no
          FROM csv_headers)
    LEFT JOIN csv_records USING (file_path)
)
SELECT file_path, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (is_integer) THEN 'int'
           WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_integer) THEN 'bigint'
           WHEN count({number_sql("cell")}) THEN 'double'
           WHEN count({date_sql("cell")}) FILTER (NOT is_integer) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell) AS filled_values
FROM cells GROUP BY file_path, column_no, column_name"""

HEADER_LAYOUTS = f"""
WITH {CSV_FIELDS}, layouts AS (
    SELECT [lower(name) FOR name IN names IF name <> ''] AS keys, count(*) AS files,
           first(file_path ORDER BY modified_at, file_path) AS first_file
    FROM csv_headers GROUP BY keys
)
SELECT coalesce(array_to_string(keys, ','), '') AS layout, files, first_file,
       coalesce(array_to_string([c FOR c IN facts IF NOT list_contains(keys, c)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([c FOR c IN facts IF len([k FOR k IN keys IF k = c]) > 1], ','), '')
           AS repeated_columns,
       missing_columns = '' AND repeated_columns = '' AS loadable
FROM (SELECT *, {list(FACT_COLUMNS)} AS facts FROM layouts)"""

RAGGED_RECORDS = f"""
WITH {CSV_FIELDS}
SELECT file_path, line_no, len(names)::INTEGER AS header_fields,
       len(fields)::INTEGER AS record_fields, line AS line_text
FROM csv_records WHERE len(names) <> len(fields)"""

RECORD_RECONCILIATION = f"""
SELECT source_file, raw_rows, raw_rows - cautious_rows AS raw_repeats,
       cautious_rows - loaded_rows AS fact_repeats, loaded_rows, cancelled_rows, masked_rows
FROM (SELECT source_file, count(*) AS raw_rows FROM flight_extracts GROUP BY ALL)
JOIN (SELECT source_file, count(*) AS cautious_rows FROM ({CONSERVATIVELY_CLEANED_FLIGHTS}) GROUP BY ALL)
    USING (source_file)
JOIN (SELECT source_file, count(*) AS loaded_rows, count(*) FILTER (cancelled) AS cancelled_rows,
             count(coalesce({expand_template("$", ACTUAL_COLUMNS)})) FILTER (cancelled) AS masked_rows
      FROM ({DISTINCT_RECORDS}) GROUP BY ALL)
    USING (source_file)"""

FILE_OVERLAPS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS file_flights
    FROM (SELECT DISTINCT * FROM ({CLEAN_FLIGHTS}))
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_flights,
       a.file_flights AS flights_a, b.file_flights AS flights_b,
       count(*) / least(a.file_flights, b.file_flights) AS overlap
FROM held a JOIN held b ON a.source_file < b.source_file
    AND {expand_template("a.$ IS NOT DISTINCT FROM b.$", FACT_COLUMNS, " AND ")}
GROUP BY file_a, file_b, flights_a, flights_b"""

CAST_LOSSES = f"""
WITH cells AS (
    SELECT source_file, column_name, cell, {number_sql("cell")} AS number
    FROM flight_extracts UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (flightdate, {expand_template("$", NUMERIC_FACT_COLUMNS)}))
), outcomes AS (
    SELECT source_file, column_name, CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN column_name = 'flightdate'
            THEN if({date_sql("cell")} IS NULL, 'unreadable', 'intact')
        WHEN number IS NULL THEN 'unreadable'
        WHEN CASE WHEN column_name = 'cancelled' THEN number NOT IN ('0.', '01.')
                  WHEN column_name LIKE '%airportid' THEN {truncate_sql("number", "BIGINT")} IS NULL
                  ELSE {truncate_sql("number")} IS NULL END THEN 'out_of_range'
        WHEN number NOT LIKE '%.' THEN 'truncated'
        ELSE 'intact' END AS outcome
    FROM cells
)
SELECT source_file, column_name,
       count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
       count(*) FILTER (outcome = 'truncated') AS truncated,
       count(*) FILTER (outcome = 'intact') AS intact
FROM outcomes GROUP BY ALL"""

_FIRST_AND_LAST = """
    SELECT source_file, '$' AS column_name, (first($) OVER history)::VARCHAR AS was,
           $::VARCHAR AS now
    FROM versions
    WINDOW history AS (PARTITION BY flightdate, marketing_airline_network, flight_number,
                       originairportid ORDER BY delivered_at, source_file, line_no)
    QUALIFY lead(line_no) OVER history IS NULL"""

CORRECTED_COLUMNS = f"""
WITH versions AS MATERIALIZED (
    FROM ({FLIGHT_VERSIONS}) WHERE COLUMNS('flightdate|network|flight_number|origin') IS NOT NULL
)
SELECT source_file, column_name, count(*) - count(was) AS added, count(*) - count(now) AS removed,
       count(was || now) AS changed
FROM ({expand_template(_FIRST_AND_LAST, FACT_COLUMNS, " UNION ALL ")})
WHERE was IS DISTINCT FROM now GROUP BY ALL"""

CAUSE_ATTRIBUTION = f"""
SELECT source_file, count(*) FILTER (late) AS late_arrivals,
       count(*) FILTER (late AND causes < arrival) AS under_explained,
       count(*) FILTER (late AND causes > arrival) AS over_explained,
       sum(if(late, greatest(arrival - causes, 0), 0))::BIGINT AS unexplained_minutes,
       count(*) FILTER (NOT late AND causes > 0) AS causes_without_delay
FROM (SELECT source_file, {truncate_sql(number_sql("arrdelay"))} AS arrival,
             {expand_template("coalesce(typed.$, 0)::BIGINT", CAUSES, " + ")} AS causes,
             (arrival >= 15 AND NOT typed.cancelled) IS TRUE AS late
      FROM ({FLIGHT_VERSIONS}) typed JOIN flight_extracts USING (source_file, line_no))
GROUP BY ALL"""

ARRIVAL_PROGRESS = f"""
SELECT *, sum(records) OVER (PARTITION BY flight_month ORDER BY delivery_date)
          / sum(records) OVER (PARTITION BY flight_month) AS arrived_share
FROM (SELECT date_trunc('month', flown)::DATE AS flight_month, delivery_date, count(*) AS records,
             max(delivery_date - flown)::INTEGER AS max_lag_days
      FROM (SELECT {date_sql("flightdate")} AS flown, delivered_at::DATE AS delivery_date
            FROM flight_extracts)
      WHERE flown IS NOT NULL GROUP BY ALL)"""

COLUMN_PROFILES = expand_template(
    """SELECT '$' AS column_name, count($) AS filled_rows, count(*) - count($) AS null_rows,
              count(DISTINCT $) AS distinct_values, min($)::VARCHAR AS min_value,
              max($)::VARCHAR AS max_value
       FROM on_time_performance""",
    FACT_COLUMNS,
    "\nUNION ALL ",
)

MISSING_DAYS = """
WITH active AS (
    SELECT DISTINCT operating_airline, flightdate FROM on_time_performance
    WHERE operating_airline IS NOT NULL AND flightdate IS NOT NULL
), gaps AS (
    SELECT operating_airline, flightdate + 1 AS first_date,
           lead(flightdate) OVER (PARTITION BY operating_airline ORDER BY flightdate) - 1
               AS last_date
    FROM active
)
SELECT *, (last_date - first_date + 1)::INTEGER AS n_days,
       NOT EXISTS (FROM active WHERE flightdate BETWEEN first_date AND last_date) AS all_carriers
FROM gaps WHERE first_date <= last_date"""

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows
        FROM {table} whole_row GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in PRIMARY_KEYS.items()
)

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               {column}::VARCHAR AS missing_value, count(*) AS row_count
        FROM {table} child ANTI JOIN {parent} ON child.{column} = {parent}.{PRIMARY_KEYS[parent]}
        WHERE child.{column} IS NOT NULL GROUP BY ALL"""
    for table, column, parent in FOREIGN_KEYS
)
