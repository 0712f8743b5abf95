"""What the analyses return, stated in DuckDB SQL. The tests compare the two."""

from flightlens.operators.duckdb_sql import (
    CARRIER_NAMES,
    CURRENT_AIRPORTS,
    CURRENT_AREAS,
    LATEST_FLIGHT_VERSIONS,
    REPORTED_FLIGHTS,
    TYPED_TRAFFIC,
    expand_template,
    number_sql,
)
from flightlens.schemas import CAUSE_LABELS, CAUSES, CLOCK_COLUMNS

_AVERAGES = expand_template("avg($) AS avg$", CAUSES)
_OUTCOMES = ("cancelled", "unknown", "missed", "made")
_DELAY = expand_template("coalesce($, 0)::BIGINT", CAUSES, " + ")
_CLOCK_MINUTES = (
    "if($ BETWEEN 0 AND 2400 AND $ % 100 < 60, $ // 100 * 60 + $ % 100, NULL) AS $_min"
)

# The fact table with each flight's delay, whether it flew, and its valid clocks in minutes.
FLIGHTS = f"""(
    SELECT *, {_DELAY} AS delay, cancelled IS NOT TRUE AS flown, {expand_template(_CLOCK_MINUTES, CLOCK_COLUMNS)}
    FROM on_time_performance)"""

_UNPIVOTED_CAUSES = f"""(
    FROM on_time_performance UNPIVOT INCLUDE NULLS (delay FOR cause IN ({expand_template("$", CAUSES)})))"""

_PUNCTUALITY_AGGREGATES = """
    count(*) AS flights, count(*) FILTER (NOT flown) AS cancelled_flights,
    count(*) FILTER (flown AND delay > 0) AS delayed_flights,
    count(*) FILTER (flown AND delay <= 0) / count(*) AS on_time_rate"""


def build_chart_series_sql(flights: str) -> str:
    """Both delay analyses over the rows of the query ``flights``."""
    series = "\nUNION ALL ".join(
        f"""SELECT '{analysis}' AS analysis, {key} AS group_key, '{label}' AS cause,
                   avg({cause}) AS avg_delay FROM reported GROUP BY group_key"""
        for analysis, key in (
            ("distance", "distance"),
            ("dep_hour", "trunc(deptime / 100)::INT"),
        )
        for cause, label in CAUSE_LABELS.items()
    )
    return f"""
        WITH reported AS MATERIALIZED (
            FROM ({flights})
            WHERE cancelled IS NOT NULL OR coalesce({expand_template("$", CAUSES)}) IS NOT NULL)
        {series}"""


CHART_SERIES = build_chart_series_sql("FROM on_time_performance")

DELAY_BY_DISTANCE = f"""
SELECT distance, {_AVERAGES} FROM ({REPORTED_FLIGHTS}) GROUP BY ALL ORDER BY distance NULLS LAST"""

NUMBERED_DELAY_BY_DISTANCE = f"""
SELECT *, row_number() OVER (ORDER BY distance NULLS LAST)::INTEGER AS sort_order
FROM ({DELAY_BY_DISTANCE})"""

DELAY_BY_DEPARTURE_HOUR = f"""
SELECT trunc(deptime / 100)::INTEGER AS deptimehour, {_AVERAGES}
FROM ({REPORTED_FLIGHTS}) GROUP BY ALL"""

DELAY_BY_AIRPORT = f"""
SELECT side, airportid, airport, airportname, count(*) AS flights, {_AVERAGES}
FROM (SELECT 'origin' AS side, originairportid AS airportid, * FROM on_time_performance
      UNION ALL SELECT 'dest', destairportid, * FROM on_time_performance)
LEFT JOIN ({CURRENT_AIRPORTS}) USING (airportid) GROUP BY ALL"""

_CAUSE_TOTALS = """
    SELECT '$' AS cause, coalesce(sum($), 0)::BIGINT AS minutes, count($) AS reporting_flights,
           count(*) FILTER ($ > 0) AS affected_flights,
           count(*) FILTER ($ > 0 AND main_cause = '$') AS main_cause_flights
    FROM marked"""

CAUSE_SHARES = f"""
WITH marked AS (
    SELECT *, [{expand_template("$", CAUSES)}] AS delays,
           {list(CAUSES)}[list_position(delays, list_max(delays))] AS main_cause
    FROM on_time_performance
)
SELECT *, minutes / nullif(sum(minutes) OVER (), 0) AS share
FROM ({expand_template(_CAUSE_TOTALS, CAUSES, " UNION ALL ")})"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT year, month, cause, coalesce(sum(delay), 0)::BIGINT AS minutes,
           count(delay) AS reporting_flights, avg(delay) AS avg_delay
    FROM {_UNPIVOTED_CAUSES} GROUP BY ALL
)
SELECT m.*, m.minutes / nullif(sum(m.minutes) OVER (PARTITION BY m.year, m.month), 0) AS share,
       earlier.avg_delay AS avg_delay_year_before
FROM months m LEFT JOIN months earlier
    ON earlier.year = m.year::BIGINT - 1 AND earlier.month = m.month AND earlier.cause = m.cause"""

TOP_ROUTES_BY_DELAY = f"""
SELECT month_start, cause,
       row_number() OVER (PARTITION BY month_start, cause
                          ORDER BY minutes DESC, originairportid, destairportid)::INTEGER AS place,
       originairportid, destairportid, minutes, affected_flights
FROM (SELECT date_trunc('month', flightdate)::DATE AS month_start, cause, originairportid,
             destairportid, sum(delay)::BIGINT AS minutes, count(*) AS affected_flights
      FROM {_UNPIVOTED_CAUSES} WHERE delay > 0 GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL QUALIFY place <= 10"""

DISTANCE_REGRESSION = expand_template(
    """SELECT '$' AS cause, count(*) AS flights,
              if(count(DISTINCT distance) > 1, regr_slope($, distance), NULL) AS slope,
              if(count(DISTINCT distance) > 1, regr_intercept($, distance), NULL) AS intercept,
              if(count(DISTINCT distance) > 1 AND count(DISTINCT $) > 1, corr($, distance), NULL)
                  AS correlation
       FROM on_time_performance WHERE $ IS NOT NULL AND distance IS NOT NULL""",
    CAUSES,
    "\nUNION ALL ",
)

CARRIER_PERCENTILES = f"""
SELECT operating_airline, cause, n AS affected_flights, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99,
       delays[n] AS max_delay
FROM (SELECT operating_airline, cause, count(*) AS n, list(delay ORDER BY delay) AS delays
      FROM {_UNPIVOTED_CAUSES} WHERE delay > 0 GROUP BY ALL)"""

YEARLY_CARRIER_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY year ORDER BY on_time_rate DESC)::INTEGER AS punctuality_rank
FROM (SELECT year, operating_airline, carrier_name, {_PUNCTUALITY_AGGREGATES},
             coalesce(sum(carrierdelay), 0)::BIGINT AS own_minutes
      FROM {FLIGHTS} LEFT JOIN ({CARRIER_NAMES}) USING (operating_airline)
      WHERE year IS NOT NULL AND operating_airline IS NOT NULL GROUP BY ALL)"""

PUNCTUALITY_BY_SCHEDULE = f"""
SELECT isodow(flightdate)::INTEGER AS weekday, crsdeptime // 100 AS scheduled_hour, {_PUNCTUALITY_AGGREGATES},
       avg(delay) FILTER (flown) AS avg_delay
FROM {FLIGHTS} WHERE flightdate IS NOT NULL AND crsdeptime_min IS NOT NULL GROUP BY ALL"""

PUNCTUALITY_BY_NETWORK = f"""
SELECT marketing_airline_network, operating_airline, count(*) AS flights,
       count(*) FILTER (NOT flown) AS cancelled_flights,
       avg(departure) FILTER (flown) AS avg_dep_delay, avg(arrival) FILTER (flown) AS avg_arr_delay,
       count(*) FILTER (flown AND arrival >= 15) AS late_arrivals
FROM (SELECT *, {number_sql("cancelled")} IS DISTINCT FROM '01.' AS flown,
             ({number_sql("depdelay")})::DOUBLE AS departure,
             ({number_sql("arrdelay")})::DOUBLE AS arrival
      FROM flight_extracts)
GROUP BY ALL"""

DEPARTURE_TIMES = f"""
SELECT operating_airline, originairportid, destairportid, scheduled_departure,
       scheduled_departure + to_minutes(departure_delay) AS actual_departure, departure_delay
FROM (SELECT *, flightdate + to_minutes(crsdeptime_min) AS scheduled_departure,
             if(flown, (deptime_min - crsdeptime_min + 1620) % 1440 - 180, NULL) AS departure_delay
      FROM {FLIGHTS})
WHERE scheduled_departure IS NOT NULL"""

GEOGRAPHIC_TOTALS = f"""
SELECT CASE grouping(countrycode, wac, airportid)
           WHEN 0 THEN 'airport' WHEN 1 THEN 'area' WHEN 3 THEN 'country' ELSE 'all'
       END AS geo_level,
       countrycode, wac, airportid, count(*) AS flights,
       {expand_template("coalesce(sum($), 0)::BIGINT AS $_minutes", CAUSES)}
FROM (SELECT countrycode, airportwac AS wac, originairportid AS airportid, {expand_template("$", CAUSES)}
      FROM on_time_performance
      LEFT JOIN ({CURRENT_AIRPORTS}) airports ON originairportid = airports.airportid
      LEFT JOIN ({CURRENT_AREAS}) areas ON airportwac = areas.wac)
GROUP BY ROLLUP (countrycode, wac, airportid)"""

_AIRPORT_DAYS = f"""
    SELECT originairportid, flightdate, count(*) AS flights, sum(delay)::BIGINT AS delay_minutes,
           count(*) FILTER (NOT flown OR delay > 0) AS affected,
           coalesce(sum(weatherdelay), 0) AS weather
    FROM {FLIGHTS} WHERE originairportid IS NOT NULL AND flightdate IS NOT NULL GROUP BY ALL"""

ROLLING_DELAY = f"""
WITH days AS ({_AIRPORT_DAYS})
SELECT d.originairportid, d.flightdate, d.flights, d.delay_minutes,
       sum(w.flights)::BIGINT AS flights_7d, sum(w.delay_minutes)::BIGINT AS delay_minutes_7d,
       sum(w.delay_minutes) / sum(w.flights) AS avg_delay_7d
FROM days d JOIN days w ON w.originairportid = d.originairportid
    AND w.flightdate BETWEEN d.flightdate - 6 AND d.flightdate
GROUP BY ALL"""

DISRUPTION_STREAKS = f"""
WITH disrupted AS (
    FROM ({_AIRPORT_DAYS})
    WINDOW airport AS (PARTITION BY originairportid)
    QUALIFY affected * sum(flights) OVER airport > 2 * flights * sum(affected) OVER airport
), starts AS (
    SELECT originairportid, flightdate AS first_date FROM disrupted d
    WHERE NOT EXISTS (FROM disrupted e WHERE e.originairportid = d.originairportid
                                         AND e.flightdate = d.flightdate - 1)
)
SELECT d.originairportid, first_date, max(flightdate) AS last_date, count(*)::INTEGER AS n_days,
       sum(flights)::BIGINT AS flights, sum(affected)::BIGINT AS affected_flights,
       sum(delay_minutes)::BIGINT AS delay_minutes, sum(weather)::BIGINT AS weather_minutes
FROM disrupted d ASOF JOIN starts s
    ON d.originairportid = s.originairportid AND d.flightdate >= s.first_date
GROUP BY ALL"""

CONGESTION_PROFILE = f"""
SELECT originairportid, nearby_departures, count(*) AS flights,
       count(*) FILTER (nasdelay > 0) AS nas_delayed_flights,
       avg(coalesce(nasdelay, 0)) AS avg_nas_minutes
FROM (SELECT *, count(*) OVER (
                    PARTITION BY originairportid ORDER BY flightdate + to_minutes(crsdeptime_min)
                    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
                ) - 1 AS nearby_departures
      FROM {FLIGHTS}
      WHERE originairportid IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime_min IS NOT NULL)
GROUP BY ALL"""

TAXI_TIMES = f"""
SELECT airportid, phase, count(*) AS flights, avg(minutes) AS avg_minutes,
       max(minutes) AS max_minutes
FROM (SELECT originairportid AS airportid, 'out' AS phase,
             (wheelsoff_min - deptime_min + 1440) % 1440 AS minutes FROM {FLIGHTS} WHERE flown
      UNION ALL
      SELECT destairportid, 'in', (arrtime_min - wheelson_min + 1440) % 1440
      FROM {FLIGHTS} WHERE flown)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

_LEGS = f"""
    FROM ({LATEST_FLIGHT_VERSIONS}) WHERE tail_number IS NOT NULL AND crsdeptime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_number, flightdate, crsdeptime
                               ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1"""

DELAY_PROPAGATION_CHAINS = f"""
WITH legs AS MATERIALIZED (
    SELECT *, {_DELAY} AS delay,
           (lateaircraftdelay > 0 AND originairportid = lag(destairportid) OVER (
               PARTITION BY tail_number, flightdate ORDER BY crsdeptime)) IS TRUE AS follows_on
    FROM ({_LEGS})
)
SELECT root.tail_number, root.flightdate, root.crsdeptime, root.originairportid,
       root.delay AS root_delay, count(*)::INTEGER AS knock_on_legs,
       sum(leg.lateaircraftdelay)::BIGINT AS knock_on_minutes
FROM (FROM legs WHERE follows_on) leg ASOF JOIN (FROM legs WHERE NOT follows_on) root
    ON leg.tail_number = root.tail_number AND leg.flightdate = root.flightdate
    AND leg.crsdeptime > root.crsdeptime
GROUP BY ALL"""

TURNAROUND_RISK = f"""
WITH legs AS MATERIALIZED (
    SELECT *, {_DELAY} AS delay, {expand_template(_CLOCK_MINUTES, CLOCK_COLUMNS)},
           row_number() OVER (PARTITION BY tail_number, flightdate ORDER BY crsdeptime) AS leg_no
    FROM ({_LEGS})
)
SELECT (b.crsdeptime_min - a.crsarrtime_min + 1800) % 1440 // 15 * 15 - 360 AS ground_minutes,
       count(*) AS turnarounds, count(*) FILTER (a.delay > 0) AS delayed_arrivals,
       avg(if(b.lateaircraftdelay > 0, 1, 0)) FILTER (a.delay > 0) AS pass_on_rate,
       avg(b.lateaircraftdelay) FILTER (a.delay > 0 AND b.lateaircraftdelay > 0)
           AS avg_knock_on_minutes
FROM legs a JOIN legs b USING (tail_number, flightdate)
WHERE b.leg_no = a.leg_no + 1 AND b.originairportid = a.destairportid
  AND NOT a.cancelled AND NOT b.cancelled AND ground_minutes IS NOT NULL
GROUP BY ground_minutes"""

PADDING_BY_ROUTE = """
SELECT operating_airline, originairportid, destairportid, count(*) AS flights,
       avg(crselapsedtime) AS avg_scheduled_minutes,
       avg(crselapsedtime - actualelapsedtime) AS avg_padding_minutes,
       avg(if(actualelapsedtime > crselapsedtime, 1, 0)) AS overrun_share
FROM on_time_performance
WHERE cancelled IS NOT TRUE AND crselapsedtime > 0 AND actualelapsedtime > 0
  AND COLUMNS('airline|airportid') IS NOT NULL
GROUP BY ALL"""

PASSENGER_MINUTES = f"""
SELECT year, month, uniquecarrier, sum(passengers)::BIGINT AS passengers,
       coalesce(sum(passengers) FILTER (delay IS NOT NULL), 0)::BIGINT AS matched_passengers,
       sum(passengers * delay) AS passenger_minutes
FROM (SELECT year, month, uniquecarrier, originairportid, destairportid, passengers
      FROM ({TYPED_TRAFFIC}) WHERE passengers > 0)
LEFT JOIN (SELECT year, month, operating_airline AS uniquecarrier, originairportid, destairportid,
                  avg(delay) AS delay FROM {FLIGHTS} WHERE flown GROUP BY ALL)
    USING (year, month, uniquecarrier, originairportid, destairportid)
WHERE COLUMNS(* EXCLUDE (delay)) IS NOT NULL GROUP BY ALL"""

ROUTE_COVERAGE = """
SELECT year, month, carrier_code, count(*) FILTER (flown AND reported) AS routes_in_both,
       count(*) FILTER (reported IS NULL) AS routes_only_flights,
       count(*) FILTER (flown IS NULL) AS routes_only_traffic
FROM (SELECT DISTINCT year, month, operating_airline AS carrier_code, originairportid,
             destairportid, true AS flown FROM on_time_performance)
FULL JOIN (SELECT DISTINCT year, month, uniquecarrier AS carrier_code, originairportid,
                  destairportid, true AS reported FROM t_100_carrier)
    USING (year, month, carrier_code, originairportid, destairportid)
WHERE COLUMNS(* EXCLUDE (flown, reported)) IS NOT NULL GROUP BY ALL"""

DAILY_AIRPORT_COMPONENTS = """
WITH RECURSIVE used AS (
    FROM (SELECT operating_airline, flightdate, originairportid AS here, destairportid AS there
          FROM on_time_performance WHERE cancelled IS NOT TRUE)
    WHERE COLUMNS(*) IS NOT NULL
), links AS (
    FROM used UNION SELECT operating_airline, flightdate, there, here FROM used
), reach AS (
    SELECT operating_airline, flightdate, here, here AS start FROM links
    UNION
    SELECT operating_airline, flightdate, there, start
    FROM reach JOIN links USING (operating_airline, flightdate, here) WHERE start < there
)
SELECT operating_airline, flightdate, first_airportid, count(DISTINCT here) AS airports,
       count(there) AS flights
FROM (SELECT operating_airline, flightdate, here, min(start) AS first_airportid
      FROM reach GROUP BY ALL)
LEFT JOIN used USING (operating_airline, flightdate, here) GROUP BY ALL"""

FREQUENTLY_DELAYED_ROUTES = f"""
SELECT originairportid, destairportid, count(*) AS estimated_flights FROM {FLIGHTS}
WHERE originairportid IS NOT NULL AND destairportid IS NOT NULL AND delay > 0
GROUP BY originairportid, destairportid QUALIFY count(*) * 500 >= sum(count(*)) OVER ()"""

# Reads ``timeline``: the flights on their anchor's clock, which SQL does not work out.
CONNECTION_OUTCOMES = f"""
WITH used AS (
    FROM timeline WHERE scheduled_departure IS NOT NULL AND originairportid <> destairportid),
pairs AS (
    SELECT a.destairportid AS airportid, a.operating_airline,
           date_trunc('month', a.flightdate)::DATE AS month_start,
           CASE WHEN a.cancelled OR d.cancelled THEN 'cancelled'
                WHEN a.actual_arrival IS NULL OR d.actual_departure IS NULL THEN 'unknown'
                WHEN d.actual_departure < a.actual_arrival + INTERVAL 30 MINUTE THEN 'missed'
                ELSE 'made' END AS outcome
    FROM used a JOIN used d USING (operating_airline, anchor_airportid)
    WHERE d.originairportid = a.destairportid AND d.destairportid <> a.originairportid
      AND date_diff('minute', a.scheduled_arrival, d.scheduled_departure) BETWEEN 30 AND 180)
SELECT *, missed_connections / nullif(missed_connections + made_connections, 0) AS miss_rate
FROM (SELECT airportid, operating_airline, month_start, count(*) AS connections,
             {expand_template("count(*) FILTER (outcome = '$') AS $_connections", _OUTCOMES)}
      FROM pairs GROUP BY ALL)"""
