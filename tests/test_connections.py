"""Test that connection counts match a brute-force enumeration of flight pairs."""

import duckdb
import pytest

from flightlens.analytics import queries, timeline
from flightlens.analytics.connections import compute_connection_outcomes
from flightlens.analytics.duckdb_sql import CONNECTION_OUTCOMES
from flightlens.sources.tables import read_flights
from tests.support import assert_same_rows


def brute_force_connection_outcomes(timeline_df):
    with duckdb.connect() as connection:
        connection.register("timeline", timeline_df.toArrow())
        return connection.sql(CONNECTION_OUTCOMES).to_arrow_table()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_missed_connections_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flights_df = read_flights(spark, data_dir)
    offsets = timeline.infer_clock_offsets(flights_df)
    timeline_df = timeline.convert_to_anchor_time(
        flights_df, offsets, keep=["flightdate", "cancelled"]
    )
    assert_same_rows(
        queries.missed_connections(spark, data_dir),
        brute_force_connection_outcomes(timeline_df),
    )


def test_dense_schedule_with_duplicates_and_nulls_across_dst_transition(spark):
    def random_choice_expr(salt, options):
        return f"array({options})[pmod(hash(id % 700, {salt}), size(array({options})))]"

    def random_timestamp_expr(salt):
        minutes = f"nullif(pmod(hash(id % 700, {salt}), 30), 7) * 10"
        return f"TIMESTAMP_NTZ'2019-03-09 23:00' + INTERVAL 1 MINUTE * {minutes}"

    timeline_df = spark.range(900).selectExpr(
        random_choice_expr(1, "'AA', 'aa', NULL") + " AS operating_airline",
        random_choice_expr(2, "1L, 2L, 0L, NULL") + " AS originairportid",
        random_choice_expr(3, "1L, 2L, 0L, NULL") + " AS destairportid",
        random_choice_expr(4, "1L, 1L, 2L") + " AS anchor_airportid",
        random_choice_expr(5, "DATE'2019-02-28', DATE'2019-03-09'") + " AS flightdate",
        random_choice_expr(6, "true, false, false, NULL") + " AS cancelled",
        f"{random_timestamp_expr(7)} AS scheduled_departure",
        f"{random_timestamp_expr(8)} AS scheduled_arrival",
        f"{random_timestamp_expr(9)} AS actual_departure",
        f"{random_timestamp_expr(10)} AS actual_arrival",
    )
    expected = brute_force_connection_outcomes(timeline_df)
    assert len(expected) == 12
    assert_same_rows(compute_connection_outcomes(timeline_df), expected)
