"""Test cleaning and the two main analyses on a dataset small enough to verify by hand."""

import pytest

from flightlens.analytics import profiles
from flightlens.analytics.queries import avg_delay_by_distance, sort_by_distance
from flightlens.operators import columns
from flightlens.operators.cleaning import (
    clean_records,
    count_copies,
    normalized_extra_columns,
)
from flightlens.schemas import RAW_COLUMNS
from tests.support import (
    make_extracts_df,
    make_flight,
    make_flights_df,
    make_raw_record,
    collect_sorted_rows,
)

FIELDS = (
    "flight_number_marketing_airline",
    "operating_airline",
    "deptime",
    "wheelsoff",
)
FIELDS += ("cancelled", "distance", "carrierdelay")
RAW_ROWS = [
    ("1", "AA", "0559", "0610", "0.00", "100.00", "10.00"),
    ("1", "AA", "559", "0610", "0", "100.0", "+10"),
    ("2", "AA", "0559", "0610", "0.00", "100.00", "10.00"),
    ("3", "9E", "0500", "0515", "0.00", "100.00", "40.90"),
    ("4", "DL", "2400", "0012", "0.00", "200.00", None),
    ("5", "DL", "0005", "0020", None, "200.00", "0.00"),
    ("6", "UA", "1259", "1310", "1.00", "300.00", "99.00"),
    ("7", "UA", "1259", "1310", "2.00", "200.00", "6.00"),
]


@pytest.fixture
def raw(spark):
    return make_extracts_df(
        spark, *(make_raw_record(**dict(zip(FIELDS, values))) for values in RAW_ROWS)
    )


def test_delay_by_distance_with_default_cleaning(raw):
    avg_delay_df = profiles.compute_delay_by_distance(clean_records(raw))
    assert collect_sorted_rows(avg_delay_df, "distance", "avgcarrierdelay") == [
        (100, 25.0),
        (200, 3.0),
        (300, None),
    ]


def test_dedup_on_extra_columns_keeps_distinct_flight_numbers(raw):
    avg_delay_df = profiles.compute_delay_by_distance(
        clean_records(raw, also_compare=normalized_extra_columns())
    )
    assert collect_sorted_rows(avg_delay_df, "distance", "avgcarrierdelay") == [
        (100, 20.0),
        (200, 3.0),
        (300, None),
    ]


def test_midnight_and_cancelled_flights_get_separate_hour_buckets(raw):
    avg_delay_df = profiles.compute_delay_by_departure_hour(clean_records(raw))
    expected = [(None, None), (0, 0.0), (5, 25.0), (12, 6.0), (24, None)]
    assert (
        collect_sorted_rows(avg_delay_df, "deptimehour", "avgcarrierdelay") == expected
    )


def test_cancelled_flight_keeps_its_wheel_times(raw):
    cancelled_df = clean_records(raw).filter("cancelled")
    assert collect_sorted_rows(
        cancelled_df, "deptime", "carrierdelay", "wheelsoff"
    ) == [(None, None, 1310)]


def test_deduplicates_per_file_before_truncation(spark):
    raw_df = make_extracts_df(
        spark,
        *(make_raw_record(airtime=text) for text in ("12.2", "12.20", "12.7")),
        make_raw_record(airtime="12.2", source_file="b.csv"),
    )
    expected = [("a.csv", 12), ("a.csv", 12), ("b.csv", 12)]
    assert (
        collect_sorted_rows(clean_records(raw_df), "source_file", "airtime") == expected
    )


@pytest.mark.parametrize("repeats", [1, 100])
def test_count_copies_compares_strings_and_excludes_null_from_file_count(
    spark, repeats
):
    unique_records = [
        make_raw_record(crsdeptime=dep_time, remarks="other") for dep_time in range(400)
    ]
    files = ["a.csv", "a.csv", "b.csv", None] * repeats
    null_fields = dict.fromkeys(RAW_COLUMNS)
    raw_df = make_extracts_df(
        spark,
        *unique_records,
        *(make_raw_record(airtime="12.0", source_file=name) for name in files),
        make_raw_record(airtime="12.00"),
        make_raw_record(airtime="12.0", remarks=""),
        *[make_raw_record(**null_fields, source_file=None)] * 2,
    )
    assert collect_sorted_rows(
        count_copies(raw_df, RAW_COLUMNS), "remarks", "airtime", "copies", "files"
    ) == [
        (None, None, 2, 0),
        (None, "12.0", 4 * repeats, 2),
        (None, "12.00", 1, 1),
        ("", "12.0", 1, 1),
        *[("other", "100", 1, 1)] * 400,
    ]


@pytest.mark.parametrize("query", [avg_delay_by_distance, sort_by_distance])
def test_distances_are_sorted_with_nulls_last(spark, awkward_dir, query):
    *non_null, last = (row.distance for row in query(spark, awkward_dir).collect())
    assert non_null == sorted(non_null) and last is None


def test_column_names_are_trimmed_and_matched_case_insensitively(spark):
    padded_df = spark.range(1).selectExpr(
        "1 AS ` Gate.No `", "2 AS `Year `", "3 AS other"
    )
    selected_df = columns.select_columns(
        columns.trim_column_names(padded_df), ["year", "gate.no"]
    )
    assert selected_df.columns == ["year", "gate.no"] and collect_sorted_rows(
        selected_df
    ) == [(2, 1)]


def test_colliding_or_missing_column_names_raise(spark):
    with pytest.raises(ValueError, match="collide.*year"):
        columns.trim_column_names(
            spark.range(1).selectExpr("1 AS ` Year`", "2 AS year")
        )
    with pytest.raises(ValueError, match="Missing columns: month"):
        columns.select_columns(spark.range(1), ["id", "month"])


def test_not_null_filters_check_only_the_given_columns(spark):
    flights_df = make_flights_df(
        spark,
        make_flight(),
        make_flight(nasdelay=0),
        make_flight(nasdelay=0, weatherdelay=-1),
    )
    assert (
        columns.filter_all_not_null(flights_df, ["nasdelay", "weatherdelay"]).count()
        == 1
    )
    assert (
        columns.keep_any_filled(flights_df, ["nasdelay", "weatherdelay"]).count() == 2
    )
    assert columns.filter_all_not_null(flights_df, []).count() == 3
