"""Tests for source file quality checks, covering cases the SQL comparison tests miss."""

import itertools

import pytest

from flightlens.quality.deliveries import file_overlaps, reconcile
from flightlens.schemas import RAW_COLUMNS
from tests.support import make_extracts_df, make_raw_record, collect_sorted_rows


def test_file_overlaps_counts_shared_flight_once_per_file_pair(spark):
    file_names = [f"{i:03d}.csv" for i in range(130)]
    raw_df = make_extracts_df(
        spark, *(make_raw_record(source_file=name) for name in file_names * 2)
    )
    expected = [(*pair, 1, 1, 1, 1.0) for pair in itertools.combinations(file_names, 2)]
    assert collect_sorted_rows(file_overlaps(raw_df)) == expected


@pytest.mark.parametrize("variants", [2, 100])
def test_reconciles_all_records_regardless_of_duplicate_count(spark, variants):
    unique_records = [
        make_raw_record(crsdeptime=dep_time, source_file="b.csv")
        for dep_time in range(400)
    ]
    flight_numbers = [text for n in range(variants) for text in (f"{n}", f"{n}.0")]
    null_fields = dict.fromkeys([*RAW_COLUMNS, "source_file"])
    raw_df = make_extracts_df(
        spark,
        *unique_records,
        *(
            make_raw_record(cancelled=1, flight_number_marketing_airline=number)
            for number in flight_numbers
        ),
        *(make_raw_record(airtime=text) for text in ("12.2", "12.7")),
        *(
            make_raw_record(**null_fields | {"remarks": text})
            for text in (None, None, "")
        ),
        make_raw_record(**null_fields | {"cancelled": 1}),
    )
    assert collect_sorted_rows(reconcile(raw_df)) == [
        (None, 4, 1, 1, 2, 1, 0),
        ("a.csv", 2 * variants + 2, variants, variants - 1, 3, 1, 1),
        ("b.csv", 400, 0, 0, 400, 0, 0),
    ]
