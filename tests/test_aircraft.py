"""Test late-aircraft delay chains on synthetic flights with corrections, duplicates and nulls."""

import datetime

import pytest

from flightlens.analytics.aircraft import find_delay_propagation_chains
from flightlens.operators.ordering import latest_per_key
from flightlens.schemas import RAW_COLUMNS
from tests.support import make_extracts_df, make_raw_record, collect_sorted_rows


def make_leg(flight_number, dep_time, origin, dest, **overrides):
    route = {"originairportid": origin, "destairportid": dest, "tail_number": "N1"}
    return make_raw_record(
        flight_number_marketing_airline=flight_number,
        crsdeptime=dep_time,
        **route | overrides,
    )


@pytest.mark.parametrize("rivals", [1, 100])
def test_delay_chain_uses_only_latest_record_per_leg(spark, rivals):
    unrelated_legs = [
        make_leg(1000 + n, 900, 1, 2, tail_number=f"T{n}") for n in range(1000)
    ]
    raw_df = make_extracts_df(
        spark,
        *unrelated_legs,
        make_leg(1, 600, 1, 2, carrierdelay=40),
        make_leg(1, 600, 1, 2, carrierdelay=99, delivered_at=None),
        *(make_leg(100 + n, 900, 2, 9, lateaircraftdelay=99) for n in range(rivals)),
        *[make_leg(2, 900, 2, 3, lateaircraftdelay=30)] * 2,
        make_leg(None, 1000, 3, 9, lateaircraftdelay=99),
        make_leg(3, None, 3, 9, lateaircraftdelay=99),
        make_leg(4, 1200, 3, 4, lateaircraftdelay=20),
        make_leg(5, 1500, 4, 5, tail_number=None, source_file="b.csv"),
        make_leg(5, 1500, 4, 5, lateaircraftdelay=99),
        make_raw_record(**dict.fromkeys(RAW_COLUMNS)),
    )
    assert collect_sorted_rows(find_delay_propagation_chains(raw_df)) == [
        ("N1", datetime.date(2019, 1, 15), 600, 1, 40, 2, 50)
    ]


def test_latest_per_key_groups_null_keys_and_treats_null_version_as_oldest(spark):
    versions_df = spark.createDataFrame(
        [
            ("a", None, 1, 1),
            (None, None, 1, 2),
            ("c", 1, None, 9),
            *[("d", 1, 0, None)] * 2,
        ],
        "place string, key int, day int, line int",
    )
    latest_df = latest_per_key(versions_df, ["key"], ["day", "line"])
    assert latest_df.columns == versions_df.columns
    assert collect_sorted_rows(latest_df) == [(None, None, 1, 2), ("d", 1, 0, None)]
