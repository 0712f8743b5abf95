"""Tests that incremental loads are order-independent, idempotent and safe to retry on failure."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from flightlens.plans import dimension_load, queries
from flightlens.plans.current_flights import CurrentFlights
from flightlens.plans.delay_summary import DelaySummary
from flightlens.quality.keys import foreign_key_violations, primary_key_violations
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources.tables import read_flights, read_table
from tests.support import (
    assert_same_rows,
    make_extracts_df,
    make_raw_record,
    collect_sorted_rows,
    stopping_at,
)


@pytest.mark.parametrize(
    ("name", "store"),
    [
        ("world_area_codes", dimension_load.store_areas),
        ("master_coordinates", dimension_load.store_airports),
        ("carrier_decode", dimension_load.store_carriers),
    ],
)
def test_incremental_dimension_load_matches_full_load(
    spark, tmp_path, sample_dir, name, store
):
    versions_df = read_table(spark, sample_dir, name)
    for batch in (2, 0, 1, 0):
        dimension_df = store(
            versions_df.filter(f"pmod(hash(*), 3) = {batch}"), str(tmp_path / "batches")
        )
    assert_same_rows(dimension_df, store(versions_df, str(tmp_path / "at_once")))


def test_traffic_is_appended_once_per_load_id(spark, tmp_path, awkward_dir):
    source_df = read_table(spark, awkward_dir, "t_100_carrier")
    for load_id in ("january", "january", "february"):
        target_df = dimension_load.store_traffic(source_df, str(tmp_path), load_id)
    assert target_df.count() == 2 * source_df.count()


def test_upsert_does_not_overwrite_newer_record(spark, tmp_path):
    newer_record = make_raw_record(
        delivered_at=datetime.datetime(2019, 3, 1), source_file="b.csv", month=2
    )
    batches = [
        [newer_record],
        [make_raw_record(nasdelay=5), make_raw_record(flightdate="?")],
    ] * 2
    for records in batches:
        current_flights = CurrentFlights(spark, str(tmp_path))
        current_flights.upsert(make_extracts_df(spark, *records))
    assert collect_sorted_rows(current_flights.read(), "source_file", "nasdelay") == [
        ("b.csv", None)
    ]
    assert collect_sorted_rows(
        current_flights.quarantine.read(), "source_file", "line_no"
    ) == [("a.csv", 3)]


def test_per_file_upserts_match_full_load(spark, tmp_path, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "flight_extracts")
    with stopping_at(ParquetTable, "replace"):
        CurrentFlights(spark, str(tmp_path)).upsert(raw_df)
    current_flights = CurrentFlights(spark, str(tmp_path))
    for file_name in ("é (1).csv", "B.csv", "a.csv"):
        current_flights.upsert(raw_df.filter(F.col("source_file") == file_name))
    expected_df = queries.upsert_flight_corrections(spark, awkward_dir)
    assert_same_rows(current_flights.read().drop("delivered_at"), expected_df)


def test_delay_summary_counts_each_file_once(spark, tmp_path, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "flight_extracts")
    for file_names in (["B.csv"], ["B.csv"], ["a.csv", "B.csv", "é (1).csv"]):
        summary = DelaySummary(spark, str(tmp_path))
        summary.start_from(read_flights(spark, awkward_dir))
        summary.add_deliveries(raw_df.filter(F.col("source_file").isin(file_names)))
    assert_same_rows(summary.read(), queries.refresh_delay_summary(spark, awkward_dir))
