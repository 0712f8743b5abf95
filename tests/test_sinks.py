"""Tests for the Parquet, database, catalog and CSV sinks."""

import dataclasses
import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from flightlens.schemas import FACT_SCHEMA, STRING, schema_of
from flightlens.sinks import catalog, csv_chunks, parquet_table
from flightlens.sinks.parquet_table import ParquetTable
from tests.support import (
    assert_same_rows,
    make_flight,
    make_flights_df,
    make_df,
    collect_sorted_values,
)

RECEIPT_SCHEMA = schema_of(name=STRING)


def inject_failure(df):
    return df.withColumn(
        "distance", F.expr("if(distance = 13, raise_error('lost'), distance)")
    )


def test_receipt_files_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_table, "_COMMITS_PER_RECEIPT_FILE", 5)
    for name in "abcde":
        df = make_df(spark, RECEIPT_SCHEMA, [{"name": name}])
        ParquetTable(spark, str(tmp_path), RECEIPT_SCHEMA).append(df, df)
    receipts_df = ParquetTable(spark, str(tmp_path), RECEIPT_SCHEMA).receipts(
        RECEIPT_SCHEMA
    )
    assert (
        collect_sorted_values(receipts_df, "name") == list("abcde")
        and len(receipts_df.inputFiles()) == 1
    )


def test_save_if_absent_does_not_overwrite_existing_data(spark, tmp_path):
    table_name = f"{catalog.scratch_namespace(spark)}.numbers"
    path = str(tmp_path / "numbers")
    catalog.save_if_absent(spark.range(2), table_name, path)
    catalog.save_if_absent(spark.range(5), table_name, path)
    assert collect_sorted_values(spark.sql(f"SELECT id FROM {table_name}"), "id") == [
        0,
        1,
    ]
    spark.sql(f"DROP TABLE {table_name}")
    assert catalog.save_if_absent(spark.range(7), table_name, path).count() == 2


def test_write_chunks_respects_max_rows_and_overwrites_only_on_success(spark, tmp_path):
    path = str(tmp_path / "export")
    csv_chunks.write_chunks(make_flights_df(spark, make_flight(distance=99)), path)
    flights_df = make_flights_df(
        spark, *(make_flight(distance=miles) for miles in range(25))
    )
    with pytest.raises(Exception, match="lost"):
        csv_chunks.write_chunks(inject_failure(flights_df), path)
    assert collect_sorted_values(
        csv_chunks.read_chunks(spark, path, FACT_SCHEMA), "distance"
    ) == [99]

    chunk_files = collect_sorted_values(
        csv_chunks.write_chunks(flights_df, path, chunks=2, max_rows=10), "file_path"
    )
    row_counts = [
        len(Path(path, name).read_text().splitlines()) for name in chunk_files
    ]
    assert len(row_counts) == 4 and max(row_counts) == 10 and sum(row_counts) == 25
    assert_same_rows(csv_chunks.read_chunks(spark, path, FACT_SCHEMA), flights_df)
