"""Tests that streaming results are unaffected by micro-batch boundaries and batch replays."""

import os
import random

import pyarrow.parquet as pq
import pytest
from flightlens.plans.staged_load import FILE_STATUS_SCHEMA
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources.tables import read_table, stream_table
from flightlens.streaming import boards, duckdb_sql, gates, ingest
from flightlens.streaming.runner import StreamRun
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_flights_df,
    make_raw_record,
    run_sql,
    make_staging_path,
    stopping_at,
    collect_sorted_values,
    write_files,
)


@pytest.fixture
def feed(spark, tmp_path, awkward_dir):
    """Return a helper that streams a table in two shuffled halves, restarting the job in between.

    Simulates a crash after the first half is written but before it is committed to the checkpoint.
    """

    def run_job(table_name, start_query):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (tmp_path / f"{table_name}.parquet").mkdir()
        for half in (0, 1):
            pq.write_table(
                table.take(indices[half::2]),
                tmp_path / f"{table_name}.parquet/{half}.parquet",
            )
            for commit_file in (tmp_path / "progress/commits").glob("*"):
                commit_file.unlink()
            stream_df = stream_table(spark, str(tmp_path), table_name)
            for _ in range(half + 1):
                start_query(
                    stream_df, StreamRun(str(tmp_path / "progress"))
                ).awaitTermination()

    return run_job


def test_report_deduplicates_across_batches(spark, tmp_path, awkward_dir, feed):
    report_table = boards.get_or_create_report_table(spark, str(tmp_path / "report"))
    feed(
        "flight_extracts",
        lambda df, config: boards.start_report_stream(df, report_table, config),
    )
    assert_same_rows(
        report_table.read(), run_sql(duckdb_sql.DELIVERED_CHART_SERIES, awkward_dir)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_data_updates_existing_windows(spark, tmp_path, awkward_dir, feed):
    board_table = boards.get_or_create_board_table(spark, str(tmp_path / "board"))
    feed(
        "on_time_performance",
        lambda df, config: boards.start_board_stream(df, board_table, config),
    )
    expected = run_sql(duckdb_sql.AIRPORT_WINDOWS, awkward_dir)
    assert_same_rows(board_table.read().drop("period_month"), expected)


def test_every_record_is_either_accepted_or_quarantined(
    spark, tmp_path, awkward_dir, feed
):
    dimension_dfs = [
        read_table(spark, awkward_dir, t)
        for t in ("master_coordinates", "carrier_decode")
    ]
    path = str(tmp_path / "checked")
    feed(
        "flight_extracts",
        lambda df, config: gates.quarantine_unknown_keys(
            df, *dimension_dfs, path, config
        ),
    )

    accepted_df, quarantined_df = gates.read_accepted_and_quarantined(spark, path)
    expected = run_sql(duckdb_sql.UNKNOWN_KEYS, awkward_dir)
    assert_same_rows(quarantined_df.select(expected.column_names), expected)
    line_numbers = sorted(
        collect_sorted_values(accepted_df, "line_no")
        + collect_sorted_values(quarantined_df, "line_no")
    )
    assert line_numbers == collect_sorted_values(
        read_table(spark, awkward_dir, "flight_extracts"), "line_no"
    )


def test_files_load_exactly_once_across_restarts_and_checkpoint_loss(spark, tmp_path):
    root = tmp_path / "landing [1]"

    def run_ingest(checkpoint="progress", **options):
        table = ingest.get_fact_table_with_lineage(spark, str(tmp_path / "flights"))
        config = StreamRun(str(tmp_path / checkpoint))
        ingest.ingest_arriving_files(
            str(root), table, config, **options
        ).awaitTermination()
        return table

    assert run_ingest().read().isEmpty()
    text = make_csv_text(make_raw_record(), make_raw_record())
    write_files(
        root, {make_staging_path("1"): text, make_staging_path("1 (é%20) [2]"): text}
    )
    with stopping_at(ParquetTable, "append", after_calls=1):
        run_ingest(files_per_batch=1)

    write_files(
        root,
        {
            make_staging_path("old"): text,
            make_staging_path("empty"): "",
            "staging/x.csv": text,
        },
    )
    os.utime(root / make_staging_path("old"), (1, 1))
    run_ingest()
    table = run_ingest()
    expected_paths = [make_staging_path(tag) for tag in ("1 (é%20) [2]", "1", "old")]
    assert collect_sorted_values(table.read(), "file_path") == expected_paths
    assert collect_sorted_values(table.receipts(FILE_STATUS_SCHEMA), "status") == [
        "completed"
    ] * 3 + ["error"]
    assert (
        collect_sorted_values(run_ingest(checkpoint="fresh").read(), "file_path")
        == expected_paths
    )
