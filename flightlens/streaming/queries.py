"""Predefined streaming queries over the tables in a data directory.

Each query processes all available input, writes to a new directory under ``spark.checkpoint.dir``
and returns the output. To run a job continuously, start it with your own ``StreamRun``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from flightlens.scratch import scratch_folder
from flightlens.sources.tables import read_table, stream_extracts, stream_table
from flightlens.streaming import boards, gates
from flightlens.streaming.runner import StreamRun


def stream_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw records and incrementally update both delay analyses."""
    report = boards.get_or_create_report_table(spark, scratch_folder(spark, "report"))
    records = stream_extracts(spark, data_dir)
    boards.start_report_stream(
        records, report, _create_temp_run(spark)
    ).awaitTermination()
    return report.read()


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and delay per airport over six-hour sliding windows."""
    board = boards.get_or_create_board_table(spark, scratch_folder(spark, "board"))
    flights = stream_table(spark, data_dir, "on_time_performance", from_scratch=True)
    boards.start_board_stream(
        flights, board, _create_temp_run(spark)
    ).awaitTermination()
    return board.read().drop("period_month")


def stream_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return incoming flights that reference an unknown airport or carrier."""
    path = scratch_folder(spark, "checked")
    gates.quarantine_unknown_keys(
        stream_extracts(spark, data_dir),
        read_table(spark, data_dir, "master_coordinates"),
        read_table(spark, data_dir, "carrier_decode"),
        path,
        _create_temp_run(spark),
    ).awaitTermination()
    _, quarantined_df = gates.read_accepted_and_quarantined(spark, path)
    foreign_keys = ["originairportid", "destairportid", "operating_airline"]
    return quarantined_df.select(
        "source_file", "line_no", *foreign_keys, *gates.UNKNOWN_KEY_FLAGS
    )


def _create_temp_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_folder(spark, "stream-progress"))
