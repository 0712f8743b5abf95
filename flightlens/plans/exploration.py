"""Load a folder of raw CSV files into a small table for ad hoc SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.folders import Folder
from flightlens.operators.columns import cast_text_columns
from flightlens.operators.ordering import preview
from flightlens.schemas import DATASET_PREFIX, EXPLORATION_SCHEMA
from flightlens.scratch import checkpoint
from flightlens.sinks.catalog import save_if_absent, saved_receipts
from flightlens.sources import csv_files, file_tasks
from flightlens.sources.listing import list_files

log = logging.getLogger(__name__)


def month_pattern(year: int, month: int) -> str:
    """Return the glob pattern for one month's raw files, relative to the landing folder."""
    return f"data/{year}_{month:02d}/{DATASET_PREFIX}*.csv"


def explore(
    spark: SparkSession,
    root: str,
    pattern: str,
    table_path: str,
    table_name: str = "flight_data",
    done: str = "done",
) -> DataFrame:
    """Save the matching files as a 17-column table, log a preview, and move the loaded files.

    No cleaning is applied: duplicates, fractions and the values of cancelled flights are preserved.
    An existing table is left unchanged. Only files loaded into the table are moved, to the same
    relative path under ``root/done``; a retry completes any moves left by an interrupted run.
    """
    listing = list_files(spark, root, pattern)
    records = csv_files.read_records(
        checkpoint(csv_files.read_headers(listing)), EXPLORATION_SCHEMA.names
    )
    table = save_if_absent(
        cast_text_columns(records, EXPLORATION_SCHEMA), table_name, table_path, listing
    )
    for row in preview(table).collect():
        log.info("%s: %s", table_name, row.asDict())

    loaded_files = saved_receipts(spark, table_path)
    if loaded_files is not None:
        set_aside(
            listing.join(loaded_files, listing.columns, "left_semi"), f"{root}/{done}"
        )
    return table


def set_aside(listing: DataFrame, destination: str) -> None:
    """Move the listed files under ``destination``, skipping any whose target already exists."""
    spark = listing.sparkSession
    target = F.concat(F.lit(f"{Folder(spark, destination).uri}/"), "path").alias(
        "target"
    )
    moves = listing.select("uri", target).repartition(
        spark.sparkContext.defaultParallelism
    )
    move_results = file_tasks.map_partitions_in_arrow(
        moves, file_tasks.move_files, "uri string, blocked boolean"
    )
    if num_skipped := move_results.filter("blocked").count():
        log.warning(
            "%d files stay in place: %s has files of the same name",
            num_skipped,
            destination,
        )
