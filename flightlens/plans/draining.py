"""Load files from the landing folders and move them out, so later runs see only new files.

Archives move from ``input`` to ``input/completed`` or ``input/error``, and staged files from
``staging`` to ``completed`` or ``error``. A file is moved only after its rows and receipt are
committed. If a run is interrupted in between, a retry finds the receipt and only moves the file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.folders import Folder
from flightlens.functions.paths import base_name
from flightlens.operators.cleaning import clean_records
from flightlens.operators.columns import empty_dataframe
from flightlens.operators.distribution import core_count
from flightlens.plans import archive_load, staged_load
from flightlens.plans.fact_table import FactTable
from flightlens.schemas import BIGINT, FACT_SCHEMA, FACT_COLUMNS, STRING, schema_of
from flightlens.scratch import checkpoint, temporary_copy
from flightlens.sources import csv_files, file_tasks
from flightlens.sources.archives import inspect_archives
from flightlens.sources.listing import list_files, exclude_processed_files

# ``delivery`` holds the size and modification time, to distinguish files that reuse a path.
DRAIN_RECEIPT_SCHEMA = schema_of(
    source_path=STRING,
    delivery=STRING,
    status=STRING,
    reason=STRING,
    loaded_rows=BIGINT,
)


class _Inbox(NamedTuple):
    """Config for an input file type. ``steps`` yields (clean rows with ``path``, statuses) pairs."""

    pattern: str
    outbox: str
    status: StructType
    steps: Callable[[DataFrame], Iterable[tuple[DataFrame, DataFrame]]]


def drain(
    table: FactTable, archive_root: str, staging_root: str | None = None
) -> DataFrame:
    """Load pending archives and staged files, then move each to its completed or error folder.

    Returns one row per moved file: ``kind`` (archive or staged), ``source_path``, ``status``,
    ``reason``, ``loaded_rows`` and ``final_path``. Files keep their names and go to a numbered
    subfolder on a name collision. A file that reuses the path of a moved file is a new delivery.
    Files already loaded by another job are only moved, and have a null row count.
    """
    archives = _drain_inbox(table, archive_root, _ARCHIVE_INBOX).selectExpr(
        "'archive' AS kind", "*"
    )
    staged = _drain_inbox(table, staging_root or archive_root, _STAGED_INBOX)
    return archives.unionByName(staged.selectExpr("'staged' AS kind", "*"))


def _drain_inbox(table: FactTable, root: str, inbox: _Inbox) -> DataFrame:
    listing = list_files(table.spark, root, inbox.pattern)
    listing = listing.withColumn(
        "delivery", F.concat_ws(" ", "size_bytes", "modified_at")
    )
    _ensure_loaded(table, listing, inbox)

    root_uri = Folder(table.spark, root).uri
    target_folder = F.concat(F.lit(f"{root_uri}/{inbox.outbox}"), "status")
    processed = checkpoint(listing.join(_read_receipts(table), ["path", "delivery"]))
    moves = processed.select(
        "uri", target_folder.alias("folder"), base_name("path").alias("name")
    )
    move_results = file_tasks.map_partitions_in_arrow(
        moves.repartition(core_count(moves)),
        file_tasks.file_away,
        "uri string, target string",
    )
    report = processed.join(checkpoint(move_results), "uri")
    final_path = f"substring(target, {len(root_uri) + 2}) AS final_path"
    return report.selectExpr(
        "path AS source_path", *DRAIN_RECEIPT_SCHEMA.names[2:], final_path
    )


def _ensure_loaded(table: FactTable, listing: DataFrame, inbox: _Inbox) -> None:
    """Load any unprocessed files in the listing and ensure every listed file has a receipt."""
    drain_receipts = _read_receipts(table)
    other_job_statuses = exclude_processed_files(
        _normalize_statuses(table.receipts(inbox.status)), drain_receipts.select("path")
    )
    pending = listing.join(drain_receipts, ["path", "delivery"], "left_anti")
    pending = checkpoint(pending.join(other_job_statuses, "path", "left"))
    already_processed = pending.filter("status IS NOT NULL")
    if not already_processed.isEmpty():
        receipts = _to_receipts(
            already_processed.withColumn("loaded_rows", F.lit(None))
        )
        table.append(empty_dataframe(table.spark, FACT_SCHEMA), receipts)

    new_files = pending.filter("status IS NULL").drop("status", "reason")
    for flights, statuses in inbox.steps(new_files):
        with temporary_copy(table.spark, flights) as materialized:
            counts = materialized.groupBy("path").agg(F.count("*").alias("loaded_rows"))
            load_results = new_files.join(_normalize_statuses(statuses), "path").join(
                counts, "path", "left"
            )
            table.append(
                materialized,
                statuses,
                _to_receipts(load_results.fillna(0, "loaded_rows")),
            )


def _read_receipts(table: FactTable) -> DataFrame:
    return table.receipts(DRAIN_RECEIPT_SCHEMA).withColumnRenamed("source_path", "path")


def _normalize_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.select(F.col(statuses.columns[0]).alias("path"), "status", "reason")


def _to_receipts(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("path", "source_path").to(DRAIN_RECEIPT_SCHEMA)


def _iter_archive_batches(listing: DataFrame) -> Iterable[tuple[DataFrame, DataFrame]]:
    for batch in archive_load.split_into_batches(
        inspect_archives(listing, FACT_COLUMNS)
    ):
        flights = archive_load.read_clean_flights(batch, keep=["archive_path"])
        yield flights.withColumnRenamed(
            "archive_path", "path"
        ), archive_load.archive_status(batch)


def _iter_staged_batches(listing: DataFrame) -> Iterable[tuple[DataFrame, DataFrame]]:
    for files, statuses in staged_load.in_steps(staged_load.check_headers(listing)):
        flights = clean_records(
            csv_files.read_records(files, FACT_COLUMNS), within=["file_path"]
        )
        yield flights.withColumnRenamed("file_path", "path"), statuses


_ARCHIVE_INBOX = _Inbox(
    archive_load.FLIGHT_ARCHIVES_GLOB,
    "input/",
    archive_load.ARCHIVE_STATUS_SCHEMA,
    _iter_archive_batches,
)
_STAGED_INBOX = _Inbox(
    staged_load.INCOMING_FILES_GLOB,
    "",
    staged_load.FILE_STATUS_SCHEMA,
    _iter_staged_batches,
)
