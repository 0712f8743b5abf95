"""Idempotent upserts and deduplicating appends for Parquet tables.

Only partitions affected by the incoming rows are read, so cost scales with the batch rather than
the table's history. The partition columns must therefore be determined by the merge keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import fits_broadcast
from flightlens.schemas import DATE
from flightlens.scratch import checkpoint, temporary_copy
from flightlens.sinks.parquet_table import ParquetTable


def merge(
    table: ParquetTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    *receipts: DataFrame,
) -> None:
    """Overwrite affected partitions with ``merge_fn`` applied to their rows plus the updates."""
    if table.is_new or not table.partition_by:
        table.replace(merge_fn(updates_df.unionByName(table.read())), *receipts)
        return
    with temporary_copy(table.spark, updates_df) as staged_df:
        table.replace(
            merge_fn(staged_df.unionByName(table.read_partitions_of(staged_df))),
            *receipts,
        )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows that are not in ``existing_df``, using null-safe equality.

    Unlike an anti-join, this aggregation deduplicates both sides before the shuffle.
    """
    combined_df = incoming_df.withColumn("_stored", F.lit(False)).unionByName(
        existing_df.withColumn("_stored", F.lit(True))
    )
    deduped_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.bool_or("_stored").alias("_stored")
    )
    return deduped_df.filter("NOT _stored").drop("_stored")


def find_rows_not_in_table(table: ParquetTable, incoming_df: DataFrame) -> DataFrame:
    """Run ``find_new_rows`` against a table. ``incoming_df`` is re-read, so materialize it first.

    To reduce the shuffle, existing rows are pruned to the incoming partitions and date ranges,
    then filtered by row hash if the incoming hashes are small enough to broadcast.
    """
    if table.is_new:
        return incoming_df.distinct()
    existing_df = table.read_partitions_of(incoming_df)
    for date_col in (
        F.col(field.name) for field in table.schema if field.dataType == DATE
    ):
        min_date, max_date = incoming_df.agg(F.min(date_col), F.max(date_col)).first()
        existing_df = existing_df.filter(
            date_col.isNull() | date_col.between(min_date, max_date)
        )
    row_hash = F.xxhash64(*table.schema.names)
    hashes_df = checkpoint(
        incoming_df.to(table.schema).select(row_hash.alias("_digest")).distinct()
    )
    if fits_broadcast(hashes_df):
        existing_df = existing_df.join(
            F.broadcast(hashes_df), row_hash == F.col("_digest"), "left_semi"
        )
    return find_new_rows(incoming_df, existing_df)


def append_new_rows(table: ParquetTable, incoming_df: DataFrame) -> DataFrame:
    """Append and return the distinct rows that are not already in the table."""
    if table.is_new:
        table.append(incoming_df.distinct())
    else:
        with temporary_copy(table.spark, incoming_df) as staged_df:
            table.append(find_rows_not_in_table(table, staged_df))
    return table.last_written()
