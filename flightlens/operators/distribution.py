"""Helpers for join strategy selection, skew detection and partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 << 20
TASK_BYTES = 128 << 20

# Estimated cost of opening a file, expressed as bytes read.
_OPEN_COST_BYTES = 64 << 10

# Below this size, the shuffle to balance partitions costs more than processing them with skew.
_MIN_PACKING_BYTES = 16 << 20
_PACKING_BATCH_ROWS = 100_000

# Keys are counted in hash slots. A slot is hot above this fraction of the mean rows per task.
_SLOTS_PER_TASK = 16
_HOT_KEY_SHARE = 0.25

# Above this ratio of rows to distinct records, combining duplicates before a shuffle pays off.
_MIN_DUPLICATION_RATIO = 1.25


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup table is small, and a sort-merge join otherwise.

    Size is measured as JSON, on a checkpoint so that the same rows are measured and broadcast.
    Larger tables are shuffled, and adaptive query execution handles any skewed keys.
    """
    table = checkpoint(table)
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's size as JSON is within the broadcast limit."""
    (size_bytes,) = table.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``join_keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def core_count(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return rows.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan has at most half as many partitions as there are cores."""
    return 2 * df.rdd.getNumPartitions() <= core_count(df)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to the core count if it ``underutilizes_cores``; else return it as is."""
    return df.repartition(core_count(df)) if underutilizes_cores(df) else df


def detect_hot_keys(
    rows: DataFrame, key: Sequence[str], record: Sequence[str] = ()
) -> Column | None:
    """Return a predicate matching keys frequent enough to skew a shuffle, or None if none are.

    The predicate also matches keys that share a hash slot with a hot key. If the remaining rows are
    heavily duplicated on the ``record`` columns, it matches all keys, even without skew.
    Eagerly scans the given columns, but collects only a few counts per shuffle partition.
    """
    num_partitions = shuffle_partitions(rows)
    slot = F.pmod(F.xxhash64(*key), num_partitions * _SLOTS_PER_TASK)
    cardinality = (
        F.approx_count_distinct(F.xxhash64(*record), rsd=0.2)
        if record
        else F.count("*")
    )
    slot_stats = rows.groupBy(slot).agg(F.count("*"), cardinality).collect()
    threshold = (
        _HOT_KEY_SHARE * sum(count for _, count, _ in slot_stats) / num_partitions
    )
    non_hot_rows = sum(count for _, count, _ in slot_stats if count <= threshold)
    non_hot_distinct = sum(
        distinct for _, count, distinct in slot_stats if count <= threshold
    )
    if non_hot_rows > _MIN_DUPLICATION_RATIO * non_hot_distinct:
        return F.lit(True)
    hot_slots = sorted(slot_id for slot_id, count, _ in slot_stats if count > threshold)
    return slot.isin(hot_slots) if hot_slots else None


def task_count(df: DataFrame, rows: int, size_bytes: int) -> int:
    """Return the number of tasks to use for ``rows`` work items totalling ``size_bytes``."""
    cost = size_bytes + rows * _OPEN_COST_BYTES
    return max(
        1, min(core_count(df), cost // _OPEN_COST_BYTES), math.ceil(cost / TASK_BYTES)
    )


def repartition_by_size(
    df: DataFrame,
    size: Column | str = "size_bytes",
    totals: tuple[int, int] | None = None,
) -> DataFrame:
    """Balance partitions by workload, where each row represents ``size`` bytes of work.

    Spark would size partitions by the rows themselves and assign them all to one task. Instead,
    rows are hashed into bounded batches, sorted, and assigned to partitions by cumulative cost.
    ``totals`` optionally supplies the precomputed row count and total bytes.
    """
    size = F.col(size) if isinstance(size, str) else size
    row_count, size_bytes = (
        totals or df.agg(F.count("*"), F.zeroifnull(F.sum(size))).first()
    )
    num_tasks = task_count(df, row_count, int(size_bytes))
    cost = size + _OPEN_COST_BYTES
    if size_bytes < _MIN_PACKING_BYTES:
        return df.repartition(num_tasks)
    row_hash = F.xxhash64(*df.columns)
    batch_id = F.pmod(row_hash, row_count // _PACKING_BATCH_ROWS + 1)
    window = Window.partitionBy(batch_id).orderBy(cost.desc(), row_hash)
    midpoint = (
        F.sum(cost).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cost / 2
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    batch_cost = F.sum(cost).over(full_window)
    task_id = F.pmod(
        batch_id + F.floor(midpoint / batch_cost * num_tasks), num_tasks
    ).cast("int")
    return (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
