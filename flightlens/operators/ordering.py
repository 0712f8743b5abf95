"""Order-dependent operations that avoid sorting an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.distribution import join_null_safe
from flightlens.scratch import checkpoint

_BUCKET_BITS = 16


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the full row with the greatest ``recency_cols`` values for each key.

    Each task shuffles only its latest row per key, so a key may have any number of versions.
    Columns unused downstream are pruned before the shuffle.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *map(F.desc_nulls_last, recency_cols)
    )
    ranked_df = df.withColumn("_place", F.row_number().over(latest_first))
    return ranked_df.filter("_place = 1").drop("_place")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based row number in ``place``.

    Spark limits each task to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], position: Column, amount: Column
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``amount`` by ascending position, nulls last.

    ``position`` must be a 32-bit integer that is unique within its group. Rows are bucketed by its
    upper 16 bits. Totals accumulate within each bucket and then across buckets, so no window
    partition exceeds about 65,536 rows, regardless of group size.
    """
    bucketed_df = checkpoint(
        df.withColumns(
            {
                "_position": position,
                "_band": F.shiftright(position, _BUCKET_BITS),
                "_amount": amount,
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.asc_nulls_last("_band"))
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_amount").over(cumulative_window) - F.col("_amount")).alias(
                "_before"
            ),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    bucket_cumsum = F.sum("_amount").over(
        Window.partitionBy(*group_cols, "_band").orderBy("_position")
    )
    return (
        join_null_safe(
            bucketed_df.withColumn("_within", bucket_cumsum),
            offsets_df,
            [*group_cols, "_band"],
        )
        .withColumn("running_total", F.col("_before") + F.col("_within"))
        .drop("_position", "_band", "_amount", "_before", "_within")
    )


def preview(df: DataFrame, n: int = 5, order: Sequence[Column | str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order`` for a deterministic result."""
    return (df.orderBy(*order) if order else df).limit(n)
