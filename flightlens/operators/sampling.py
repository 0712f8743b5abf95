"""Deterministic stratified sampling with an exact sample size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.distribution import broadcast_if_small, join_null_safe

_SAMPLING_HASH_BITS = 62


def stratified_sample(
    df: DataFrame,
    group_col: str,
    row_key: Sequence[str],
    downsample_factor: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each group's ``n`` rows.

    Hashes the seed with each row's unique ``row_key`` and selects the lowest hashes per group,
    adding ``n`` as ``group_rows``. To avoid sorting whole groups, hashes are counted in buckets that
    halve in width toward the expected threshold. Only the bucket containing the actual threshold,
    about the square root of the sample size, needs ranking; the others are kept or dropped in full.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *row_key), 64 - _SAMPLING_HASH_BITS
    )
    threshold_offset = (
        F.col("_ticket") - (1 << _SAMPLING_HASH_BITS) // downsample_factor
    )
    bucket = (
        F.signum(threshold_offset) * F.ceil(F.log2(F.abs(threshold_offset) + 1))
    ).cast("int")
    bucketed = df.withColumn("_ticket", row_hash).withColumn("_zone", bucket)

    group_window = Window.partitionBy(group_col)
    quotas = (
        bucketed.groupBy(group_col, "_zone")
        .agg(F.count("*").alias("_zone_rows"))
        .withColumn("group_rows", F.sum("_zone_rows").over(group_window))
        .withColumn(
            "_up_to_zone", F.sum("_zone_rows").over(group_window.orderBy("_zone"))
        )
        .withColumn(
            "_wanted",
            F.expr(f"(group_rows + {downsample_factor - 1}) div {downsample_factor}"),
        )
        .withColumn("_quota", F.expr("_wanted - (_up_to_zone - _zone_rows)"))
        .filter("_quota > 0")
    )
    candidates = join_null_safe(
        bucketed, broadcast_if_small(quotas), [group_col, "_zone"]
    )

    # Fully selected buckets need no sorting, so each of their rows gets its own window partition.
    salt = F.when(F.col("_quota") >= F.col("_zone_rows"), F.col("_ticket"))
    rank_window = Window.partitionBy(group_col, "_zone", salt).orderBy(
        "_ticket", *row_key
    )
    return (
        candidates.withColumn("_place", F.row_number().over(rank_window))
        .filter("_place <= _quota")
        .select(
            *row_key,
            "group_rows",
            *(name for name in df.columns if name not in row_key),
        )
    )
