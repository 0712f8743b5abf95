"""Iterative graph algorithms that propagate values along directed edges until convergence.

Edges are rows with ``src`` and ``dst``; the state has one row per vertex ``id``. Each step is a
join and an aggregation, so high-degree vertices are partially aggregated like any other hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import broadcast_if_small
from flightlens.scratch import checkpoint

EDGES_PER_TASK = 1_000_000


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of all source and destination vertices."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every vertex, with 0 in all other columns.

    Self-loops let each vertex take part in every step and retain its value. A step then references
    the state only once, so the query plan grows linearly with the number of steps.
    """
    zeros = [
        F.lit(0).alias(name) for name in edges.columns if name not in ("src", "dst")
    ]
    self_loops = vertices(edges).select(
        F.col("id").alias("src"), F.col("id").alias("dst"), *zeros
    )
    return edges.unionByName(self_loops)


def is_unchanged(before: DataFrame, after: DataFrame) -> bool:
    """Return whether every row in ``after`` also appears in ``before``."""
    return after.join(before, after.columns, "left_anti").isEmpty()


def propagate(
    state: DataFrame,
    edges: DataFrame,
    agg_exprs: Sequence[Column],
    has_converged: Callable[[DataFrame, DataFrame], bool] = is_unchanged,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Join the state on ``src`` and aggregate ``agg_exprs`` by ``dst`` until ``has_converged``.

    Each pass runs several steps as one job, then checkpoints the state and tests for convergence.
    """
    edges = broadcast_if_small(edges)
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    join_condition = F.col("id") == F.col("src")
    dst_id = F.col("dst").alias("id")
    state = checkpoint(state)
    while True:
        next_state = state.repartition(num_partitions, "id")
        for _ in range(steps_per_pass):
            next_state = (
                next_state.join(edges, join_condition).groupBy(dst_id).agg(*agg_exprs)
            )
        next_state = checkpoint(next_state)
        if has_converged(state, next_state):
            return next_state
        state = next_state


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` from edges with a positive ``weight``.

    Dangling vertices distribute their rank uniformly, like a random jump. This only scales the
    result, so the iteration omits it and normalizes the final scores to sum to 1. Iteration stops
    when no score's relative change over a full pass exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )

    def has_converged(before: DataFrame, after: DataFrame) -> bool:
        joined_df = after.join(before.toDF("id", "earlier"), "id")
        return joined_df.filter(
            F.abs(F.col("earlier") / F.col("visits") - 1) > tolerance
        ).isEmpty()

    ranks = propagate(
        vertices(edges).withColumn("visits", F.lit(1.0)),
        with_self_loops(transitions),
        [
            (1 - damping + damping * F.sum(F.col("visits") * F.col("share"))).alias(
                "visits"
            )
        ],
        has_converged,
        steps_per_pass=16,
    )
    total_rank = ranks.agg(F.sum("visits")).scalar()
    return ranks.select("id", (F.col("visits") / total_rank).alias("score"))


def shortest_paths(
    edges: DataFrame, sources: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute the shortest distance from any source ``id`` to each reachable vertex.

    Each of ``weight_cols`` is minimized independently, with no hop limit, and must be non-negative.
    """
    initial = sources.select(
        "id", *(F.lit(0).cast("bigint").alias(f"_{c}") for c in weight_cols)
    )
    min_exprs = [
        F.min(F.col(f"_{name}") + F.col(name)).alias(f"_{name}") for name in weight_cols
    ]
    distances = propagate(
        initial, with_self_loops(edges.select("src", "dst", *weight_cols)), min_exprs
    )
    return distances.toDF("id", *weight_cols)
