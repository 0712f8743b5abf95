"""Compute connected components for many independent graphs at once."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import broadcast_if_small
from flightlens.scratch import intermediates, materialize

# Pickle the Arrow UDF by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_TASK = 50_000


def label_components(
    edges: DataFrame, graph_key: Sequence[str], max_edges: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Label each edge with its ``component``: the smallest vertex ID it is connected to.

    Edges are undirected and connect the bigint vertices ``low`` and ``high``, with ``low <= high``.
    The non-null ``graph_key`` columns identify an edge's graph. Edges are counted first: graphs
    with at most ``max_edges`` are solved in a single shuffle, and larger ones by iterative joins.
    """
    edges = materialize(edges)
    edge_counts = edges.groupBy(*graph_key).agg(F.count("*").alias("_links"))
    large_keys = broadcast_if_small(
        edge_counts.filter(F.col("_links") > max_edges).select(*graph_key)
    )
    if large_keys.isEmpty():
        return _label_in_tasks(edges, graph_key)
    small_graphs = _label_in_tasks(
        edges.join(large_keys, list(graph_key), "left_anti"), graph_key
    )
    large_graphs = _label_by_joins(
        edges.join(large_keys, list(graph_key), "left_semi"), graph_key
    )
    return small_graphs.unionByName(large_graphs)


def _label_in_tasks(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    edge_struct = F.struct(*(name for name in edges.columns if name not in graph_key))
    union_find_udf = F.arrow_udf(_union_find_roots, "array<bigint>")
    return (
        edges.repartition(*graph_key)
        .groupBy(*graph_key)
        .agg(F.collect_list(edge_struct).alias("link"))
        .withColumn("component", union_find_udf("link.low", "link.high"))
        .select(*graph_key, F.inline(F.arrays_zip("link", "component")))
        .select(*graph_key, "link.*", "component")
    )


def _union_find_roots(lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Run union-find on a batch of graphs, each given as two parallel lists of edge endpoints."""
    edge_counts = lows.value_lengths().to_numpy()
    endpoints = np.concatenate([lows.flatten().to_numpy(), highs.flatten().to_numpy()])
    ids, id_idx = np.unique(endpoints, return_inverse=True)
    graph_idx = np.tile(np.repeat(np.arange(len(edge_counts)), edge_counts), 2)
    vertex_keys, vertex_idx = np.unique(
        graph_idx * len(ids) + id_idx, return_inverse=True
    )
    left, right = vertex_idx.reshape(2, -1)

    parent = np.arange(len(vertex_keys))
    while (parent[left] != parent[right]).any():
        left_root = parent[left]
        right_root = parent[right]
        np.minimum.at(
            parent, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]

    offsets = np.concatenate([[0], np.cumsum(edge_counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids[vertex_keys[parent[left]] % len(ids)])


def _label_by_joins(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    roots = component_roots(edges, graph_key).withColumnRenamed("vertex", "low")
    labelled_edges = edges.join(roots, [*graph_key, "low"], "left")
    return labelled_edges.withColumn("component", F.coalesce("component", "low"))


def component_roots(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Map each non-root ``vertex`` to its ``component``: the smallest connected vertex ID.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain. Both
    use only aggregations and joins, so neither a graph nor a vertex's edges must fit in one task.
    """
    with intermediates(edges.sparkSession) as store:
        stars = store(
            edges.filter("low < high").select(*graph_key, "low", "high").distinct()
        )
        while not _is_star_forest(stars, graph_key):
            stars = store(_small_star(_large_star(stars, graph_key), graph_key))
        return materialize(
            stars.selectExpr(*graph_key, "high AS vertex", "low AS component")
        )


def _is_star_forest(edges: DataFrame, graph_key: Sequence[str]) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *graph_key, F.posexplode(F.array("low", "high")).alias("is_high", "vertex")
    )
    degrees = endpoints.groupBy(*graph_key, "vertex").agg(
        (F.max("is_high") * F.count("*")).alias("links")
    )
    return degrees.filter("links > 1").count() == 0


def _large_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_ids = edges.groupBy(*graph_key, F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return edges.join(min_ids, [*graph_key, "low"], "left").select(
        *graph_key, F.coalesce("least", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    min_ids = edges.groupBy(*graph_key, "high").agg(F.min("low").alias("least"))
    new_edges = edges.join(min_ids, [*graph_key, "high"]).select(
        *graph_key,
        F.col("least").alias("low"),
        F.expr("if(low = least, high, low) AS high"),
    )
    return new_edges.distinct()
