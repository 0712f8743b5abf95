"""Similarity clustering with locality-sensitive hashing (LSH), without materializing candidate pairs.

1. Identical values are deduplicated into one representative with a copy count.
2. Representatives that share an LSH bucket are partitioned into *blocks* of bounded size.
   Members of a cluster usually land in the same block, and oversized clusters are salted.
3. Two blocks that share a bucket form a *tile*. A row is sent to the tiles where it shares a bucket
   with another row, so each candidate pair is compared once, however many buckets it shares.
4. Each tile is verified as one matrix and emits a row per member with its link count and smallest
   connected id. These rows are aggregated into exact degrees and connected components.

Skewed buckets never cause links to be dropped. A cluster spanning many blocks is first searched in
linear time for a *core*: members known to be connected, which only need comparing with non-core
rows. The remaining n members cost (n / 2048)^2 tiles, spread across executors in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import find_run_bounds
from flightlens.llm.batches import Columns, map_batches, map_chunks, rebatch_by_group
from flightlens.operators.components import component_roots
from flightlens.operators.distribution import broadcast_if_small
from flightlens.scratch import intermediates, materialize

BLOCK_ROWS = 2_048
BLOCK_ELEMENTS = 1 << 20

# Up to this many blocks, comparing all tiles is cheaper than an extra scan to find a core.
_FEW_BLOCKS = 16
_NUM_PIVOTS = 16

_MEMBER_COLUMNS = ["id", "digest", "copies"]

Store = Callable[[DataFrame], DataFrame]


class Similarity(Protocol):
    """A similarity measure that supports LSH bucketing and exact comparison."""

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each value's element count and LSH buckets (null if it cannot match anything)."""

    def prepare(self, values: pa.Array) -> Sequence[np.ndarray]:
        """Convert values to the representation that ``links`` expects."""

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of the (left, right) pairs that meet the similarity threshold."""

    def halved(self) -> Similarity:
        """Return this metric with half the distance threshold.

        Values within the halved distance of a common value all link under the original threshold.
        """


def cluster_by_similarity(
    rows: DataFrame,
    similarity: Similarity,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster rows of ``id`` and ``value``, returning ``n_links`` and ``class_id`` for each id.

    ``class_id`` is the smallest id in the connected component. Rows with a null id are dropped.
    Rows are deduplicated by id, using a hash of the value as the tie-breaker. Disabling
    ``count_links`` gives the same classes with a null ``n_links`` and is cheaper for large clusters.
    """
    digest = F.struct(
        F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b")
    )
    rows = rows.filter(F.col("id").isNotNull()).select(
        "value", F.col("id").cast("bigint"), digest.alias("digest")
    )
    sketches_df = map_chunks(
        rows,
        lambda values, *keys: (*keys, *similarity.sketch(values)),
        "id bigint, digest struct<a: bigint, b: bigint>, size bigint, buckets array<bigint>",
    )
    sketch = F.struct(F.isnull("buckets").alias("is_void"), "digest", "size", "buckets")
    with intermediates(rows.sparkSession) as store:
        members_df = store(
            sketches_df.groupBy("id").agg(F.min(sketch).alias("s")).select("id", "s.*")
        )
        representatives_df = store(
            members_df.filter(~F.col("is_void"))
            .groupBy("is_void", "digest")
            .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        )
        deduplicated_df = members_df.join(
            representatives_df.selectExpr("original AS id", "copies"), "id"
        )
        candidates_df = store(_candidates(store(deduplicated_df), block_rows))
        verified_df = store(_links(rows, candidates_df, similarity, count_links, store))

        roots_df = component_roots(verified_df.selectExpr("least AS low", "id AS high"))
        degrees_df = verified_df.groupBy(F.col("id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        classes_df = representatives_df.join(degrees_df, "original", "left").join(
            roots_df.withColumnRenamed("vertex", "original"), "original", "left"
        )
        n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")
        return materialize(
            members_df.join(store(classes_df), ["is_void", "digest"], "left").select(
                "id",
                F.when(F.lit(count_links), n_links).alias("n_links"),
                F.coalesce("component", "original", "id").alias("class_id"),
            )
        )


def _candidates(deduplicated_df: DataFrame, block_rows: int) -> DataFrame:
    """Return rows with shared ``buckets``, along with their cluster ``anchor`` and block ``load``."""
    shared_buckets_df = (
        deduplicated_df.select("id", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("crowd"), F.min("id").alias("least"))
        .filter("crowd > 1")
    )
    postings_df = deduplicated_df.select("id", F.explode("buckets").alias("bucket"))
    collisions_df = (
        postings_df.join(broadcast_if_small(shared_buckets_df), "bucket")
        .groupBy("id")
        .agg(F.collect_list(F.struct("least", "crowd", "bucket")).alias("shared"))
        .withColumn("largest", F.array_max("shared.crowd"))
    )
    # A row's largest buckets identify its cluster; small ones may be random collisions.
    large_buckets = F.filter(
        "shared", lambda bucket: 2 * bucket["crowd"] >= F.col("largest")
    )
    load = F.greatest(F.col("size") / BLOCK_ELEMENTS, F.lit(1 / block_rows)).cast(
        "decimal(18,9)"
    )
    return collisions_df.join(deduplicated_df, "id").select(
        *_MEMBER_COLUMNS,
        load.alias("load"),
        F.array_min(large_buckets)["least"].alias("anchor"),
        F.col("shared.bucket").alias("buckets"),
    )


def _links(
    rows: DataFrame,
    candidates_df: DataFrame,
    similarity: Similarity,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Return partial ``id``, ``links`` and ``least`` rows to aggregate into degrees and components."""
    assignments_df = _assign_blocks(candidates_df, store)
    large_clusters_df = assignments_df.filter(F.col("salts") > _FEW_BLOCKS)
    if not large_clusters_df.count():
        return _verify(
            rows,
            _pair_blocks(assignments_df, _get_blocks_by_bucket(assignments_df, store)),
            similarity,
        )

    cores_df = store(
        _find_cluster_cores(rows, large_clusters_df, similarity, count_links, store)
    )
    non_core_df = _assign_blocks(candidates_df.join(cores_df, "id", "left_anti"), store)
    core_members_df = candidates_df.join(cores_df, "id").withColumn(
        "anchor", F.xxhash64("least")
    )
    core_members_df = _assign_blocks(
        core_members_df.select(*candidates_df.columns), store
    )
    blocks_df = _get_blocks_by_bucket(non_core_df.unionByName(core_members_df), store)
    tile_members_df = _pair_blocks(non_core_df, blocks_df).unionByName(
        _pair_blocks_outside_core(core_members_df, blocks_df)
    )
    return _verify(rows, tile_members_df, similarity).unionByName(cores_df)


def _find_cluster_cores(
    rows: DataFrame,
    large_clusters_df: DataFrame,
    similarity: Similarity,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Return core members with their core id (``least``) and link count within the core (``links``).

    Every block of a cluster is compared with the same pivots sampled from that cluster. Without
    ``count_links``, a core is the set of rows reachable from a pivot. With it, a core is the rows
    within half the distance threshold of a single pivot, a clique by the triangle inequality.
    """
    pivot_group = F.pmod(F.xxhash64("id"), 1 if count_links else _NUM_PIVOTS).alias(
        "draw"
    )
    pivots_df = large_clusters_df.groupBy("anchor", pivot_group).agg(
        F.min(F.struct(*_MEMBER_COLUMNS)).alias("guest")
    )
    block_pivots_df = (
        large_clusters_df.select("anchor", "block").distinct().join(pivots_df, "anchor")
    )
    side = F.lit(1 if count_links else 0)
    block_members_df = large_clusters_df.select(
        *_MEMBER_COLUMNS, F.col("block").alias("tile"), side.alias("side")
    )
    tile_members_df = block_members_df.union(
        block_pivots_df.select("guest.*", "block", -side)
    )
    matches_df = _verify(
        rows, tile_members_df, similarity.halved() if count_links else similarity
    )

    members_df = matches_df.groupBy("id").agg(F.min("least").alias("least"))
    members_df = store(
        members_df.join(large_clusters_df.select("id", "copies", "load"), "id")
    )
    core_sizes_df = members_df.groupBy("least").agg(
        F.sum("copies").alias("total"), F.sum("load").alias("load")
    )
    # Each core gets dedicated blocks, so a small core would add more tiles than it saves.
    large_cores_df = store(core_sizes_df.filter("load >= 0.5").drop("load"))
    return members_df.join(large_cores_df, "least").selectExpr(
        "id", "total - copies AS links", "least"
    )


def _assign_blocks(candidates_df: DataFrame, store: Store) -> DataFrame:
    """Assign each row a ``block`` by salting its anchor; ``salts`` is the anchor's block count."""
    salts_df = candidates_df.groupBy("anchor").agg(F.ceil(F.sum("load")).alias("salts"))
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("id"), "salts"))
    return store(
        candidates_df.join(store(salts_df), "anchor").withColumn("block", block)
    )


def _explode_buckets(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.select(
        *_MEMBER_COLUMNS, "anchor", "block", F.explode("buckets").alias("bucket")
    )


def _get_blocks_by_bucket(assignments_df: DataFrame, store: Store) -> DataFrame:
    blocks_df = _explode_buckets(assignments_df).selectExpr(
        "bucket", "anchor AS other_anchor", "block AS other"
    )
    return store(blocks_df.distinct())


def _pair_blocks(assignments_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Assign each row a tile for its own block and for every block it shares a bucket with."""
    cross_block_df = (
        _explode_buckets(assignments_df)
        .join(blocks_df, "bucket")
        .filter("other != block")
    )
    return _assign_tiles(assignments_df.withColumn("other", F.col("block"))).union(
        _assign_tiles(cross_block_df).distinct()
    )


def _pair_blocks_outside_core(
    assignments_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Assign tiles to core members. Joining to anchors first avoids pairing blocks within a core."""
    anchors_df = blocks_df.select("bucket", "other_anchor").distinct()
    cross_anchor_df = (
        _explode_buckets(assignments_df)
        .join(anchors_df, "bucket")
        .filter("other_anchor != anchor")
    )
    return _assign_tiles(
        cross_anchor_df.join(blocks_df, ["bucket", "other_anchor"])
    ).distinct()


def _assign_tiles(block_pairs_df: DataFrame) -> DataFrame:
    """Derive each row's ``tile`` key and ``side`` from ``block`` and ``other`` (side 0 if equal)."""
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    side = (
        F.when(F.expr("block < other"), -1)
        .when(F.expr("block > other"), 1)
        .otherwise(0)
    )
    return block_pairs_df.select(
        *_MEMBER_COLUMNS, tile.alias("tile"), side.alias("side")
    )


def _verify(rows: DataFrame, meetings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each linked tile member with its link count and smallest connected id (``least``)."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(_drop_adjacent_duplicates(batches), "tile"):
            values = similarity.prepare(batch["value"])
            ids, sides, copies = (
                batch[name].to_numpy() for name in ("id", "side", "copies")
            )
            degrees = np.zeros_like(ids)
            component_ids = ids.copy()
            for start, end in pairwise(find_run_bounds(batch["tile"].to_numpy())):
                if end - start > 1:
                    graph = _build_tile_graph(
                        values[start:end], sides[start:end], similarity
                    )
                    degrees[start:end] = np.einsum("ij,j->i", graph, copies[start:end])
                    component_ids[start:end] = _find_min_component_ids(
                        graph, ids[start:end]
                    )
            yield ids[degrees > 0], degrees[degrees > 0], component_ids[degrees > 0]

    joined_df = rows.join(broadcast_if_small(meetings), ["id", "digest"])
    tiles_df = joined_df.select("value", "tile", "side", "id", "copies").repartition(
        "tile"
    )
    sorted_df = tiles_df.sortWithinPartitions("tile", "side", "id")
    return map_batches(
        sorted_df, verify_partition, "id bigint, links bigint, least bigint"
    )


def _drop_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate consecutive rows with the same (tile, id), caused by duplicate input rows."""
    previous_key = None
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        member_ids = batch["id"].to_numpy()
        is_new = (tile_ids[1:] != tile_ids[:-1]) | (member_ids[1:] != member_ids[:-1])
        is_new = np.concatenate(
            [[(tile_ids[0], member_ids[0]) != previous_key], is_new]
        )
        previous_key = tile_ids[-1], member_ids[-1]
        yield batch if is_new.all() else batch.filter(is_new)


def _build_tile_graph(
    values: Sequence, sides: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Build a tile's symmetric adjacency matrix, either within one block or between two."""
    if sides[0] == 0:
        graph = np.triu(similarity.links(values, values), 1)
    else:
        split = np.searchsorted(sides, 0)
        graph = np.zeros((len(values), len(values)), bool)
        graph[:split, split:] = similarity.links(values[:split], values[split:])
    return graph | graph.T


def _find_min_component_ids(graph: np.ndarray, ids: np.ndarray) -> np.ndarray:
    component_ids = ids.copy()
    unvisited = graph.any(axis=1)
    while unvisited.any():
        visited = np.zeros(len(ids), bool)
        frontier = graph[unvisited.argmax()]
        while frontier.any():
            visited |= frontier
            frontier = graph[frontier].any(axis=0) & ~visited
        component_ids[visited] = ids[visited].min()
        unvisited &= ~visited
    return component_ids
