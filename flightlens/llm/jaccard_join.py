"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import (
    sizes_to_bounds,
    find_run_bounds,
    splitmix64,
    to_list_array,
)
from flightlens.llm.linking import BLOCK_ROWS, cluster_by_similarity
from flightlens.llm.text import SHINGLE_WORDS, TokenizedBatch, hash_shingles
from flightlens.operators.distribution import broadcast_if_small

_MATRIX_CELLS = 1 << 21


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and rows per band that achieve ``recall`` at the threshold.

    A pair at the threshold collides with probability ``1 - (1 - threshold ** rows) ** bands``. More
    rows give fewer false positives, so this uses as many rows as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("Give a threshold in (0, 1] and a recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"A recall of {recall} at {threshold} needs more than {max_hashes} hashes"
    )


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 0.999,
    max_hashes: int = 144,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with similar n-gram sets and assign each document to a cluster.

    Returns ``doc_id``, ``n_links`` (number of directly linked documents), ``class_id`` (the
    smallest id in the connected component) and ``kept`` (whether the document has that id). Every
    link is verified on the full sets of 64-bit n-gram hashes. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with much higher probability. If
    ``count_links`` is False, ``n_links`` is null, and members of a very large cluster are no longer
    compared once they are known to be connected.

    Case and punctuation are ignored, and a text shorter than an n-gram counts as one n-gram. Texts
    without words, including empty strings, link only to identical texts; null texts are never
    linked. Rows with a null id are dropped, rows with the same id count once, and other columns are
    ignored.
    """
    banding = choose_banding(threshold, recall, max_hashes)
    input_df = documents.select(
        F.col("doc_id").alias("id"), F.col("text").alias("value")
    )
    lsh = _MinHash(threshold, shingle_words, *banding)
    clusters_df = cluster_by_similarity(input_df, lsh, block_rows, count_links)
    return clusters_df.selectExpr(
        "id AS doc_id", "n_links", "class_id", "id = class_id AS kept"
    )


def drop_near_duplicates(documents: DataFrame, **kwargs: float) -> DataFrame:
    """Drop the rows of ``documents`` whose id ``cluster_by_jaccard`` marks as a duplicate."""
    clusters_df = cluster_by_jaccard(documents, count_links=False, **kwargs)
    duplicate_ids = broadcast_if_small(
        clusters_df.filter(~F.col("kept")).select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class _MinHash:
    threshold: float
    shingle_words: int
    bands: int
    rows: int

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        hashes, bounds = hash_shingles(TokenizedBatch.of(values), self.shingle_words)
        sizes = np.diff(bounds)
        starts = bounds[:-1][sizes > 0]
        # Each step applies a new permutation to the 32-bit values: an odd factor plus an offset.
        permuted = hashes.astype(np.uint32)
        coefficients = np.random.default_rng(0).integers(
            1 << 32, size=(self.bands, self.rows, 2)
        )
        buckets = np.empty((len(starts), self.bands), np.uint64)
        for band, band_coefficients in enumerate(coefficients.astype(np.uint32)):
            bucket = np.full(len(starts), band << 32, np.uint64)
            for factor, offset in band_coefficients:
                permuted *= factor | np.uint32(1)
                permuted += offset
                bucket = splitmix64(bucket + np.minimum.reduceat(permuted, starts))
            buckets[:, band] = bucket
        bucket_bounds = sizes_to_bounds((sizes > 0) * self.bands)
        return sizes, to_list_array(
            buckets.view(np.int64).ravel(), bucket_bounds, values.is_null()
        )

    def prepare(self, values: pa.Array) -> list[np.ndarray]:
        hashes, bounds = hash_shingles(TokenizedBatch.of(values), self.shingle_words)
        sorted_shingles = (
            np.sort(hashes[start:end]) for start, end in pairwise(bounds)
        )
        return [
            shingles[find_run_bounds(shingles)[:-1]] for shingles in sorted_shingles
        ]

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
        overlap_ratio = self.threshold / (1 + self.threshold) * (1 - 1e-12)
        required_overlap = np.add.outer(
            *([overlap_ratio * len(s) for s in side] for side in (left, right))
        )
        return _intersection_sizes(left, right) >= required_overlap

    def halved(self) -> _MinHash:
        return replace(self, threshold=(1 + self.threshold) / 2)


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    This is the product of two binary incidence matrices over the elements present on both sides.
    It is accumulated in chunks, so the matrices' memory does not grow with the number of elements.
    """
    sides = (
        [_sort_by_element(left)] * 2
        if left is right
        else [_sort_by_element(left), _sort_by_element(right)]
    )
    (left_elements, _), (right_elements, _) = sides
    if left is right:
        shared = left_elements[1:][left_elements[1:] == left_elements[:-1]]
    else:
        candidates = right_elements.take(
            np.searchsorted(right_elements, left_elements), mode="clip"
        )
        shared = left_elements[candidates == left_elements]
    shared = shared[find_run_bounds(shared)[:-1]]

    sizes = np.zeros((len(left), len(right)), np.int32)
    chunk_size = math.ceil(_MATRIX_CELLS / max(len(left), len(right)))
    for start in range(0, len(shared), chunk_size):
        columns = shared[start : start + chunk_size]
        product = (
            _build_incidence_matrix(*sides[0], len(left), columns)
            @ _build_incidence_matrix(*sides[1], len(right), columns).T
        )
        np.add(sizes, product, out=sizes, casting="unsafe")
    return sizes


def _sort_by_element(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all elements in ascending order, with the index of the set each belongs to."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    return (
        elements[order],
        np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order],
    )


def _build_incidence_matrix(
    elements: np.ndarray, set_ids: np.ndarray, num_sets: int, columns: np.ndarray
) -> np.ndarray:
    """Build a binary membership matrix of ``num_sets`` sets by the sorted elements ``columns``."""
    in_range = slice(
        elements.searchsorted(columns[0]), elements.searchsorted(columns[-1], "right")
    )
    column_idx = np.searchsorted(columns, elements[in_range])
    is_match = columns[column_idx] == elements[in_range]
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_ids[in_range][is_match], column_idx[is_match]] = 1
    return matrix
