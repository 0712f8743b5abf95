"""Find near-duplicate embeddings with p-stable LSH (Datar et al., 2004) and exact cosine checks.

For unit vectors, a cosine similarity of at least t means a Euclidean distance of at most
``sqrt(2 - 2t)``. Each table hashes a vector to the cells ``floor((dot(a, x) + b) / w)`` of several
Gaussian projections. Vectors that share all cells in any table are compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import (
    sizes_to_bounds,
    from_list_array,
    row_sums,
    splitmix64,
    to_list_array,
)
from flightlens.llm.linking import BLOCK_ROWS, cluster_by_similarity

# Cell width, as a multiple of the maximum distance between linked vectors.
_CELL_WIDTH = 4.0
# Cost of shuffling and comparing an unrelated vector, measured in bucket entries.
_COLLISION_COST = 100


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors whose cosine similarity meets the threshold and assign connected components.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (the
    smallest id in the component) and ``kept`` (whether the vector has that id). No link is below
    the threshold. A pair exactly at the threshold is found with probability ``recall`` at any table
    size, and more similar pairs with much higher probability.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite component, is never
    linked. Vectors of different dimensions are not linked to each other. Rows with a null id are
    dropped, rows with the same id count once, and other columns are ignored.
    """
    input_df = embeddings.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("value"),
    )
    lsh = PStableLsh.for_table(input_df.count(), threshold, recall)
    return cluster_by_similarity(input_df, lsh, block_rows).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


@dataclass(frozen=True)
class PStableLsh:
    """LSH with ``tables`` hash tables, each with ``projections`` projections binned by ``width``."""

    threshold: float
    tables: int
    projections: int
    width: float

    @classmethod
    def for_table(cls, num_vectors: int, threshold: float, recall: float) -> PStableLsh:
        """Return the lowest-cost configuration that achieves the target recall.

        More vectors require more projections to keep unrelated (orthogonal) vectors from colliding,
        which in turn requires more tables.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("Give a threshold and a recall between 0 and 1")
        radius = math.sqrt(2 - 2 * threshold)
        width = _CELL_WIDTH * radius
        p_near = _collision_probability(width / radius)
        p_far = _collision_probability(width / math.sqrt(2))

        def required_tables(projections: int) -> int:
            return math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))

        def estimate_cost(projections: int) -> float:
            return required_tables(projections) * (
                1 + _COLLISION_COST * num_vectors * p_far**projections
            )

        projections = min(range(1, 65), key=estimate_cost)
        return cls(threshold, required_tables(projections), projections, width)

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        components, bounds, is_valid = _normalise_vectors(values)
        dims = np.diff(bounds)
        buckets = np.zeros((len(values), self.tables), np.int64)
        for dim in np.unique(dims[is_valid]):
            rows = np.flatnonzero(is_valid & (dims == dim))
            buckets[rows] = self._buckets(
                components[bounds[rows, None] + np.arange(dim)]
            )
        bucket_bounds = sizes_to_bounds(is_valid * self.tables)
        return dims, to_list_array(
            buckets[is_valid].ravel(), bucket_bounds, pa.array(~is_valid)
        )

    def prepare(self, values: pa.Array) -> list[np.ndarray]:
        components, bounds, _ = _normalise_vectors(values)
        return np.split(components, bounds[1:-1])

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        linked = np.zeros((len(left), len(right)), bool)
        for dim in set(map(len, left)) & set(map(len, right)):
            rows, columns = (
                [i for i, v in enumerate(side) if len(v) == dim]
                for side in (left, right)
            )
            cosines = (
                np.array([left[i] for i in rows])
                @ np.array([right[i] for i in columns]).T
            )
            linked[np.ix_(rows, columns)] = cosines >= self.threshold
        return linked

    def halved(self) -> PStableLsh:
        # The cosine of half the angle, with a margin for rounding error.
        return replace(self, threshold=math.sqrt((1 + self.threshold) / 2) + 1e-12)

    def _buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return one bucket per vector and table. Projections depend only on the dimension."""
        num_vectors, dim = vectors.shape
        rng = np.random.default_rng(dim)
        buckets = np.empty((num_vectors, self.tables), np.int64)
        for table in range(self.tables):
            directions = rng.standard_normal((dim, self.projections)) / self.width
            cells = np.floor(vectors @ directions + rng.random(self.projections))
            salt, *factors = rng.integers(1 << 63, size=1 + self.projections)
            buckets[:, table] = cells.astype(np.int64) @ np.array(factors) + salt
        return splitmix64(buckets.view(np.uint64)).view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the collision probability for one projection; ``ratio`` is cell width / distance."""
    tail = 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised components, their bounds, and a mask of finite, non-zero vectors."""
    components, bounds = from_list_array(vectors)
    dims = np.diff(bounds)
    max_abs = np.zeros(len(dims))
    max_abs[dims > 0] = np.maximum.reduceat(np.abs(components), bounds[:-1][dims > 0])
    with np.errstate(invalid="ignore", divide="ignore"):
        # Divide by the largest component first so the squares do not overflow or underflow.
        scaled = components / np.repeat(max_abs, dims)
        normalised = scaled / np.repeat(np.sqrt(row_sums(scaled**2, bounds)), dims)
    return normalised, bounds, np.isfinite(max_abs) & (max_abs > 0)
