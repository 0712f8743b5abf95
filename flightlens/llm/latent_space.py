"""TF-IDF vectors of overlapping passages, and their latent space by distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.arrays import (
    SparseRows,
    sizes_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
)
from flightlens.llm.batches import Columns, map_batches, pieces
from flightlens.llm.text import TokenizedBatch

PASSAGE_WORDS = 32
TERM_BITS = 18

_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 8
# Matrix rows per gather or accumulate step, sized to fit in the CPU cache.
_GATHER_BATCH_SIZE = 512
_SUM_BATCH_SIZE = 128


def hash_terms(words: TokenizedBatch) -> np.ndarray:
    """Hash each word to a term id."""
    return (words.hashes() >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def count_terms(texts: pa.Array) -> SparseRows:
    """Return the hashed term frequencies of each text."""
    words = TokenizedBatch.of(texts)
    return SparseRows.counting(
        bounds_to_row_indices(words.bounds), hash_terms(words), len(texts), TERM_BITS
    )


@dataclass(frozen=True)
class Passages:
    """Sliding windows over each text with 50% overlap, as L2-normalised TF-IDF vectors.

    For each passage, ``rows`` is the source text index, ``offsets`` the starting word and ``sizes``
    the word count. Vectors are stored as one term and weight per word. A term that occurs n times
    has weight ``sqrt(n)`` times its IDF at its first occurrence and zero at the others.
    ``lengths`` holds the L2 norms before normalisation.
    """

    rows: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: TokenizedBatch, idf: np.ndarray) -> Passages:
        last_offsets = np.maximum(words.counts - PASSAGE_WORDS, 0)
        passage_counts = (1 - -last_offsets // _STRIDE) * (words.counts > 0)
        rows = bounds_to_row_indices(sizes_to_bounds(passage_counts))
        offsets = np.minimum(
            concat_ranges(0, passage_counts) * _STRIDE, last_offsets[rows]
        )
        sizes = np.minimum(words.counts, PASSAGE_WORDS)[rows]

        padded = np.pad(hash_terms(words), (0, PASSAGE_WORDS))
        windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)
        terms = windows[words.bounds[rows] + offsets]
        short_idx = np.flatnonzero(sizes < PASSAGE_WORDS)
        terms[short_idx] = np.where(
            np.arange(PASSAGE_WORDS) < sizes[short_idx, None], terms[short_idx], -1
        )
        terms.sort(axis=1)
        weights = idf.take(terms)
        weights[short_idx] *= terms[short_idx] >= 0
        norms = np.sqrt(np.einsum("pw,pw->p", weights, weights))
        weights /= norms[:, None]

        is_repeated = terms.ravel()[:-1] == terms.ravel()[1:]
        is_repeated[PASSAGE_WORDS - 1 :: PASSAGE_WORDS] = False
        repeat_idx = np.flatnonzero(is_repeated)
        flat_weights = weights.ravel()
        run_bounds = find_run_bounds(repeat_idx - np.arange(len(repeat_idx)))
        flat_weights[repeat_idx[run_bounds[:-1]]] *= np.sqrt(
            np.diff(run_bounds) + 1, dtype=np.float32
        )
        flat_weights[repeat_idx + 1] = 0
        return cls(
            rows, offsets, sizes, terms, flat_weights.reshape(terms.shape), norms
        )


@dataclass(frozen=True)
class LatentSpace:
    """Latent space whose ``basis`` has a row per term and a final zero row for out-of-vocabulary terms."""

    idf: np.ndarray
    slots: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        idf: np.ndarray,
        vocabulary: np.ndarray,
        rank: int,
        passes: int = 1,
    ) -> LatentSpace:
        """Compute the top right singular vectors of the passage-term matrix A of ``texts``.

        ``texts`` has the columns ``text`` and ``weight``, the sample weight of its passages.
        Following Halko et al. (2011), each of the ``passes`` power iterations multiplies an
        initially random basis by A^T A and orthonormalises it. A final scan computes the small Gram
        matrix whose eigenvectors rotate the basis onto the singular vectors. A stays distributed;
        only the products are collected to the driver.
        """
        slots = np.full(len(idf), len(vocabulary), np.int32)
        slots[vocabulary] = np.arange(len(vocabulary))

        def build_space(vectors: np.ndarray) -> LatentSpace:
            return cls(
                idf,
                slots,
                np.pad(vectors, [(0, 1), (0, 0)]).astype(np.float32, order="C"),
            )

        basis = np.random.default_rng(0).standard_normal(
            (len(vocabulary), rank + _OVERSAMPLING)
        )
        for _ in range(passes):
            basis = _orthonormalise(build_space(basis)._gram_product(texts))
        rotation = np.linalg.eigh(build_space(basis)._projected_gram(texts))[1]
        return build_space(basis @ rotation[:, ::-1][:, :rank])

    def project(self, passages: Passages) -> np.ndarray:
        """Project passages into the latent space."""
        return _weighted_sums(
            self.basis, self.slots.take(passages.terms), passages.weights
        )

    def _add_product(
        self, total: np.ndarray, passages: Passages, sample_weights: np.ndarray
    ) -> None:
        """Add A^T A times the basis to ``total``, weighting passages by ``sample_weights``.

        Each term's row is a weighted sum of the projections of the passages that contain it. Terms
        with the same frequency are summed in one batched matrix multiplication.
        """
        projected = self.project(passages)
        weights = passages.weights * sample_weights.astype(np.float32)[:, None]
        slots = self.slots.take(passages.terms)
        flat_idx = np.flatnonzero((slots < len(total)) & (weights != 0))
        slots = slots.take(flat_idx)
        counts = np.bincount(slots)
        active_slots = np.argsort(counts)[np.count_nonzero(counts == 0) :]
        slot_ranks = np.empty(len(counts), np.min_scalar_type(len(active_slots)))
        slot_ranks[active_slots] = np.arange(len(active_slots))
        flat_idx = flat_idx.take(np.argsort(slot_ranks.take(slots), kind="stable"))
        rows = flat_idx // PASSAGE_WORDS
        weights = weights.take(flat_idx)

        sums = np.empty((len(active_slots), total.shape[1]), np.float32)
        bounds = sizes_to_bounds(counts[active_slots])
        for start, stop in pairwise(find_run_bounds(counts[active_slots]).tolist()):
            group = slice(bounds[start], bounds[stop])
            shape = (stop - start, -1)
            group_rows = rows[group].reshape(shape)
            group_weights = weights[group].reshape(shape)
            sums[start:stop] = _weighted_sums(projected, group_rows, group_weights)
        for start in range(0, len(active_slots), _SUM_BATCH_SIZE):
            chunk = slice(start, start + _SUM_BATCH_SIZE)
            total[active_slots[chunk]] += sums[chunk]

    def _add_projected(
        self, total: np.ndarray, passages: Passages, sample_weights: np.ndarray
    ) -> None:
        """Add the weighted Gram matrix of the projected passages to ``total``."""
        projected = self.project(passages)
        projected *= np.sqrt(sample_weights).astype(np.float32)[:, None]
        total += projected.T @ projected

    def _gram_product(self, texts: DataFrame) -> np.ndarray:
        """Compute A^T A times the basis, with one row per vocabulary term."""
        return self._sum_over_passages(texts, self._add_product, len(self.basis) - 1)

    def _projected_gram(self, texts: DataFrame) -> np.ndarray:
        """Compute B^T B, where B is A times the basis. Its size is independent of the vocabulary."""
        return self._sum_over_passages(texts, self._add_projected, self.basis.shape[1])

    def _sum_over_passages(
        self,
        texts: DataFrame,
        accumulate: Callable[[np.ndarray, Passages, np.ndarray], None],
        num_rows: int,
    ) -> np.ndarray:
        """Accumulate a matrix with one column per latent dimension in each partition, then sum them.

        ``accumulate`` receives the partition's matrix, a batch of passages and their sample weights.
        """
        axis_cols = [f"axis_{i}" for i in range(self.basis.shape[1])]

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            product = np.zeros((num_rows, len(axis_cols)))
            for chunk in (chunk for batch in batches for chunk in pieces(batch)):
                passages = Passages.of(TokenizedBatch.of(chunk["text"]), self.idf)
                accumulate(product, passages, chunk["weight"].to_numpy()[passages.rows])
            nonzero_rows = np.flatnonzero(product.any(axis=1))
            yield nonzero_rows, *np.ascontiguousarray(product[nonzero_rows].T)

        schema = ", ".join(["slot int", *(f"{axis} double" for axis in axis_cols)])
        partial_sums_df = map_batches(
            texts.select("text", "weight"), aggregate_partition, schema
        )
        totals = partial_sums_df.groupBy("slot").sum(*axis_cols).toArrow()
        product = np.zeros((num_rows, len(axis_cols)))
        product[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
        return product


def _weighted_sums(
    matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return ``weights[i] @ matrix[rows[i]]`` for each ``i``."""
    if rows.shape[1] == 1:
        return matrix.take(rows[:, 0], axis=0) * weights
    sums = np.empty((len(rows), 1, matrix.shape[1]), np.float32)
    step = max(_GATHER_BATCH_SIZE // rows.shape[1], 1)
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        np.matmul(
            weights[chunk, None], matrix.take(rows[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping numerically negligible directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    is_significant = eigenvalues > 1e-11 * eigenvalues[-1]
    return vectors @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
