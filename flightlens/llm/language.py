"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams, with IDF computed over all labelled texts.
FTRL-Proximal (McMahan et al., 2013) with L1 and L2 penalties learns sparse weights, and the
probabilities are calibrated by temperature scaling on a held-out set.
"""

from __future__ import annotations

import operator
import unicodedata
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import SparseRows, bounds_to_row_indices, build_slot_lookup
from flightlens.llm.batches import Columns, with_arrow_columns
from flightlens.llm.text import to_code_points, map_characters
from flightlens.llm.training import (
    SampleLimit,
    inverse_document_frequencies,
    sample_labelled_documents,
)

UNDETERMINED = "und"
SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=3 << 20)

_MAX_NGRAM_SIZE = 3
_HASH_BITS = 18
_CALIBRATION_SHARE = 8
_CHARACTERS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A weight's learning rate is ``alpha / (beta + sqrt(sum(g^2)))``."""

    alpha: float = 3.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32

    def fit(
        self, rows: SparseRows, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a (class, feature) weight matrix. Each mini-batch updates only its active features."""
        z = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), self.batch_rows):
                batch_indices = order[start : start + self.batch_rows]
                batch = rows.take(batch_indices)
                active_cols, columns = np.unique(batch.columns, return_inverse=True)
                batch = SparseRows(columns, batch.values, batch.bounds)
                batch_z = z[:, active_cols]
                batch_sq_sum = grad_sq_sum[:, active_cols]
                weights = self._weights(batch_z, batch_sq_sum)

                errors = _softmax(_logits(batch, weights))
                errors[labels[batch_indices], np.arange(len(batch_indices))] -= 1
                gradient = np.array(
                    [batch.transposed_dot(e, len(active_cols)) for e in errors]
                )
                sigma = (
                    np.sqrt(batch_sq_sum + gradient**2) - np.sqrt(batch_sq_sum)
                ) / self.alpha
                z[:, active_cols] = batch_z + gradient - sigma * weights
                grad_sq_sum[:, active_cols] = batch_sq_sum + gradient**2
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier over hashed character n-grams.

    ``weights`` has one row per language and one column per n-gram with a non-zero weight.
    ``slots`` maps each n-gram hash to its column, or to -1 if it has none.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        limit: SampleLimit = SAMPLE_LIMIT,
        learner: FtrlConfig = FtrlConfig(),
    ) -> LanguageModel:
        """Train on the ``text`` of documents with a non-null ``lang``.

        IDF is computed over all labelled documents; weights are fitted on a sample capped by
        ``limit``. Each line is a separate training example, so the model also handles short texts.
        If there are no examples, ``languages`` is empty.
        """
        labelled_df = documents.filter(F.col("lang").isNotNull()).select(
            "doc_id", "text", "lang"
        )
        idf = inverse_document_frequencies(labelled_df, _count_ngrams, _HASH_BITS)
        lines_df = sample_labelled_documents(
            labelled_df, labelled_df, "lang", limit
        ).select("label", F.explode(F.split("text", "\n")).alias("text"))
        examples = (
            with_arrow_columns(
                lines_df.distinct(),
                lambda t: _tf_idf(t, idf).to_arrow(),
                SparseRows.SCHEMA,
            )
            .filter(F.size("columns") > 0)
            .select(
                F.xxhash64("text", "label").alias("key"), "label", "columns", "values"
            )
            .toArrow()
            .sort_by("key")
        )
        languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
        rows = SparseRows.from_arrow(examples)
        vocabulary = np.flatnonzero(np.bincount(rows.columns))
        rows = SparseRows(
            build_slot_lookup(vocabulary, _HASH_BITS)[rows.columns],
            rows.values,
            rows.bounds,
        )

        holdout_idx = _stratified_sample_indices(labels, _CALIBRATION_SHARE)
        train_idx = np.setdiff1d(np.arange(len(rows)), holdout_idx)
        weights = learner.fit(
            rows.take(train_idx), labels[train_idx], (len(languages), len(vocabulary))
        )
        temperature = _fit_temperature(
            _logits(rows.take(holdout_idx), weights), labels[holdout_idx]
        )
        nonzero_mask = weights.any(axis=0)
        slots = build_slot_lookup(vocabulary[nonzero_mask], _HASH_BITS)
        return cls(
            tuple(languages), idf, slots, weights[:, nonzero_mask].copy(), temperature
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the language of each ``text`` (``lang_pred``) and its calibrated probability (``score``).

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties are broken alphabetically. All rows, including duplicates, and all
        columns are preserved, except that existing ``lang_pred`` and ``score`` are overwritten.
        """
        weights = self.weights / self.temperature
        predict_batch = partial(_predict, self.languages, self.idf, self.slots, weights)
        predictions_df = with_arrow_columns(
            documents, predict_batch, "lang_pred string, score double"
        )
        has_letter = F.col("text").rlike(r"\p{L}")
        return predictions_df.withColumns(
            {
                "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            }
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Run ``predict`` and keep the rows whose score exceeds ``min_score``.

        If the model has no languages, only texts without letters are filtered out.
        """
        predicate = (
            F.col("score") > min_score
            if self.languages
            else F.col("text").rlike(r"\p{L}")
        )
        return self.predict(documents).filter(predicate)


def _predict(
    languages: tuple,
    idf: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    texts: pa.Array,
) -> Columns:
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    probabilities = _softmax(_logits(_tf_idf(texts, idf).renumbered(slots), weights))
    return pa.array(languages).take(probabilities.argmax(axis=0)), probabilities.max(
        axis=0
    )


def _casefold_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the character n-grams of lowercased words, padded with a boundary marker on each side."""
    code_points, bounds = to_code_points(texts)
    # Padding shifts characters right by one, so a text's leading word boundary falls in its own row.
    padded = np.pad(code_points, (1, _MAX_NGRAM_SIZE))
    chunk_counts = (
        _count_ngrams_in_bounds(
            padded[start:], np.clip(bounds - start, 0, _CHARACTERS_AT_ONCE)
        )
        for start in range(0, len(code_points), _CHARACTERS_AT_ONCE)
    )
    return reduce(operator.add, chunk_counts)


def _count_ngrams_in_bounds(code_points: np.ndarray, bounds: np.ndarray) -> SparseRows:
    """Count the n-grams that start within ``bounds``."""
    size = bounds[-1]
    letters = map_characters(code_points[: size + _MAX_NGRAM_SIZE], _casefold_letter)
    is_letter = letters != 0
    row_indices = bounds_to_row_indices(bounds).astype(np.uint32)

    rows, columns = [], []
    hashes = np.ones(size, np.uint32)
    is_ngram = is_letter[:size]
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (
            (hashes ^ hashes >> 15) + letters[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        if offset == 1:
            is_ngram = is_ngram | is_letter[1 : 1 + size]
        elif offset > 1:
            is_ngram = is_ngram & is_letter[offset - 1 : offset - 1 + size]
        rows.append(row_indices[is_ngram])
        columns.append(hashes[is_ngram] >> (32 - _HASH_BITS))
    return SparseRows.counting(
        *map(np.concatenate, (rows, columns)), len(bounds) - 1, _HASH_BITS
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.with_values(
        (1 + np.log(counts.values)) * idf[counts.columns]
    ).normalised()


def _logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return np.array([rows.dot(w) for w in weights], float).reshape(
        len(weights), len(rows)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _stratified_sample_indices(labels: np.ndarray, step: int) -> np.ndarray:
    order = np.argsort(labels, kind="stable")
    rank_in_class = np.arange(len(order)) - np.searchsorted(
        labels[order], labels[order]
    )
    return order[rank_in_class % step == step - 1]


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by bisection on its monotonic gradient.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    num_classes, num_examples = logits.shape
    if num_classes < 2 or not num_examples:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = np.full(logits.shape, smoothing / (num_classes - 1))
    targets[labels, np.arange(num_examples)] = 1 - smoothing
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
