"""Toxicity scoring with a factorization machine over hashed words and word stems.

A text's log-odds are ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j`` (Rendle, 2010). The
factors model pairwise interactions, so two terms that are harmless separately, such as a slur and
the name of a group, can be toxic together. Terms are counted on the executors, and scoring takes a
single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.arrays import SparseRows, bounds_to_row_indices, build_slot_lookup
from flightlens.llm.batches import Columns, with_arrow_columns
from flightlens.llm.text import TokenizedBatch
from flightlens.llm.training import (
    SampleLimit,
    sample_labelled_documents,
    minimise,
    sigmoid,
)

SAMPLE_LIMIT = SampleLimit(rows=6_000, text_bytes=20 << 20)

_HASH_BITS = 22
_STEM_LENGTHS = (4, 6)
# Minimum length used to normalize term counts, so no single word dominates a short text's score.
_SHORT_TEXT_WORDS = 50
# Maximum length used to normalize term counts, so padding cannot hide a toxic passage.
_LONG_TEXT_WORDS = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a linear weight and a column of ``factors`` per hashed term."""

    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        limit: SampleLimit = SAMPLE_LIMIT,
        rank: int = 4,
        max_terms: int = 4_096,
        penalty: float = 0.001,
        factor_penalty: float = 0.15,
    ) -> ToxicityModel:
        """Fit the 0/1 column ``label`` of ``labels`` on a sample of texts bounded by ``limit``.

        ``rank`` is the number of factors; 0 gives plain logistic regression. The model selects the
        ``max_terms`` most discriminative terms plus the most frequent ones, which may matter only
        in interactions. ``penalty`` is the L2 penalty on linear weights, and shrinks terms with
        less evidence more strongly. The larger ``factor_penalty`` keeps the factors at zero unless
        individual terms cannot explain the labels. With no labelled texts, every score is 0.5.
        """
        sample = sample_labelled_documents(documents, labels, label, limit)
        examples = with_arrow_columns(
            sample, lambda texts: _extract_features(texts).to_arrow(), SparseRows.SCHEMA
        )
        examples = examples.drop("text").toArrow().sort_by("doc_id")
        is_toxic = examples["label"].to_numpy() > 0
        weights = examples["weight"].to_numpy()
        weights = weights / weights.min(initial=np.inf)
        features = SparseRows.from_arrow(examples)

        terms, evidence = _select_terms(features, is_toxic, max_terms)
        features = features.renumbered(build_slot_lookup(terms, _HASH_BITS))
        penalties = np.repeat(
            [penalty, factor_penalty], [1 + len(terms), rank * len(terms)]
        )
        loss = _RegularizedLogLoss(features, is_toxic, weights, evidence, penalties)
        factors = np.random.default_rng(0).normal(0, 0.1, rank * len(terms))
        initial_params = np.concatenate([np.zeros(1 + len(terms)), factors])
        return cls(terms, *loss.parameters(minimise(loss, initial_params, steps=120)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each ``text`` as a whole is toxic.

        Null and empty texts are scored from the bias alone. All rows, including duplicates, and all
        columns are preserved, except that an existing ``score`` column is replaced.
        """
        scorer = _Scorer(self.terms, (self.bias, self.linear, self.factors))
        return with_arrow_columns(documents, scorer, "score double")


class _Scorer:
    """Batch scorer that builds the large hash-to-term lookup per task to avoid serializing it."""

    def __init__(
        self, terms: np.ndarray, parameters: tuple[float, np.ndarray, np.ndarray]
    ):
        self._terms, self._parameters = terms, parameters

    @cached_property
    def _slots(self) -> np.ndarray:
        return build_slot_lookup(self._terms, _HASH_BITS)

    def __call__(self, texts: pa.Array) -> Columns:
        log_odds, _ = _log_odds(
            _extract_features(texts).renumbered(self._slots), *self._parameters
        )
        return [sigmoid(log_odds)]


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each term's relative frequency. Stems group inflected forms."""
    words = TokenizedBatch.of(texts)
    word_rows = bounds_to_row_indices(words.bounds)
    word_lengths = words.ends - words.starts
    rows, hashes = [word_rows], [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        rows.append(word_rows[word_lengths > stem_length])
        hashes.append(words.hashes(stem_length)[word_lengths > stem_length])
    columns = np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)
    counts = SparseRows.counting(np.concatenate(rows), columns, len(texts), _HASH_BITS)
    text_lengths = np.clip(words.counts, _SHORT_TEXT_WORDS, _LONG_TEXT_WORDS).astype(
        np.float32
    )
    return counts.with_values(np.sqrt(counts.values / counts.spread(text_lengths)))


def _select_terms(
    features: SparseRows, is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and conservative estimates of their absolute class log ratios."""
    terms, columns = np.unique(features.columns, return_inverse=True)
    doc_counts = np.bincount(columns, minlength=len(terms))
    toxic_counts = (
        np.bincount(columns[features.spread(is_toxic)], minlength=len(terms)) + 0.5
    )
    clean_counts = doc_counts + 1 - toxic_counts
    log_ratio = np.log(toxic_counts / (is_toxic.sum() + 1)) - np.log(
        clean_counts / ((~is_toxic).sum() + 1)
    )
    evidence = np.abs(log_ratio) - 2 * np.sqrt(1 / toxic_counts + 1 / clean_counts)
    discriminative = np.argsort(-evidence, kind="stable")[:max_terms]
    frequent = np.argsort(-doc_counts, kind="stable")[: max_terms // 8]
    selected = np.union1d(discriminative, frequent)
    return terms[selected], np.maximum(evidence[selected], 0.1)


def _log_odds(
    features: SparseRows, bias: float, linear: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's log-odds and factor sums.

    The pairwise interactions are computed as ``(square of sum - sum of squares) / 2``.
    """
    factor_sums = [features.dot(factor) for factor in factors]
    sum_of_squares = features.with_values(features.values**2).dot(
        (factors**2).sum(axis=0)
    )
    return (
        bias
        + features.dot(linear)
        + (sum(total**2 for total in factor_sums) - sum_of_squares) / 2,
        factor_sums,
    )


@dataclass(frozen=True)
class _RegularizedLogLoss:
    """Weighted log loss plus an L2 penalty, over bias, linear weights and factors in one vector."""

    rows: SparseRows
    is_toxic: np.ndarray
    weights: np.ndarray
    evidence: np.ndarray
    penalties: np.ndarray

    def parameters(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        num_terms = len(self.evidence)
        linear = params[1 : 1 + num_terms]
        factors = params[1 + num_terms :]
        return (
            params[0],
            linear * self.evidence,
            factors.reshape(-1 if num_terms else 0, num_terms),
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        features = self.rows
        num_terms = len(self.evidence)
        bias, linear, factors = self.parameters(params)
        log_odds, factor_sums = _log_odds(features, bias, linear, factors)
        loss = (
            self.weights * (np.logaddexp(0, log_odds) - self.is_toxic * log_odds)
        ).sum()

        errors = self.weights * (sigmoid(log_odds) - self.is_toxic)
        squared_feature_grad = features.with_values(
            features.values**2
        ).transposed_dot(errors, num_terms)
        gradient = [
            [errors.sum()],
            features.transposed_dot(errors, num_terms) * self.evidence,
        ]
        for factor, total in zip(factors, factor_sums, strict=True):
            gradient.append(
                features.transposed_dot(errors * total, num_terms)
                - factor * squared_feature_grad
            )
        penalty_grad = self.penalties * params
        return (
            loss + (penalty_grad * params).sum() / 2,
            np.concatenate(gradient) + penalty_grad,
        )
