"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score combines its own features (case, symbols,
repetition, word lengths) with those of the previous and next lines; a pairwise coupling weight
encourages adjacent lines to share a label. Forward-backward computes each line's marginal
probability of being good, and the document score is their length-weighted mean.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.arrays import (
    SparseRows,
    sizes_to_bounds,
    from_list_array,
    bounds_to_row_indices,
    row_sums,
    to_list_array,
)
from flightlens.llm.batches import Columns, with_arrow_columns
from flightlens.llm.text import TokenizedBatch, to_code_points, map_characters
from flightlens.llm.training import (
    SampleLimit,
    sample_labelled_documents,
    minimise,
    sigmoid,
)

SAMPLE_LIMIT = SampleLimit(rows=4_000, text_bytes=12 << 20)

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = _KINDS = range(8)
_PUNCTUATION = {
    **dict.fromkeys(".?…。？", _STOP),
    **dict.fromkeys(",;:'\"()-–—‘’“”«»，、", _PAUSE),
    **dict.fromkeys("!！", _EXCLAMATION),
}
_NUM_LINE_FEATURES = 2 * (len(_KINDS) + 4) + 6
_TRAINING_CHAIN_LINES = 64


@dataclass(frozen=True)
class QualityModel:
    """Linear-chain CRF that scores document quality line by line.

    ``weights`` has one row each for the features of the previous, current and next line.
    ``coupling`` is the log-odds in favour of two adjacent lines sharing a label.
    """

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limit: SampleLimit = SAMPLE_LIMIT,
        l2_penalty: float = 0.1,
    ) -> QualityModel:
        """Fit the 0/1 column ``label_col`` of ``labels`` on a sample of texts capped by ``limit``.

        Lines inherit their document's label. A single document has no label transitions, so
        documents are randomly concatenated into chains of one to three, and long chains are split.
        Training maximises the conditional likelihood of the chains, regularised by ``l2_penalty``.
        With no labelled texts, the model predicts 0.5 for every line.
        """

        def extract_features(texts: pa.Array) -> Columns:
            lines = _LineFeatures.of(texts)
            return [
                to_list_array(lines.shapes.ravel(), lines.bounds * _NUM_LINE_FEATURES)
            ]

        sample_df = sample_labelled_documents(documents, labels, label_col, limit)
        examples = (
            with_arrow_columns(sample_df, extract_features, "shapes array<float>")
            .drop("text")
            .toArrow()
        )
        rng = np.random.default_rng(0)
        examples = examples.sort_by("doc_id").take(rng.permutation(len(examples)))
        features, bounds = from_list_array(examples["shapes"])
        features = features.reshape(-1, _NUM_LINE_FEATURES)
        bounds = bounds // _NUM_LINE_FEATURES
        is_good = np.repeat(examples["label"].to_numpy() > 0, np.diff(bounds))
        split_indices = np.minimum(
            sizes_to_bounds(rng.integers(1, 4, len(examples))), len(examples)
        )
        chain_bounds = np.union1d(
            bounds[split_indices], np.arange(0, len(features), _TRAINING_CHAIN_LINES)
        )

        loss_fn = _CrfLoss(features, chain_bounds, is_good, l2_penalty)
        params = minimise(loss_fn, np.zeros(3 * _NUM_LINE_FEATURES + 1), steps=150)
        return cls(params[:-1].reshape(3, _NUM_LINE_FEATURES), float(params[-1]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``line_scores`` and their length-weighted mean, ``score``, for each full ``text``.

        ``line_scores`` holds the probability that each non-blank line is good. A null or blank
        text has no line scores and gets a score of 0. All rows are preserved, including duplicates.
        Existing columns are preserved unless they share a name with an output column.
        """
        score_batch = partial(_score, self.weights, self.coupling)
        return with_arrow_columns(
            documents, score_batch, "score double, line_scores array<float>"
        )


def _score(weights: np.ndarray, coupling: float, texts: pa.Array) -> Columns:
    lines = _LineFeatures.of(texts)
    unary_scores = _unary_scores(lines.shapes, lines.bounds, weights)
    marginals = sigmoid(ForwardBackward(unary_scores, lines.bounds, coupling).log_odds)
    total_length = np.maximum(row_sums(lines.lengths, lines.bounds), 1)
    doc_scores = row_sums(marginals * lines.lengths, lines.bounds) / total_length
    return np.clip(doc_scores, 0, 1), to_list_array(
        marginals.astype(np.float32), lines.bounds
    )


class ForwardBackward:
    """Batched forward-backward inference on binary-label chains, in log-odds of the "good" label.

    The score of a label sequence is the sum of the unary scores (``evidence``) of its good lines,
    plus ``coupling`` for each adjacent pair with the same label.
    """

    def __init__(self, evidence: np.ndarray, bounds: np.ndarray, coupling: float):
        self._coupling, self._bounds = coupling, bounds
        self._forward = self._sweep(evidence, bounds[:-1], 1)
        self._backward = self._sweep(evidence, bounds[1:] - 1, -1)
        self.log_odds = self._forward + self._backward - evidence

    def log_partition(self) -> float:
        """Return the log partition function, summed over all chains."""
        forward = self._forward
        has_next = _has_next(self._bounds)
        return np.logaddexp(forward, self._coupling * has_next).sum()

    def expected_agreements(self) -> float:
        """Return the expected number of adjacent line pairs with the same label."""
        pair_starts = np.flatnonzero(_has_next(self._bounds))
        forward = self._forward[pair_starts]
        backward = self._backward[pair_starts + 1]
        same_label_score = self._coupling + np.logaddexp(0, forward + backward)
        return sigmoid(same_label_score - np.logaddexp(forward, backward)).sum()

    def _sweep(
        self, evidence: np.ndarray, start_indices: np.ndarray, direction: int
    ) -> np.ndarray:
        """Compute forward or backward log-odds, advancing all chains by one line per step."""
        chain_lengths = np.diff(self._bounds)
        starts_by_length = start_indices[np.argsort(-chain_lengths)]
        num_active_chains = len(chain_lengths) - np.cumsum(np.bincount(chain_lengths))
        log_odds = evidence.astype(float)
        for step in range(1, chain_lengths.max(initial=0)):
            line_indices = (
                starts_by_length[: num_active_chains[step]] + step * direction
            )
            prev_log_odds = log_odds[line_indices - direction]
            log_odds[line_indices] += np.logaddexp(prev_log_odds + self._coupling, 0)
            log_odds[line_indices] -= np.logaddexp(prev_log_odds, self._coupling)
        return log_odds


def _has_next(bounds: np.ndarray) -> np.ndarray:
    has_next = np.ones(bounds[-1], bool)
    has_next[bounds[bounds > 0] - 1] = False
    return has_next


def _unary_scores(
    features: np.ndarray, bounds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scores_for_next, scores, scores_for_prev = np.einsum("ls,ws->wl", features, weights)
    has_next = _has_next(bounds)[:-1]
    scores[1:] += scores_for_next[:-1] * has_next
    scores[:-1] += scores_for_prev[1:] * has_next
    return scores


@dataclass(frozen=True)
class _CrfLoss:
    """L2-regularised negative conditional log-likelihood and its gradient.

    The parameter vector holds the flattened weights followed by the coupling.
    """

    shapes: np.ndarray
    bounds: np.ndarray
    is_good: np.ndarray
    penalty: float

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = _unary_scores(
            self.shapes, self.bounds, params[:-1].reshape(3, _NUM_LINE_FEATURES)
        )
        posterior = ForwardBackward(unary_scores, self.bounds, coupling=params[-1])
        has_next = _has_next(self.bounds)
        agreements = (has_next & (self.is_good == np.roll(self.is_good, -1))).sum()
        loss = (
            posterior.log_partition()
            - unary_scores[self.is_good].sum()
            - params[-1] * agreements
        )

        residuals = sigmoid(posterior.log_odds) - self.is_good
        residuals_by_offset = [
            np.roll(residuals, -1) * has_next,
            residuals,
            np.roll(residuals * has_next, 1),
        ]
        gradient = np.append(
            np.einsum("wl,ls->ws", residuals_by_offset, self.shapes),
            posterior.expected_agreements() - agreements,
        )
        return (
            loss + self.penalty * (params**2).sum() / 2,
            gradient + self.penalty * params,
        )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    return _DIGIT if category[0] == "N" else _PUNCTUATION.get(character, _SYMBOL)


@dataclass(frozen=True)
class _LineFeatures:
    """Feature vectors (``shapes``) and lengths of the non-blank lines in a batch of texts.

    ``bounds`` holds the offsets that delimit each text's lines.
    """

    shapes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        code_points, text_bounds = to_code_points(texts)
        line_bounds = np.concatenate(
            [[0], np.flatnonzero(code_points == ord("\n")) + 1]
        )
        num_lines = len(line_bounds) - 1
        lengths = np.diff(line_bounds)
        char_kinds = map_characters(code_points, _classify_character, np.uint8)
        bin_indices = bounds_to_row_indices(line_bounds) * len(_KINDS) + char_kinds
        kind_counts = np.bincount(
            bin_indices, minlength=num_lines * len(_KINDS)
        ).reshape(num_lines, len(_KINDS))
        is_repeated_punct = (code_points == np.roll(code_points, 1)) & (
            char_kinds >= _STOP
        )

        words = TokenizedBatch.of_points(code_points, line_bounds)
        hashes = words.hashes()
        line_indices = bounds_to_row_indices(words.bounds)
        word_counts = words.counts
        distinct_counts = np.diff(
            SparseRows.counting(
                line_indices, hashes >> np.uint64(40), num_lines, 24
            ).bounds
        )
        is_repeated_word = (hashes[1:] == hashes[:-1]) & (
            line_indices[1:] == line_indices[:-1]
        )
        is_short_word = words.ends - words.starts <= 3
        inv_word_counts = 1 / np.maximum(word_counts, 1)
        ratios = np.column_stack(
            [
                kind_counts / lengths[:, None],
                np.diff(np.searchsorted(np.flatnonzero(is_repeated_punct), line_bounds))
                / lengths,
                (word_counts - distinct_counts) * inv_word_counts,
                np.bincount(line_indices[1:][is_repeated_word], minlength=num_lines)
                * inv_word_counts,
                np.bincount(line_indices[is_short_word], minlength=num_lines)
                * inv_word_counts,
            ]
        )

        non_blank_lines = np.flatnonzero(kind_counts[:, _SPACE] < lengths)
        non_space_indices = np.flatnonzero(char_kinds != _SPACE)
        first_kind = char_kinds[
            non_space_indices[
                np.searchsorted(non_space_indices, line_bounds[non_blank_lines])
            ]
        ]
        last_kind = char_kinds[
            non_space_indices[
                np.searchsorted(non_space_indices, line_bounds[non_blank_lines + 1]) - 1
            ]
        ]
        bounds = np.searchsorted(line_bounds[non_blank_lines], text_bounds)
        line_hashes = row_sums(hashes, words.bounds)[
            non_blank_lines
        ] + bounds_to_row_indices(bounds).astype(np.uint64)
        _, inverse_indices, hash_counts = np.unique(
            line_hashes, return_inverse=True, return_counts=True
        )
        features = [
            ratios[non_blank_lines],
            np.sqrt(ratios[non_blank_lines]),
            np.log(lengths[non_blank_lines]) / 5 - 1,
            np.log((lengths * inv_word_counts)[non_blank_lines]) - 2,
            first_kind == _UPPER,
            last_kind == _STOP,
            1 - 1 / hash_counts[inverse_indices],
            np.ones(len(non_blank_lines)),
        ]
        return cls(
            np.column_stack(features).astype(np.float32),
            lengths[non_blank_lines] - 1,
            bounds,
        )
