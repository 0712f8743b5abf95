"""Batch MinHash computation over all passages of a text, and passage matching between text spans.

A passage is a fixed number of consecutive words, and its tokens are its hashed shingles. In the
Cartesian tree of the token hashes, the node at ``centre`` spanning ``[low, high)`` is the minimum
of every passage in that range that covers the centre. This *compact window* (Peng, Wang and Deng,
2023) represents all of those passages, and a text of n tokens has only about ``2n / t`` windows
wide enough for a passage of t tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightlens.llm.arrays import is_in, concat_ranges, splitmix64
from flightlens.llm.batches import Columns
from flightlens.llm.text import SHINGLE_WORDS, TokenizedBatch, hash_shingles

WINDOWS_SCHEMA = (
    "key bigint, doc_id bigint, centre int, first int, last int, is_earliest boolean"
)

# Break ties by a multiplicative hash of the position, which keeps the tree shallow when a text
# repeats one word. The modular inverse recovers the position from its hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def build_cartesian_tree_nodes(
    values: np.ndarray, bounds: np.ndarray, min_width: int
) -> np.ndarray:
    """Return ``row``, ``low``, ``centre`` and ``high`` for each node at least ``min_width`` wide.

    Each row of 32-bit values has its own tree. All trees are built together, level by level.
    """
    position_hashes = (
        concat_ranges(0, np.diff(bounds)).astype(np.uint32) * _HASH_MULTIPLIER
    )
    sort_keys = np.append(
        values.astype(np.uint64) << np.uint64(32) | position_hashes, np.uint64(0)
    )
    row = np.arange(len(bounds) - 1)
    low = bounds[:-1]
    high = bounds[1:]
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide := high - low >= min_width).any():
        row = row[is_wide]
        low = low[is_wide]
        high = high[is_wide]
        spans = np.column_stack([low, high]).ravel()
        min_keys = np.minimum.reduceat(sort_keys[: high[-1] + 1], spans)[::2]
        centre = bounds[row] + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        levels.append(np.stack([row, low, centre, high]))
        row = np.repeat(row, 2)
        low = np.column_stack([low, centre + 1]).ravel()
        high = np.column_stack([centre, high]).ravel()
    return np.concatenate(levels, axis=1)


@dataclass(frozen=True)
class PassageConfig:
    """Passage length in words, shingle size, and the Jaccard threshold for a match."""

    words: int = 50
    shingle_words: int = SHINGLE_WORDS
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.words and 0 < self.threshold <= 1):
            raise ValueError(
                "A passage needs room for a shingle, and a threshold in (0, 1]"
            )

    @property
    def tokens(self) -> int:
        return self.words - self.shingle_words + 1

    def windows(self, texts: pa.Array, doc_ids: pa.Array, hashes: int) -> Columns:
        """Return the texts' compact windows for each hash function, as ``WINDOWS_SCHEMA`` columns.

        Passages starting at word offsets ``first`` through ``last`` have the MinHash value ``key``.
        ``is_earliest`` marks a text's first window with that key.
        """
        tokens, bounds = hash_shingles(TokenizedBatch.of(texts), self.shingle_words)
        results = []
        for factor in splitmix64(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(
            1
        ):
            nodes = build_cartesian_tree_nodes(
                tokens * factor >> np.uint64(32), bounds, self.tokens
            )
            row, low, centre, high = nodes[:, np.argsort(nodes[2])]
            key = splitmix64(tokens[centre] + factor).view(np.int64)
            is_earliest = np.zeros(len(key), bool)
            is_earliest[np.unique(key + row, return_index=True)[1]] = True
            first = np.maximum(low, centre - self.tokens + 1)
            last = np.minimum(centre, high - self.tokens)
            results.append(
                (
                    key,
                    row,
                    *(np.stack([centre, first, last]) - bounds[row]),
                    is_earliest,
                )
            )
        key, row, *rest = map(np.concatenate, zip(*results, strict=True))
        return key, doc_ids.take(row), *rest

    def fingerprints(self, tokens: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each passage's tokens."""
        prefix_sums = np.cumsum(np.append(np.uint64(0), tokens))
        return (prefix_sums[self.tokens :] - prefix_sums[: -self.tokens]).view(np.int64)

    def matches(
        self, query: np.ndarray, target: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Flag ``query`` passages in ``mask`` that meet the threshold with any ``target`` passage.

        Most passages are resolved by an upper bound (tokens that occur anywhere in ``target``) and
        a lower bound (tokens aligned at the median shift). The rest are compared exhaustively.
        """
        sorted_query = np.sort(query)
        min_distinct = self.tokens - np.count_nonzero(
            sorted_query[1:] == sorted_query[:-1]
        )
        if (
            np.count_nonzero(is_in(sorted_query, target))
            < self.threshold * min_distinct - 1e-9
        ):
            return np.zeros(len(mask), bool)

        order = np.argsort(target)
        positions = order.take(target[order].searchsorted(query), mode="clip")
        shared = np.flatnonzero(target[positions] == query)
        top, bottom = self._reach(query)
        query_sizes = _count_range_coverage(top, bottom, len(mask))
        upper_bound = _count_range_coverage(top[shared], bottom[shared], len(mask))
        is_candidate = mask & (upper_bound >= self.threshold * query_sizes - 1e-9)
        if not is_candidate.any():
            return is_candidate

        # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
        overlap_ratio = self.threshold / (1 + self.threshold)
        left, right = self._reach(target)
        query_required = overlap_ratio * query_sizes - 1e-9
        target_required = overlap_ratio * _count_range_coverage(
            left, right, len(target) - self.tokens + 1
        )
        shifts = positions[shared] - shared
        median_shift = np.sort(shifts)[len(shifts) // 2]
        aligned = shared[shifts == median_shift]
        target_passages = np.arange(len(mask)) + median_shift
        lower_bound = _count_range_coverage(top[aligned], bottom[aligned], len(mask))
        matched = (
            is_candidate
            & (target_passages >= 0)
            & (target_passages < len(target_required))
        )
        matched &= lower_bound >= query_required + target_required.take(
            target_passages, mode="clip"
        )

        if (
            unresolved := is_candidate
            & ~matched
            & (upper_bound >= query_required + target_required.min())
        ).any():
            query_idx, target_idx = np.nonzero(query[:, None] == target)
            corners = (
                top[query_idx],
                bottom[query_idx],
                left[target_idx],
                right[target_idx],
            )
            overlap = _count_rectangle_coverage(
                *corners, len(mask), len(target_required)
            )[unresolved]
            matched[unresolved] = (overlap - target_required).max(
                axis=1
            ) >= query_required[unresolved]
        return matched

    def prefixes(
        self,
        tokens: np.ndarray,
        mask: np.ndarray,
        shared_tokens: np.ndarray,
        min_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix tokens, which could be the rarest token a passage shares with a match.

        ``shared_tokens`` are the ``tokens`` that also occur in other texts, most frequent first.
        A passage containing one has at least ``min_sizes`` distinct tokens. This is the prefix and
        positional filter of Xiao et al. (2008): the token and the more frequent ones must together
        reach the required overlap.

        Each token is returned with a *variant* hash and a flag for whether a passage in ``mask``
        needs it. The variant hashes the sizes and the more frequent tokens of its passages. Nothing
        else affects a match in which it is the rarest token, so spans with the same variant are
        interchangeable.
        """
        order = np.argsort(shared_tokens)
        ranks = order.take(shared_tokens[order].searchsorted(tokens), mode="clip")
        shared = np.flatnonzero(shared_tokens[ranks] == tokens)
        starts, stops = self._reach(tokens)
        sizes = _count_range_coverage(starts, stops, len(mask))
        upper_bound = _count_range_coverage(starts[shared], stops[shared], len(mask))
        passages = np.flatnonzero(upper_bound >= self.threshold * sizes - 1e-9)

        starts = passages.searchsorted(starts[shared])
        stops = passages.searchsorted(stops[shared])
        has_token = np.zeros((len(passages), len(shared_tokens)), bool)
        sizes = sizes[passages, None]
        has_token[
            concat_ranges(starts, stops - starts),
            np.repeat(ranks[shared], stops - starts),
        ] = True
        overlap_ratio = self.threshold / (1 + self.threshold)
        required_overlap = (
            overlap_ratio * (sizes + np.maximum(min_sizes, self.threshold * sizes))
            - 1e-9
        )
        is_prefix = has_token & (has_token.cumsum(axis=1) >= required_overlap)

        selected = np.flatnonzero(is_prefix.any(axis=0))
        is_prefix = is_prefix[:, selected]
        token_sums = (has_token * shared_tokens).cumsum(axis=1)[:, selected]
        variants = (splitmix64(token_sums + sizes.astype(np.uint64)) * is_prefix).sum(
            axis=0
        )
        return shared_tokens[selected], variants, is_prefix[mask[passages]].any(axis=0)

    def _reach(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of passages in which each token is the first occurrence of its value."""
        positions = np.arange(len(tokens))
        sorted_tokens = np.sort(tokens)
        starts = np.maximum(positions - self.tokens + 1, 0)
        stops = np.minimum(positions, len(tokens) - self.tokens) + 1
        if len(repeats := np.flatnonzero(sorted_tokens[1:] == sorted_tokens[:-1])):
            order = np.argsort(tokens, kind="stable")
            starts[order[repeats + 1]] = np.maximum(
                starts[order[repeats + 1]], order[repeats] + 1
            )
        return np.minimum(starts, stops), stops


class SpanIndex:
    """Inverted index from tokens to spans, used to prune spans in bulk with exact bounds."""

    def __init__(self, shape: PassageConfig, spans: Sequence[np.ndarray]):
        self._shape, self._stretches = shape, spans
        tokens = np.concatenate(spans)
        order = np.argsort(tokens, kind="stable")
        span_ids = np.repeat(np.arange(len(spans)), [len(span) for span in spans])
        self._tokens, self._owners = tokens, span_ids = tokens[order], span_ids[order]
        self._fewest_distinct = np.full(len(spans), shape.tokens)
        is_duplicate = (tokens[1:] == tokens[:-1]) & (span_ids[1:] == span_ids[:-1])
        for span_id in set(span_ids[1:][is_duplicate].tolist()):
            span = spans[span_id]
            sizes = _count_range_coverage(
                *shape._reach(span), len(span) - shape.tokens + 1
            )
            self._fewest_distinct[span_id] = sizes.min()

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (token, span) pairs and the span's minimum distinct tokens per passage."""
        is_first = np.ones(len(self._tokens), bool)
        is_first[1:] = (np.diff(self._tokens) != 0) | (np.diff(self._owners) != 0)
        span_ids = self._owners[is_first]
        return self._tokens[is_first], span_ids, self._fewest_distinct[span_ids]

    def first_matches(
        self, query: np.ndarray, mask: np.ndarray, num_spans: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield span ids, each with the passages in ``mask`` that the span is the first to match.

        Only the first ``num_spans`` spans are searched.
        """
        config = self._shape
        offsets = self._tokens.searchsorted(query).clip(max=len(self._tokens) - 1)
        shared = np.flatnonzero(
            (self._tokens[offsets] == query) & (self._owners[offsets] < num_spans)
        )
        if not len(shared):
            return
        starts, stops = config._reach(query)
        sizes = _count_range_coverage(starts, stops, len(mask))
        starts, stops, offsets = starts[shared], stops[shared], offsets[shared]
        overlap_ratio = config.threshold / (1 + config.threshold)
        min_sizes = self._fewest_distinct[:num_spans]
        required_overlap = (
            overlap_ratio
            * (sizes + np.maximum(min_sizes.min(), config.threshold * sizes))
            - 1e-9
        )
        passages = np.flatnonzero(
            mask & (_count_range_coverage(starts, stops, len(mask)) >= required_overlap)
        )
        if not len(passages):
            return

        width = len(passages)
        starts, stops = passages.searchsorted(starts), passages.searchsorted(stops)
        posting_counts = (
            self._tokens.searchsorted(query[shared], "right") - offsets
        ) * (starts < stops)
        row_offsets = self._owners[concat_ranges(offsets, posting_counts)] * width
        starts, stops = (
            row_offsets + np.repeat(bound, posting_counts) for bound in (starts, stops)
        )
        upper_bound = _count_range_coverage(
            starts, stops, len(self._stretches) * width
        ).reshape(-1, width)[:num_spans]
        is_candidate = (
            upper_bound >= overlap_ratio * (sizes[passages] + min_sizes[:, None]) - 1e-9
        )
        while is_candidate.any():
            span_id = is_candidate.argmax() // width
            candidate_mask = np.zeros(len(mask), bool)
            candidate_mask[passages] = is_candidate[span_id]
            is_candidate[span_id] = False
            if (
                matched := config.matches(
                    query, self._stretches[span_id], candidate_mask
                )
            ).any():
                is_candidate[:, matched[passages]] = False
                yield span_id, matched


def _count_rectangle_coverage(
    top: np.ndarray,
    bottom: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    *shape: int,
) -> np.ndarray:
    """Count the rectangles that cover each cell.

    Each pair of equal tokens adds one to the intersection size of a rectangle of passage pairs, so
    this gives the exact intersection size of every pair.
    """
    deltas = np.zeros(np.add(shape, 1), np.int32)
    corners = [(top, left, 1), (top, right, -1), (bottom, left, -1), (bottom, right, 1)]
    for rows, columns, sign in corners:
        np.add.at(deltas, (rows, columns), np.int32(sign))
    return deltas.cumsum(0, np.int32).cumsum(1, np.int32)[:-1, :-1]


def _count_range_coverage(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Count the ranges that cover each integer in ``[0, size)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return deltas.cumsum()[:size]
