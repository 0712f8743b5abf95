"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the items' passages by
cosine similarity. Each hit is verified on the surrounding words, using the longest common
subsequence and a check for the item's answer. The benchmark is split into size-bounded blocks that
are sent to the tasks, so the corpus is only scanned: for its size and term statistics, then per
block twice to fit the space and once to search it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flightlens.llm.batches import Columns, map_chunks
from flightlens.llm.latent_space import (
    TERM_BITS,
    LatentSpace,
    Passages,
    count_terms,
    hash_terms,
)
from flightlens.llm.text import TokenizedBatch
from flightlens.llm.training import inverse_document_frequencies
from flightlens.operators.distribution import broadcast_if_small, union_all
from flightlens.scratch import intermediates, materialize

BLOCK_CHARACTERS = 256 << 10

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, overlap double, has_answer boolean, "
    "start int, end int"
)
_COMMON_TERMS = 4_096
_SCORE_BATCH_SIZE = 1 << 19
_BAND_PASSAGES = 32
# Score bounds must allow for single-precision rounding error.
_ROUNDING_TOLERANCE = 1e-3
# Shorter matches occur by chance, even when they cover much of a short item.
_MIN_EVIDENCE_WORDS = 8


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for retrieving candidate passages and confirming them as leaks.

    ``similarity`` is the passage's cosine similarity to the item in the latent space, relative to
    the score of a verbatim copy. However rare the passage's other words are, it never drops below
    the fraction of the item's TF-IDF weight that the passage contains in that space.

    ``verbatim`` is the fraction of the item's words that must occur in order; ``paraphrase``
    applies instead if the answer is also present. For an item without an answer, the rarer half of
    its words is used as a fallback, and the fraction ``key_words`` of those must occur. Items with
    fewer than ``item_words`` words are skipped because they would match by chance.
    """

    similarity: float = 0.4
    verbatim: float = 0.8
    paraphrase: float = 0.5
    key_words: float = 0.6
    item_words: int = 5


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    rank: int = 128,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item found anywhere in the document's ``text``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``,
    ``item_id``, ``similarity``, ``overlap`` (the fraction of the item's words found in order),
    ``has_answer``, and the ``start`` and ``end`` of a text span containing the leak.

    Term weights are computed over all documents. The ``rank``-dimensional space is fitted on a
    block's items and on all document passages, with the two sources weighted equally.

    Case and punctuation are ignored. Null and empty texts and items match nothing. Items are
    deduplicated, duplicate document rows produce duplicate leaks, null ids are passed through, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("text", F.col("doc_id").cast("bigint"))
    idf = inverse_document_frequencies(documents, count_terms, TERM_BITS)
    common_terms = np.argsort(idf, kind="stable")[:_COMMON_TERMS]
    corpus_chars = documents.agg(F.sum(F.length("text"))).first()[0] or 1
    with intermediates(spark) as store:
        leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA)]
        for items in _split_into_blocks(
            store(_items(benchmark, thresholds.item_words)), block_characters
        ):
            texts = pa.array([item.text for item in items])
            items_df = spark.createDataFrame(
                pa.table({"text": texts, "weight": np.ones(len(texts))})
            )
            corpus_weight = sum(len(item.text) for item in items) / corpus_chars
            training_df = items_df.unionByName(
                documents.select("text", F.lit(corpus_weight).alias("weight"))
            )
            vocabulary = np.union1d(hash_terms(TokenizedBatch.of(texts)), common_terms)
            space = LatentSpace.fit(training_df, idf, vocabulary, rank)
            leak_dfs.append(
                store(
                    map_chunks(
                        documents,
                        _BenchmarkIndex(items, space, thresholds),
                        _LEAKS_SCHEMA,
                    )
                )
            )
        return materialize(union_all(leak_dfs))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs: object
) -> DataFrame:
    """Drop the rows of ``documents`` whose id is reported by ``find_leaks``."""
    contaminated_ids = (
        find_leaks(documents, benchmark, **kwargs).select("doc_id").distinct()
    )
    contaminated_ids = broadcast_if_small(contaminated_ids)
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def lcs_length(pattern: Sequence[int], words: Iterable[int]) -> int:
    """Return the longest common subsequence length, using Hyyro's bit-parallel recurrence."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count()


def _items(benchmark: DataFrame, min_words: int) -> DataFrame:
    has_answers = "answer" in (name.lower() for name in benchmark.columns)
    answer = F.col("answer") if has_answers else F.lit(None)
    word_count = F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+"))
    items_df = benchmark.filter(word_count >= max(min_words, 1)).select(
        F.col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    )
    return items_df.distinct().orderBy(*items_df.columns)


def _split_into_blocks(items_df: DataFrame, target_chars: int) -> Iterator[list[Row]]:
    """Yield blocks of items, each exceeding ``target_chars`` by less than one item."""
    block, size = [], 0
    for item in items_df.toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer or "")
        if size >= target_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: list[int]
    answer: list[int]
    key_words: frozenset[int]

    def is_answered(self, words: list[int], min_keyword_ratio: float) -> bool:
        if not self.answer:
            return len(self.key_words.intersection(words)) >= min_keyword_ratio * len(
                self.key_words
            )
        starts = (start for start, word in enumerate(words) if word == self.answer[0])
        return any(
            words[start : start + len(self.answer)] == self.answer for start in starts
        )


def _rarities(passages: Passages) -> np.ndarray:
    """Return each passage's TF-IDF norm divided by the square root of its word count."""
    return passages.lengths / np.sqrt(passages.sizes, dtype=np.float32)


@dataclass(frozen=True)
class _PassageBand:
    """A group of benchmark passages with shared bounds for pruning document passages.

    A score cannot exceed the product of the two vectors' norms, and most passages have too small a
    norm in the latent space to reach the threshold for most bands.
    """

    directions: np.ndarray
    least_rarity: float
    longest: float
    longest_per_rarity: float

    @classmethod
    def of(cls, directions: np.ndarray, rarities: np.ndarray) -> _PassageBand:
        norms = np.linalg.norm(directions, axis=0)
        return cls(directions, rarities.min(), norms.max(), (norms / rarities).max())

    def in_reach(
        self,
        projected: np.ndarray,
        norms: np.ndarray,
        rarities: np.ndarray,
        min_score: float,
    ) -> np.ndarray:
        """Return a superset of the ``projected`` rows scoring at least ``min_score`` in this band."""
        min_score -= _ROUNDING_TOLERANCE
        if min_score <= 0:
            return np.arange(len(projected))
        upper_bound = norms * np.maximum(
            rarities * self.longest_per_rarity, self.longest
        )
        rows = np.flatnonzero(upper_bound >= min_score)
        max_scores = (self.directions.T @ projected.take(rows, axis=0).T).max(axis=0)
        return rows[
            max_scores * np.maximum(rarities[rows] / self.least_rarity, 1) >= min_score
        ]


class _BenchmarkIndex:
    """Index of one benchmark block, used to search batches of documents for its items."""

    def __init__(
        self, items: Sequence[Row], space: LatentSpace, thresholds: Thresholds
    ):
        self._space, self._thresholds = space, thresholds
        words = TokenizedBatch.of(pa.array([item.text for item in items]))
        answers = TokenizedBatch.of(
            pa.array([item.answer for item in items], pa.string())
        )
        self._items = []
        for item, word_hashes, idf, answer in zip(
            items,
            np.split(words.hashes(), words.bounds[1:-1]),
            np.split(space.idf[hash_terms(words)], words.bounds[1:-1]),
            np.split(answers.hashes(), answers.bounds[1:-1]),
            strict=True,
        ):
            words_by_idf = list(
                dict.fromkeys(word_hashes[np.argsort(-idf, kind="stable")].tolist())
            )
            key_words = frozenset(words_by_idf[: (len(words_by_idf) + 1) // 2])
            self._items.append(
                _BenchmarkItem(
                    item.item_id, word_hashes.tolist(), answer.tolist(), key_words
                )
            )

        self._passages = Passages.of(words, space.idf)
        projected = space.project(self._passages)
        self_cosines = np.maximum(np.linalg.norm(projected, axis=1), 1e-6)
        # In a longer passage, a copy's cosine scales with the square root of its word fraction.
        copy_cosines = (self_cosines * np.sqrt(self._passages.sizes)).astype(np.float32)
        self._directions = np.ascontiguousarray(
            projected.T / self_cosines / copy_cosines
        )
        self._rarities = _rarities(self._passages)
        order = np.argsort(np.linalg.norm(self._directions, axis=0) / self._rarities)
        self._bands = [
            _PassageBand.of(self._directions.take(band, axis=1), self._rarities[band])
            for band in np.array_split(order, -(-len(order) // _BAND_PASSAGES))
        ]

    def __call__(self, texts: pa.Array, doc_ids: pa.Array) -> Columns:
        words = TokenizedBatch.of(texts)
        thresholds = self._thresholds
        hashes, leaks = words.hashes(), {}
        for row, item_idx, similarity, start, end in self._candidates(words):
            if (row, item_idx) in leaks:
                continue
            item = self._items[item_idx]
            context = hashes[start:end].tolist()
            has_answer = item.is_answered(context, thresholds.key_words)
            required_words = (
                thresholds.paraphrase if has_answer else thresholds.verbatim
            ) * len(item.words)
            matched_words = lcs_length(item.words, context)
            if matched_words >= max(
                required_words, min(len(item.words), _MIN_EVIDENCE_WORDS)
            ):
                span = (
                    np.array([words.starts[start], words.ends[end - 1]])
                    - words.text_starts[row]
                )
                evidence = (
                    similarity,
                    matched_words / len(item.words),
                    has_answer,
                    *span.tolist(),
                )
                leaks[row, item_idx] = (doc_ids[row].as_py(), item.item_id, *evidence)
        return [[leak[column] for leak in leaks.values()] for column in range(7)]

    def _candidates(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield text index, item index, similarity, and a word range that would cover the item."""
        passages = Passages.of(words, self._space.idf)
        item_passages = self._passages
        projected = self._space.project(passages)
        projected *= np.sqrt(passages.sizes, dtype=np.float32)[:, None]
        rarities = _rarities(passages)
        is_candidate = self._may_match(projected, rarities)
        lengths = np.array(
            [(len(item.words), len(item.answer)) for item in self._items]
        )
        batch_size = _SCORE_BATCH_SIZE // len(item_passages.rows) + 1
        for offset in range(0, len(projected), batch_size):
            candidates = offset + np.flatnonzero(
                is_candidate[offset : offset + batch_size]
            )
            scores = (projected[candidates] @ self._directions).ravel()
            # Words rarer than the item's lower the cosine more than their count implies, so scale
            # by TF-IDF norms. Word counts remain the lower bound, for paraphrases in common words.
            dilution = (rarities[candidates, None] / self._rarities).ravel()
            scores *= np.maximum(dilution, 1, out=dilution)
            hits = np.flatnonzero(scores >= self._thresholds.similarity)
            hits = hits[np.argsort(-scores[hits], kind="stable")]
            doc_hits, item_hits = np.divmod(hits, len(item_passages.rows))
            doc_hits = candidates[doc_hits]

            rows, (item_length, answer_length) = (
                passages.rows[doc_hits],
                lengths[item_passages.rows[item_hits]].T,
            )
            start = (
                words.bounds[rows]
                + passages.offsets[doc_hits]
                - item_passages.offsets[item_hits]
            )
            end = (
                start
                + item_length
                + passages.sizes[doc_hits]
                - item_passages.sizes[item_hits]
            )
            padding = (
                item_passages.sizes[item_hits] // 2 + item_length // 8 + answer_length
            )
            start = np.maximum(start - padding, words.bounds[rows])
            end = np.minimum(
                np.maximum(end + padding, start + 1), words.bounds[rows + 1]
            )
            columns = (rows, item_passages.rows[item_hits], scores[hits], start, end)
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _may_match(self, projected: np.ndarray, rarities: np.ndarray) -> np.ndarray:
        """Return a mask that is False only for passages too dissimilar to every item passage."""
        norms = np.sqrt(np.einsum("pa,pa->p", projected, projected))
        is_candidate = np.zeros(len(projected), bool)
        for band in self._bands:
            is_candidate[
                band.in_reach(projected, norms, rarities, self._thresholds.similarity)
            ] = True
        return is_candidate
