"""Convert batches of text to code points, words and word shingles as flat NumPy arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightlens.llm.arrays import sizes_to_bounds, concat_ranges, splitmix64

SHINGLE_WORDS = 5

# The odd base of the polynomial hashes, and its inverse modulo 2 ** 64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FINE_BITS = 12


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and text bounds, ending each text with a newline. Nulls count as empty."""
    strings = texts.fill_null("").to_pylist()
    joined = "\n".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), sizes_to_bounds(
        [len(text) + 1 for text in strings]
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply a function to every character, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct.max(initial=0) + 1, dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct]
    return lookup.take(code_points)


def is_word_character(character: str) -> bool:
    """Return whether the character is a letter, digit or combining mark in any script."""
    return unicodedata.category(character)[0] in "LMN"


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if is_word_character(character) else 0


_NORMALIZED_BMP = map_characters(np.arange(1 << 16), _normalize_character)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase word characters and map all other characters to zero."""
    normalized = _NORMALIZED_BMP.take(code_points, mode="clip")
    non_bmp = np.flatnonzero(code_points >= len(_NORMALIZED_BMP))
    normalized[non_bmp] = map_characters(code_points[non_bmp], _normalize_character)
    return normalized


def _power_factors(base: np.uint64, max_index: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two short vectors whose outer product lists ``base ** (n + 1)``.

    Covers n up to at least ``max_index``. This is much faster than a cumulative product, where each
    step depends on the previous one.
    """
    fine = np.cumprod(np.full(1 << _FINE_BITS, base))
    return fine[-1] ** np.arange((max_index >> _FINE_BITS) + 1, dtype=np.uint64), fine


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts tokenized into case-insensitive runs of word characters.

    ``starts`` and ``ends`` are the words' code point offsets within the batch, ``text_starts`` are
    the texts' code point offsets, and ``bounds`` delimit the words of each text.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    _sums: np.ndarray
    _rewinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        return cls.of_points(*to_code_points(texts))

    @classmethod
    def of_points(
        cls, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> TokenizedBatch:
        normalized = _normalize_code_points(code_points)
        word_boundaries = np.flatnonzero(np.diff(normalized != 0, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        coarse, fine = _power_factors(_INVERSE_BASE, len(code_points))
        inverse_powers = coarse.take(starts >> _FINE_BITS) * fine.take(
            starts & (len(fine) - 1)
        )
        sums = np.outer(*_power_factors(_BASE, len(code_points))).ravel()[
            : len(code_points) + 1
        ]
        sums[1:] *= normalized
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            starts,
            ends,
            bounds,
            text_bounds[:-1],
            np.cumsum(sums, out=sums),
            inverse_powers,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_length`` characters."""
        ends = (
            self.ends
            if stem_length is None
            else np.minimum(self.ends, self.starts + stem_length)
        )
        return splitmix64((self._sums[ends] - self._sums[self.starts]) * self._rewinds)


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each window of ``width`` consecutive token hashes."""
    count = max(len(tokens) - width + 1, 0)
    combined = tokens[:count].astype(np.uint64)
    for offset in range(1, width):
        combined *= _BASE
        combined += tokens[offset : offset + count]
    return splitmix64(combined)


def hash_shingles(
    words: TokenizedBatch, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word n-grams of each text in order, and their bounds.

    A text with fewer than ``width`` words yields one shingle of all its words, or none if it has
    no words.
    """
    counts = words.counts
    padded_bounds = sizes_to_bounds(np.maximum(counts, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], counts)] = words.hashes()
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return rolling_hashes(padded, width)[
        concat_ranges(padded_bounds[:-1], sizes)
    ], sizes_to_bounds(sizes)
