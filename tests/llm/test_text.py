"""Test tokenization and word hashing against a reference implementation on synthetic text."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm.arrays import splitmix64
from flightlens.llm.text import _BASE, TokenizedBatch, is_word_character
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def polynomial_hash(word):
    total = 0
    for character in reversed(word):
        total = (total + ord(character.lower()[0])) * int(_BASE) % (1 << 64)
    return total


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            "\U00010400\U00010428 \U00020000x\uffffy\U00010000",
            generate_text(1, 3_000),
        ],
        *([" " * size + "Ab"] for size in range(4_092, 4_097)),
    ],
)
def test_word_hashes_match_reference_for_any_offset_and_unicode_script(texts):
    runs = (run for text in texts for run in groupby(text or "", is_word_character))
    expected = [polynomial_hash(list(word)) for is_word, word in runs if is_word]
    hashes = TokenizedBatch.of(pa.array(texts, pa.string())).hashes()
    assert hashes.tolist() == splitmix64(np.array(expected, np.uint64)).tolist()
