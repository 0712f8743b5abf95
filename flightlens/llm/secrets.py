"""Credential detection and redaction using a single automaton for all rules.

The rule patterns are reversed and compiled into one minimal DFA. A single backward pass over a
text's bytes finds every offset where a match starts. Each rule's forward automaton then runs only
at those offsets, which are rare, to find the end of the match. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.arrays import sizes_to_bounds
from flightlens.llm.automaton import SEPARATOR, Automaton
from flightlens.llm.batches import Columns, with_arrow_columns

PLACEHOLDER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, value_start: int, end: int>>"
)
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Detection rule matching a ``value`` of at least ``min_length`` bytes right after ``context``.

    Each rule's matches are leftmost-longest and non-overlapping. A match whose value is too short
    is discarded, and its span is not rescanned for that rule.
    """

    kind: str
    value: str
    min_length: int = 1
    context: str = ""


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common tokens, keys and login credentials.
FORMAT_RULES = (
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", min_length=24, context=r"Bearer\x20"),
    Rule("url_login", r"[A-Za-z0-9._%-]+:[^\x00-\x20/@]+@", context=r"://"),
    Rule(
        "private_key",
        r"-----BEGIN[A-Z\x20]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        r"(-----END[A-Z\x20]*PRIVATE KEY-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of findings in each full ``text``, sorted by start, then rule order.

    Each finding has the rule's ``kind``, the match's ``start`` and exclusive ``end``, and
    ``value_start``, where the context ends. Offsets are in code points. Findings from different
    rules may overlap. Null and empty texts have no findings. All rows are preserved, including
    duplicates. An existing ``secrets`` column is replaced; other columns are unchanged.
    """
    scanner = _Scanner(rules)
    return with_arrow_columns(
        documents,
        lambda texts: [scanner(texts)],
        _FINDINGS_SCHEMA,
        piece_size=_CHUNK_BYTES,
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Add ``secrets`` as in ``find_secrets`` and replace their values in ``text`` with a placeholder.

    Overlapping values are merged into one placeholder. Offsets refer to the original text, and
    null texts remain null.
    """
    scanner = _Scanner(rules)

    def redact_batch(texts: pa.Array) -> Columns:
        findings = scanner(texts)
        pairs = zip(texts.to_pylist(), findings, strict=True)
        return [
            _redact_text(text, matches, placeholder) if matches else text
            for text, matches in pairs
        ], findings

    return with_arrow_columns(
        documents,
        redact_batch,
        f"text string, {_FINDINGS_SCHEMA}",
        piece_size=_CHUNK_BYTES,
    )


def _redact_text(text: str, findings: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, value_start, end in findings):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self._starts = Automaton.start_finder(patterns)
        self._wholes = [Automaton.anchored(pattern) for pattern in patterns]
        self._contexts = [Automaton.anchored(rule.context) for rule in rules]

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        encoded_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        content = bytes([SEPARATOR]).join(encoded_texts)
        text_starts = sizes_to_bounds([len(text) + 1 for text in encoded_texts])
        byte_array = np.frombuffer(content, np.uint8)
        matches = np.array(
            sorted(self._matches(content, byte_array)), np.int64
        ).reshape(-1, 4)

        row_indices = np.searchsorted(text_starts, matches[:, 0], "right") - 1
        offsets = np.column_stack([text_starts[row_indices], matches[:, [0, 2, 3]]])
        continuation_offsets = np.flatnonzero(byte_array & 0xC0 == 0x80)
        offsets -= np.searchsorted(continuation_offsets, offsets)
        spans = (offsets[:, 1:] - offsets[:, :1]).tolist()

        findings = [[] for _ in encoded_texts]
        for row_index, rule_index, span in zip(
            row_indices, matches[:, 1], spans, strict=True
        ):
            findings[row_index].append((self._rules[rule_index].kind, *span))
        return findings

    def _matches(
        self, content: bytes, byte_array: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, value_start, end)`` for each match, using byte offsets."""
        states = self._starts.run(byte_array[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[candidate_starts]]
        for rule_index, rule in enumerate(self._rules):
            starts = candidate_starts[rule_masks & np.uint64(1 << rule_index) != 0]
            while len(starts):
                start = int(starts[0])
                end = self._wholes[rule_index].longest_match(content, start)
                value_start = self._contexts[rule_index].longest_match(content, start)
                if end - value_start >= rule.min_length:
                    yield start, rule_index, value_start, end
                starts = starts[np.searchsorted(starts, end) :]
