"""Test the secret-scanning automaton against a backtracking regex engine. Credentials are fake."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.automaton import Automaton
from flightlens.llm.secrets import RULES, Rule, find_secrets, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_from_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:C)"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"])
    ),
    max_leaves=4,
)
FRAGMENTS = [
    *"token ToKeN api_key APIKEY passwd password secret ſecret toKen AKIA AKIA0123456789".split(),
    *[
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "abc",
        "ABCDEF",
        "0123456789ab",
        "ghp_",
        "://",
    ],
]


def base_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abcC", max_size=7))
def test_automata_find_all_match_starts_and_longest_matches(patterns, text):
    finder = Automaton.start_finder(patterns)
    data = text.encode()
    accept_masks = finder.accepts[finder.run(np.frombuffer(data, np.uint8)[::-1])[::-1]]
    for i, pattern in enumerate(patterns):
        anchored = Automaton.anchored(pattern)
        for start in range(len(text)):
            ends = [
                e
                for e in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:e])
            ]
            assert bool(int(accept_masks[start]) >> i & 1) == any(
                end > start for end in ends
            )
            assert anchored.longest_match(data, start) == max(ends, default=None)


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    left = Automaton.anchored("(a|b)*abb")
    right = Automaton.anchored("(a*b*)*(abb|aabb)")
    assert len(left.moves) == 5 and np.array_equal(left.moves, right.moves)


@pytest.mark.parametrize("pattern", [r"a(?=b)", r"(a)\1", r"^a", r"a+?"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="does not support"):
        Automaton.anchored(pattern)


def test_secret_scan_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(1500)]
    texts += [
        "secret=token: abcdefgh",
        "token=" + "Zq" * 40_000,
        LONG_TEXT + " token=" + "f" * 24,
    ]
    texts += [*EDGE_CASE_TEXTS, "a" * 12, "b" * 12]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, findings in enumerate(map(base_findings, texts)):
        counts = [
            sum(kind == finding_kind for finding_kind, *_ in findings)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    report_df = queries.secret_scan(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.select(report_df.columns[:5])) == expected
    assert all(sum(row[column] for row in expected) > 50 for column in (1, 2, 3))


def test_each_format_rule_detects_its_secret_type(spark):
    samples = {
        "github": "ghp_" + "Zz9" * 12,
        "slack": "xoxb-" + "0000-made-up-token",
        "stripe": "sk_live_" + "Zz9" * 8,
        "google": "AIza" + "Zz9_-" * 7,
        "jwt": "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0.bWFkZS11cA",
        "bearer": "Bearer " + "Zz9" * 8,
        "url_login": "https://nobody:madeup@example.invalid/",
        "private_key": "-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----",
    }
    result_df = find_secrets(
        make_documents_df(spark, [f"é {text} é" for text in samples.values()])
    )
    assert collect_sorted_rows(result_df.select("doc_id", "secrets.kind")) == list(
        enumerate([k] for k in samples)
    )
    assert samples.keys() | {"assign", "access", "hex"} == {rule.kind for rule in RULES}


def test_redaction_masks_values_and_keeps_every_row(spark):
    text_with_secrets = f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.'
    rows = [
        (1, text_with_secrets),
        (1, text_with_secrets),
        (None, "token=short"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    redacted_df = redact_secrets(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows))
    )
    masked_text = 'é token = "[REDACTED]" and [REDACTED].'
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        rows[2],
        (1, masked_text),
        (1, masked_text),
        *rows[3:],
    ]
    assert (
        find_secrets(redacted_df)
        .filter("size(secrets) > 0 OR `a.b` != 'extra'")
        .isEmpty()
    )


def test_find_secrets_handles_custom_rules_and_empty_input(spark):
    result_df = find_secrets(
        make_documents_df(spark, ["pin 12 pin 1234"]),
        [Rule("pin", "[0-9]+", 4, "pin ")],
    )
    assert list(itertools.chain(*result_df.first().secrets)) == ["pin", 7, 11, 15]
    assert find_secrets(make_documents_df(spark, [])).collect() == []
