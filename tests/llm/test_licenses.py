"""Test the license scan's filtered join against a brute-force scan of all block-template pairs."""

import random
import re

import pytest

from flightlens.llm import queries
from flightlens.llm.licenses import PHRASES, WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_from_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def split(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def scan_by_brute_force(text, templates, threshold):
    words = split(text)
    stride = max(len(split(template)) for template in templates)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = [
        (containment, label)
        for start in range(0, len(words), stride)
        for template, label in templates.items()
        for template_words in [set(split(template))]
        for containment in [
            len(template_words & set(words[start : start + 2 * stride]))
            / len(template_words)
        ]
        if containment >= threshold
    ]
    starts = [start for start, _ in phrase_matches]
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        sorted({label for _, label in phrase_matches}),
        sorted({label for _, label in phrase_matches + template_matches}),
        1.0 if phrase_matches else max(template_matches, default=[0.0])[0],
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    terms = [f"t{i}" for i in range(30)]
    templates = {
        " ".join(rng.choices(terms, k=size)): f"label {size}" for size in range(3, 13)
    }
    fragments = [
        *terms,
        "CC",
        "by",
        "CC-BY",
        "All rights\nreserved.",
        "General Public License",
        "bÿ_",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    expected = [
        (n, *scan_by_brute_force(text, templates, threshold))
        for n, text in enumerate(texts)
    ]
    result_df = scan_licenses(
        make_documents_df(spark, texts), templates, threshold=threshold
    )
    assert collect_sorted_rows(result_df) == expected
    assert 30 < sum(row[5] != row[6] for row in expected) < 290


def test_license_scan_handles_notices_edge_cases_and_extra_columns(spark, tmp_path):
    rows = [
        (None, "cc by cc by"),
        *[(1, "# Licensed under the Apache\n# License, Version 2.0")] * 2,
        (2, LONG_TEXT + " Released under the MIT License. ALL RIGHTS RESERVED"),
        (3, "Released under the Acme License; écc by, cc byé"),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    docs_df = with_conflicting_columns(make_documents_df_from_rows(spark, rows))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.license_scan(spark, str(tmp_path))) == [
        (None, 4, 2, 0, 2, "cc-by", "cc-by", 1.0),
        *[(1, 8, 0, None, None, "", "apache-2.0", 1.0)] * 2,
        (2, 100_008, 1, 100_005, 100_005, "reserved", "mit,reserved", 1.0),
        *[
            (doc_id, len(split(text)), 0, None, None, "", "", 0.0)
            for doc_id, text in rows[4:]
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
