"""Test compact windows, passage matching and substring deduplication against brute force."""

import collections
import random

import numpy as np
import pytest

from flightlens import scratch
from flightlens.folders import Folder
from flightlens.llm import substring_dedup
from flightlens.llm.arrays import splitmix64
from flightlens.llm.compact_windows import (
    PassageConfig,
    SpanIndex,
    build_cartesian_tree_nodes,
)
from flightlens.llm.jaccard_join import drop_near_duplicates
from flightlens.llm.substring_dedup import remove_duplicate_passages
from flightlens.operators import distribution
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    plain_words,
    generate_text,
    make_documents_df_from_rows,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_filler_text(prefix, count):
    return " ".join(f"{prefix}x{pos}" for pos in range(count))


def find_duplicate_passage_words(texts):
    """Return, per text, the word positions in passages similar to one in an earlier text."""
    inverted_index = collections.defaultdict(list)
    duplicates = []
    for words in map(plain_words, texts):
        passages = [
            shingle_set(words[start : start + 50]) for start in range(len(words) - 49)
        ]
        duplicates.append(set())
        for start, shingles in enumerate(passages):
            prefix = sorted(shingles)[: len(shingles) // 5 + 1]
            candidates = (other for token in prefix for other in inverted_index[token])
            if any(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in candidates
            ):
                duplicates[-1].update(range(start, start + 50))
        for shingles in passages:
            for token in shingles:
                inverted_index[token].append(shingles)
    return duplicates


@pytest.mark.parametrize("different_values", [1, 3, 1 << 32])
def test_each_passage_maps_to_one_window_centered_on_its_minimum(different_values):
    values = np.random.default_rng(8).integers(different_values, size=900)
    bounds = np.array([0, 0, 9, 19, 400, 900])
    width = 10
    nodes = build_cartesian_tree_nodes(values, bounds, width).T
    covered = [
        (start, values[center])
        for _, low, center, high in nodes
        for start in range(max(low, center - width + 1), min(center, high - width) + 1)
    ]
    starts = [9, *range(19, 391), *range(400, 891)]
    assert sorted(covered) == [
        (start, values[start : start + width].min()) for start in starts
    ]
    assert len(nodes) < 2.5 * len(values) / width


@pytest.mark.parametrize("different_tokens", [3, 12, 30])
def test_passage_matching_agrees_with_brute_force(different_tokens):
    rng = np.random.default_rng(9)
    config = PassageConfig(words=8, shingle_words=1, threshold=0.6)
    for _ in range(40):
        query, other = (
            rng.integers(different_tokens, size=rng.integers(8, 40)) for _ in range(2)
        )
        sets = [
            [set(span[n : n + 8]) for n in range(len(span) - 7)]
            for span in (query, other)
        ]
        expected = [
            any(5 * len(a & b) >= 3 * len(a | b) for b in sets[1]) for a in sets[0]
        ]
        assert (
            config.matches(query, other, np.ones(len(expected), bool)).tolist()
            == expected
        )


@pytest.mark.parametrize("different_tokens", [3, 12, 30])
def test_first_matching_span_agrees_with_brute_force(different_tokens):
    rng = np.random.default_rng(9)
    config = PassageConfig(words=8, shingle_words=1, threshold=0.6)
    for count in [*range(7)] * 6:
        spans = [
            rng.integers(different_tokens, size=rng.integers(8, 40)) for _ in range(7)
        ]
        query, *others = [
            [set(span[n : n + 8]) for n in range(len(span) - 7)] for span in spans
        ]
        mask = rng.random(len(query)) < 0.8
        expected = {
            pos: span_id
            for span_id in reversed(range(count))
            for pos, a in enumerate(query)
            if mask[pos]
            and any(5 * len(a & b) >= 3 * len(a | b) for b in others[span_id])
        }
        matches = SpanIndex(config, spans[1:]).first_matches(spans[0], mask, count)
        assert {
            pos: n for n, matched in matches for pos in np.flatnonzero(matched)
        } == expected


@pytest.mark.parametrize("different_tokens", [3, 12, 1_000])
def test_prefix_filter_finds_earliest_match_using_first_span_per_variant(
    different_tokens,
):
    rng = np.random.default_rng(9)
    config = PassageConfig(words=8, shingle_words=1, threshold=0.6)
    spans = np.tile(rng.integers(different_tokens, size=14), (60, 1))
    is_changed = rng.random(spans.shape) < 0.2
    spans[is_changed] = rng.integers(different_tokens, size=is_changed.sum())
    spans = splitmix64(spans.astype(np.uint64) + np.uint64(1))
    sets = [[set(span[n : n + 8]) for n in range(7)] for span in spans]
    tokens, _, least = SpanIndex(config, spans).postings()
    counts = collections.Counter(tokens)
    prefix_index = collections.defaultdict(dict)
    for span_id, query in enumerate(spans):
        recurring = sorted(
            {t for t in query if counts[t] > 1}, key=lambda t: (-counts[t], t)
        )
        token_stats = np.array(recurring), np.array(
            [least[tokens == t].min() for t in recurring]
        )
        for pos, a in enumerate(sets[span_id]):
            prefix, variants, is_probe = config.prefixes(
                query, np.arange(7) == pos, *token_stats
            )
            candidates = {
                n for token in prefix[is_probe] for n in prefix_index[token].values()
            }
            earlier = ((n, b) for n in range(span_id) for b in sets[n])
            similar = [n for n, b in earlier if 5 * len(a & b) >= 3 * len(a | b)]
            assert candidates.issuperset(similar[:1])
        for token, variant in zip(prefix, variants, strict=True):
            prefix_index[token].setdefault(variant, span_id)


def test_dedup_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(10)
    passages = [generate_text(f"passage {size}", size) for size in (30, 55, 90, 300)]
    texts = []
    for doc_id in range(40):
        passage = passages[doc_id % 4]
        passage = perturb_text(passage, 70, seed=doc_id) if doc_id % 3 == 2 else passage
        padding = [
            make_filler_text(f"{side}{doc_id}", rng.randrange(1, 150)) for side in "ab"
        ]
        texts.append(f"{padding[0]} {passage} {padding[1]}")

    result = (
        remove_duplicate_passages(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    num_removed = num_shared = 0
    for text, row, duplicates in zip(
        texts, result, find_duplicate_passage_words(texts), strict=True
    ):
        spans = [
            [text[:offset].count(" ") for offset in span[:2]] for span in row.removed
        ]
        removed = {pos for first, last in spans for pos in range(first, last + 1)}
        shared = {pos for pos in duplicates if "x" not in text.split()[pos]}
        assert removed <= duplicates and bool(removed) == bool(duplicates)
        assert row.text.split() == [
            word for n, word in enumerate(text.split()) if n not in removed
        ]
        num_removed = num_removed + len(removed & shared)
        num_shared = num_shared + len(shared)
    assert num_removed > 0.98 * num_shared > 3000


def test_detects_duplicate_despite_fragments_in_earlier_documents(spark):
    passage = make_filler_text("p", 50)
    fragments = [
        " ".join(passage.split()[start : start + 20]) for start in range(0, 31, 5)
    ]
    # Pad with one repeated word so that nearly all min-hashes of a text come from its fragment.
    texts = [
        f"pad{n} " * 50 + part + f" pad{n}" * 50 for n, part in enumerate(fragments * 3)
    ]
    texts += [
        f"{make_filler_text(prefix, 70)} {passage} {make_filler_text(prefix * 2, 70)}"
        for prefix in "ab"
    ]
    result = (
        remove_duplicate_passages(make_documents_df(spark, texts))
        .filter("size(removed) > 0")
        .collect()
    )
    ((span,),) = [row.removed for row in result]
    assert (result[0].doc_id, span.source_id, texts[-1][span.start : span.end]) == (
        22,
        21,
        passage,
    )


def test_detects_near_duplicate_when_all_source_shingles_occur_earlier(spark):
    # Simulate a very large corpus: every 5-gram of the passages also occurs in an earlier text.
    passages = [make_filler_text(f"p{i}", 70).split() for i in range(20)]
    fragments = [
        " ".join(words[start : start + 8])
        for words in passages
        for start in range(0, 66, 4)
    ]
    texts = [
        f"pad{n} " * 50 + part + f" pad{n}" * 50 for n, part in enumerate(fragments)
    ]
    expected = []
    for i, words in enumerate(passages):
        reworded = " ".join([*words[:35], "changed", *words[36:]])
        expected.append((len(texts) + 1, len(texts), reworded))
        texts.append(f"{make_filler_text(f'a{i}', 11 * i)} {' '.join(words)}")
        texts.append(
            f"{make_filler_text(f'b{i}', i)} {reworded} {make_filler_text(f'c{i}', 60)}"
        )
    result = (
        remove_duplicate_passages(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, span.source_id, texts[row.doc_id][span.start : span.end])
        for row in result
        for span in row.removed
    ] == expected


@pytest.mark.parametrize("tile_segments, votes", [(1_024, 2), (4, 2), (1_024, 1)])
def test_finds_source_despite_earlier_less_similar_variants(
    spark, monkeypatch, tile_segments, votes
):
    monkeypatch.setattr(substring_dedup, "TILE_SEGMENTS", tile_segments)
    # Synthetic boilerplate: 32 two-edit variants, the original, a one-edit variant and its copy.
    texts, near_duplicate_ids = [], []
    for i in range(8):
        original = make_filler_text(f"p{i}", 60).split()
        edit_pairs = [(30, other) for other in (*range(14, 26), *range(35, 39))] * 2
        for positions in [*edit_pairs, (), (30,)]:
            edits = {pos: f"new{len(texts)}at{pos}" for pos in positions}
            texts.append(
                " ".join(edits.get(n, word) for n, word in enumerate(original))
            )
        near_duplicate_ids.append(len(texts) - 1)
        texts.append(texts[-1])

    deduped_df = remove_duplicate_passages(make_documents_df(spark, texts), votes=votes)
    result = deduped_df.orderBy("doc_id").collect()
    for text, row, duplicates in zip(
        texts, result, find_duplicate_passage_words(texts), strict=True
    ):
        assert row.text.split() == [
            w for n, w in enumerate(text.split()) if n not in duplicates
        ]
    assert all(
        result[doc_id].removed[0].source_id == doc_id - 1
        for doc_id in near_duplicate_ids
    )


@pytest.mark.parametrize("common_words, passes", [(35, 1), (60, 2)])
def test_boilerplate_search_scales_linearly_with_documents(
    spark, monkeypatch, common_words, passes
):
    row_counts = []
    original_search = substring_dedup._search

    def search_spy(df, config):
        row_counts.append(df.count())
        return original_search(df, config)

    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    monkeypatch.setattr(substring_dedup, "TILE_SEGMENTS", 8)
    monkeypatch.setattr(substring_dedup, "pass_count", lambda size, capacity: passes)
    # Synthetic boilerplate, shorter or longer than a passage, preceded by one of three words.
    boilerplate = make_filler_text("p", common_words)
    padding = [
        (make_filler_text(f"a{n}", 20), make_filler_text(f"b{n}", 20))
        for n in range(300)
    ]
    texts = [f"{a} lead{n % 3} {boilerplate} {b}" for n, (a, b) in enumerate(padding)]
    deduped_df = remove_duplicate_passages(make_documents_df(spark, texts))

    expected = list(texts)
    if common_words >= 50:
        expected[1:3] = [text.replace(boilerplate, "") for text in texts[1:3]]
        expected[3:] = [f"{a}  {b}" for a, b in padding[3:]]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert sum(row_counts) <= 3 * len(texts)


def test_multi_pass_dedup_gives_same_result_and_deletes_intermediates(
    spark, monkeypatch
):
    writes = []
    original_write_through = scratch._write_through

    def write_through_spy(spark, df, path):
        live_cols = {
            name for columns, folder, _ in writes if folder.exists() for name in columns
        }
        writes.append((df.columns, Folder(spark, path), live_cols))
        return original_write_through(spark, df, path)

    monkeypatch.setattr(scratch, "_write_through", write_through_spy)
    monkeypatch.setattr(substring_dedup, "pass_count", lambda size, capacity: 2)
    # The passage crosses a word-block boundary at a different offset in each text.
    passage = make_filler_text("p", 300)
    variants = [passage, passage, passage.replace("px150", "changed"), passage, passage]
    padding = [
        (make_filler_text(f"a{n}", 800 + 45 * n), make_filler_text(f"b{n}", 60))
        for n in range(5)
    ]
    texts = [
        f"{a} {variant} {b}" for (a, b), variant in zip(padding, variants, strict=True)
    ]
    deduped_df = remove_duplicate_passages(make_documents_df(spark, texts))

    expected = [texts[0], *(f"{a}  {b}" for a, b in padding[1:])]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    comparisons = [
        live_cols for columns, _, live_cols in writes if "signatures" in columns
    ]
    assert len(comparisons) == 2 and not any(
        cols & {"key", "shift"} for cols in comparisons
    )
    assert not writes[-1][2] & {"offers", "read_by", "signature"}


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    tail = LONG_TEXT.rpartition("\n")[2]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, LONG_TEXT),
        *[(11, f"😀 Begin: {tail.upper()}. End")] * 2,
        (12, "word " * 60),
        (13, tail),
        (13, tail + " more"),
        (None, tail),
    ]
    result = remove_duplicate_passages(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows))
    )
    changed = {11: "😀 Begin: . End", 12: " "}
    expected = [(n, changed.get(n, text), n in (6, 10), "extra") for n, text in rows]
    result = result.select("doc_id", "text", "is_source", "source").collect()
    assert collections.Counter(map(tuple, result)) == collections.Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []


def test_result_is_unchanged_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", -1)
    texts = [
        generate_text("shared", 200),
        f"{generate_text('shared', 200)} and more",
        generate_text("own", 60),
    ]
    deduped_df = remove_duplicate_passages(make_documents_df(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, " and more"),
        (2, texts[2]),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    ) == [(0,), (2,)]
