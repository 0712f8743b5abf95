"""Test that injected benchmark items are flagged and clean texts are not. Items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from flightlens.llm import latent_space
from flightlens.llm.decontamination import (
    Thresholds,
    _BenchmarkIndex,
    lcs_length,
    find_leaks,
)
from flightlens.llm.latent_space import (
    TERM_BITS,
    LatentSpace,
    Passages,
    count_terms,
    hash_terms,
)
from flightlens.llm.text import TokenizedBatch
from flightlens.llm.training import inverse_document_frequencies
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    generate_text,
    make_documents_df_from_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming(item, words):
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, word in enumerate(words):
            row.append(
                prev_row[i] + 1 if word == item_word else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(item, words) == row[-1]


def test_latent_space_recovers_top_singular_values(spark):
    rng = random.Random(11)
    texts = [
        " ".join(f"t{n % 5}w{rng.randrange(12)}" for _ in range(70)) for n in range(60)
    ]
    corpus_df = make_documents_df(spark, texts).selectExpr("text", "1D AS weight")
    idf = inverse_document_frequencies(corpus_df, count_terms, TERM_BITS)
    tokens = TokenizedBatch.of(pa.array(texts))
    vocabulary = np.unique(hash_terms(tokens))
    passages = Passages.of(tokens, idf)
    space = LatentSpace.fit(corpus_df, idf, vocabulary, rank=5, passes=2)

    matrix = np.zeros((len(passages.rows), len(vocabulary)))
    indices = np.arange(len(matrix))[:, None], space.slots[passages.terms]
    np.add.at(matrix, indices, passages.weights)
    singular_values = np.sqrt(np.linalg.eigvalsh(matrix.T @ matrix)[::-1][:5])
    doc_freq = sum(texts[0].split()[0] in text.split() for text in texts)
    assert idf[hash_terms(tokens)[0]] == pytest.approx(1 + np.log(61 / (1 + doc_freq)))
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, rel=1e-5)
    assert np.linalg.norm(space.project(passages), axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


def test_fit_shuffles_per_term_rows_in_only_one_pass(spark, monkeypatch):
    slot_counts = []
    original_map_batches = latent_space.map_batches

    def spy_map_batches(*args):
        partial_df = original_map_batches(*args)
        slot_counts.append(partial_df.select("slot").distinct().count())
        return partial_df

    monkeypatch.setattr(latent_space, "map_batches", spy_map_batches)
    texts = [generate_text(i, 100) for i in range(60)]
    weights = np.arange(60) % 4 / 2
    corpus_df = table(spark, zip(texts, weights), text=pa.string(), weight=pa.float64())
    tokens = TokenizedBatch.of(pa.array(texts))
    idf = np.ones(1 << TERM_BITS, np.float32)
    space = LatentSpace.fit(corpus_df, idf, np.unique(hash_terms(tokens)), rank=4)
    assert len(slot_counts) == 2 and slot_counts[0] > 1_000 and slot_counts[1] <= 12

    passages = Passages.of(tokens, idf)
    projected = space.project(passages)
    gram_matrix = projected.T * weights[passages.rows] @ projected
    assert gram_matrix == pytest.approx(
        np.diag(np.sort(gram_matrix.diagonal())[::-1]), abs=1e-3
    )


def test_repeated_term_has_one_sublinear_weight_per_passage():
    texts = ["a a a b", "a", "a " * 40, None, "b b a a c", generate_text("long", 90)]
    tokens = TokenizedBatch.of(pa.array(texts))
    idf = np.random.default_rng(14).uniform(1, 9, 1 << TERM_BITS).astype(np.float32)
    passages = Passages.of(tokens, idf)
    starts = tokens.bounds[passages.rows] + passages.offsets
    for i, (start, size) in enumerate(zip(starts, passages.sizes)):
        terms, term_counts = np.unique(
            hash_terms(tokens)[start : start + size], return_counts=True
        )
        expected = np.sqrt(term_counts) * idf[terms]
        nonzero_mask = passages.weights[i] != 0
        assert passages.terms[i, nonzero_mask].tolist() == terms.tolist()
        norm = np.linalg.norm(expected)
        assert passages.lengths[i] == pytest.approx(norm)
        assert passages.weights[i, nonzero_mask] == pytest.approx(expected / norm)


@pytest.mark.parametrize("similarity", [-0.1, 0.1, 0.4, 0.9])
def test_passage_pruning_preserves_all_candidates(similarity, monkeypatch):
    rng = random.Random(15)
    vocabulary = [f"w{i}" for i in range(3_000)]
    items = [
        " ".join(rng.sample(vocabulary, rng.choice([6, 20, 70]))) for _ in range(60)
    ]
    texts = [" ".join(rng.sample(vocabulary, rng.choice([3, 900]))) for _ in range(60)]
    texts = [
        f"{text} {perturb_text(item, rng.randrange(2, 6))}"
        for text, item in zip(texts, items)
    ]
    idf = np.random.default_rng(15).uniform(1, 9, 1 << TERM_BITS).astype(np.float32)
    terms = np.unique(hash_terms(TokenizedBatch.of(pa.array(items))))
    slots = np.full(len(idf), len(terms))
    slots[terms] = np.arange(len(terms))
    space = LatentSpace(
        idf, slots, np.eye(len(terms) + 1, len(terms), dtype=np.float32)
    )
    rows = [Row(item_id=i, text=item, answer=None) for i, item in enumerate(items)]
    index = _BenchmarkIndex(rows, space, Thresholds(similarity))
    tokens = TokenizedBatch.of(pa.array(texts))

    def get_candidates():
        return sorted(
            (row, item, *span) for row, item, _, *span in index._candidates(tokens)
        )

    candidates = get_candidates()
    monkeypatch.setattr(
        index, "_may_match", lambda projected, _: np.ones(len(projected), bool)
    )
    assert candidates and candidates == get_candidates()


def test_latent_space_is_fitted_on_every_document(spark, monkeypatch):
    training_rows, original_fit = [], LatentSpace.fit

    def spy_fit(corpus_df, *args):
        training_rows.extend(corpus_df.select("text", "weight").collect())
        return original_fit(corpus_df, *args)

    monkeypatch.setattr(LatentSpace, "fit", spy_fit)
    item = generate_text("item", 30)
    texts = [generate_text(f"clean {n}", 200) for n in range(1_500)]
    assert find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, item)])
    ).isEmpty()
    assert sorted(text for text, _ in training_rows) == sorted([item, *texts])
    assert sum(len(text) * weight for text, weight in training_rows) == pytest.approx(
        2 * len(item)
    )


def test_finds_copies_and_paraphrases_in_every_benchmark_block(spark):
    rng = random.Random(12)
    items = [
        generate_text(f"item {i}", rng.choice([12, 20, 40, 90])) for i in range(400)
    ]
    texts = [generate_text(f"clean {i}", 300) for i in range(600)]
    for i, item in enumerate(items):
        injected_text = item if i % 2 else perturb_text(item, 5, seed=i)
        texts[i] = f"{generate_text(i, rng.randrange(60))} {injected_text} {texts[i]}"
    texts.append(" ".join(max(items, key=len).split()[:20]))

    benchmark_df = make_benchmark_df(spark, enumerate(items)).drop("answer")
    leaks = find_leaks(
        make_documents_df(spark, texts), benchmark_df, block_characters=50_000
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks)
    exact_matches = [leak for leak in leaks if leak.doc_id % 2]
    assert len(exact_matches) == 200 and len(leaks) >= 200 + 180
    assert all(
        items[leak.item_id] in texts[leak.doc_id][leak.start : leak.end]
        for leak in exact_matches
    )


def test_finds_paraphrases_with_rare_replacement_words(spark):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(1_500)]
    items = [" ".join(rng.sample(vocabulary, 30)) for _ in range(40)]
    texts = [" ".join(rng.sample(vocabulary, 600)) for _ in range(300)]
    for i, item in enumerate(items):
        prefix = " ".join(rng.sample(vocabulary, i))
        texts[i] = f"{prefix} {perturb_text(item, 3, seed=i)} forty two {texts[i]}"

    benchmark_df = make_benchmark_df(
        spark, [(i, item, "forty two") for i, item in enumerate(items)]
    )
    leaks = (
        find_leaks(make_documents_df(spark, texts), benchmark_df)
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(map(tuple, leaks)) == [(i, i) for i in range(40)]


def test_find_leaks_handles_answers_edge_cases_and_extra_columns(spark):
    question = generate_text("question", 30)
    other_question = generate_text("other", 25)
    paraphrase = perturb_text(question, 3)
    items = [
        (1, question, "Forty two"),
        *[(2, other_question)] * 2,
        (3, None),
        (4, ""),
        (5, "word word"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{paraphrase}? FORTY-TWO."),
        (11, f"{paraphrase}? Forty-one, two."),
        *[(12, question)] * 2,
        (13, f"{LONG_TEXT} {other_question.upper()}"),
        (None, other_question),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows)),
        with_conflicting_columns(make_benchmark_df(spark, items)),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "has_answer") == [
        (None, 2, True),
        (10, 1, True),
        *[(12, 1, False)] * 2,
        (13, 2, True),
    ]


def test_empty_inputs_return_no_rows(spark):
    assert find_leaks(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(None, generate_text(1, 20))]),
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, [generate_text(1, 20)]), make_benchmark_df(spark, [])
    ).isEmpty()
