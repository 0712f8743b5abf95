"""Tests for the classifiers on held-out texts. The "toxic" and low-quality texts are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import language, quality, queries, toxicity
from flightlens.llm.arrays import SparseRows
from flightlens.llm.language import LanguageModel
from flightlens.llm.quality import ForwardBackward, QualityModel
from flightlens.llm.toxicity import ToxicityModel
from flightlens.llm.training import SampleLimit, sample_labelled_documents, sigmoid
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (None, "no id"),
    *[(21, "twice")] * 2,
]


def make_labels_df(spark, values):
    return table(spark, enumerate(values), doc_id=pa.int64(), label=pa.int32())


def score_texts(model, spark, texts):
    return np.array(
        collect_sorted_rows(
            model.score(make_documents_df(spark, texts)), "doc_id", "score"
        )
    )[:, 1]


def assert_gradient(loss, params):
    steps = np.eye(len(params)) * 1e-5
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-5 for step in steps
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-4, abs=1e-6)


def test_sampling_respects_limits_and_keeps_rare_class(spark):
    docs_df = make_documents_df(
        spark, [f"text {i:05}" for i in range(1000)] + ["x" * 5000, None]
    )
    labels_df = make_labels_df(spark, [0] * 995 + [1] * 4 + [None, 1, 1])
    limit = SampleLimit(rows=200, text_bytes=1000)
    sample_df = sample_labelled_documents(
        docs_df.union(docs_df), labels_df.union(labels_df), "label", limit
    )
    totals_df = sample_df.groupBy("label").agg({"weight": "sum", "*": "count"})
    assert collect_sorted_rows(totals_df, "label", "count(1)") == [(0, 96), (1, 4)]
    assert sum(
        weight for (weight,) in collect_sorted_rows(totals_df, "sum(weight)")
    ) == pytest.approx(1000)


def test_factorization_machine_learns_interactions_linear_model_misses(spark):
    rng, texts, is_toxic = random.Random(13), [], []
    for i in range(1500):
        word = rng.choice(["filthy", "shiny"])
        target = rng.choice(["gnomes", "kettles"])
        texts.append(f"{generate_text(i, 15)} {word} {generate_text(-i, 15)} {target}")
        is_toxic.append(int((word == "filthy") == (target == "gnomes")))
    fit_args = (
        make_documents_df(spark, texts),
        make_labels_df(spark, is_toxic[:1200]),
        "label",
    )
    accuracy = [
        ((score_texts(model, spark, texts[1200:]) >= 0.5) == is_toxic[1200:]).mean()
        for model in (
            ToxicityModel.fit(*fit_args, rank=0),
            ToxicityModel.fit(*fit_args),
        )
    ]
    assert accuracy[0] < 0.65 and accuracy[1] > 0.95


def test_detects_unseen_insult_variants_at_end_of_short_and_long_texts(spark):
    def make_insults(variant):
        return " ".join(f"grobnak{variant}{suffix}" for suffix in "abc")

    texts = [
        f"{generate_text(n, 100)} {make_insults(n) * (n % 8 == 0)}" for n in range(400)
    ]
    labels_df = make_labels_df(spark, [int(i % 8 == 0) for i in range(400)])
    model = ToxicityModel.fit(make_documents_df(spark, texts), labels_df, "label")
    toxic_passage = " ".join(map(make_insults, range(900, 930)))
    short_text = generate_text("a", 90)
    held_out = [
        short_text,
        LONG_TEXT,
        f"{short_text} {make_insults(999)}",
        f"{LONG_TEXT} {toxic_passage}",
    ]
    assert list(score_texts(model, spark, held_out) >= 0.5) == [
        False,
        False,
        True,
        True,
    ]


def test_factorization_machine_log_odds_and_gradient_are_correct():
    rng = np.random.default_rng(14)
    features = SparseRows.counting(
        rng.integers(9, size=30), rng.integers(4, size=30), 10, 2
    )
    loss = toxicity._RegularizedLogLoss(
        features, rng.random(10) < 0.5, rng.random(10), rng.random(4), 0.3
    )
    params = rng.normal(0, 0.3, 1 + 4 * 3)
    assert_gradient(loss, params)

    bias, linear, factors = loss.parameters(params)
    dense = np.column_stack([features.dot(column) for column in np.eye(4)])
    interactions = np.einsum(
        "ri,ij,rj->r", dense, np.triu(factors.T @ factors, 1), dense
    )
    log_odds, _ = toxicity._log_odds(features, bias, linear, factors)
    assert log_odds == pytest.approx(bias + dense @ linear + interactions)


def test_forward_backward_equals_summing_over_all_labellings():
    unary_scores = np.random.default_rng(15).normal(0, 2, 10)
    bounds = np.array([0, 0, 1, 4, 4, 10])
    posterior = ForwardBackward(unary_scores, bounds, coupling=1.3)
    labellings = np.array(list(itertools.product([0, 1], repeat=10)))
    agreements = np.delete(np.diff(labellings) == 0, [0, 3], axis=1).sum(axis=1)
    weights = np.exp(labellings @ unary_scores + 1.3 * agreements)
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert sigmoid(posterior.log_odds) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    assert posterior.expected_agreements() == pytest.approx(
        weights @ agreements / weights.sum()
    )


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(16)
    line_features = rng.random((12, quality._NUM_LINE_FEATURES))
    loss = quality._CrfLoss(
        line_features, np.array([0, 1, 5, 12]), rng.random(12) < 0.5, 0.2
    )
    assert_gradient(loss, rng.normal(0, 0.2, 3 * quality._NUM_LINE_FEATURES + 1))


def test_mixed_document_score_is_fraction_of_high_quality_characters(spark):
    def make_line(seed, is_high_quality, num_words=20):
        text = generate_text(seed, num_words)
        return (
            f"{text.capitalize()}."
            if is_high_quality
            else text.upper().replace(" ", "!! ")
        )

    texts = [
        "\n".join(make_line((n, k), n % 3, 5 + n % 40) for k in range(1 + n % 4))
        for n in range(300)
    ]
    labels_df = make_labels_df(spark, [int(i % 3 > 0) for i in range(300)])
    model = QualityModel.fit(make_documents_df(spark, texts), labels_df, "label")
    lines = [
        make_line("a", True, 40),
        make_line("b", True),
        make_line("c", False),
        make_line("d", False),
    ]
    scored_row = model.score(make_documents_df(spark, ["\n\n".join(lines)])).first()
    assert model.coupling > 0 and [round(prob) for prob in scored_row.line_scores] == [
        1,
        1,
        0,
        0,
    ]
    assert scored_row.score == pytest.approx(
        len("".join(lines[:2])) / len("".join(lines)), abs=0.03
    )


def test_language_model_is_sparse_and_rejects_unknown_scripts(spark, sample_dir):
    corpus_df = queries.read_corpus_table(spark, sample_dir, "documents")
    model = LanguageModel.fit(corpus_df)
    assert (
        model.languages == ("de", "en", "es", "fr")
        and (model.weights == 0).mean() > 0.2
    )

    french_text = corpus_df.filter("lang = 'fr' AND n_chars > 3000").first().text
    docs_df = make_documents_df(
        spark,
        [
            None,
            "",
            "12 + 3",
            "这不是学过的语言",
            "The the of and. " + french_text * 200,
        ],
    )
    identified_df = model.keep_identified(with_conflicting_columns(docs_df))
    assert collect_sorted_rows(identified_df, "doc_id", "lang_pred") == [(4, "fr")]


def test_ngrams_do_not_depend_on_neighbouring_texts():
    batch_counts = language._count_ngrams(pa.array(["ab", None, "Cd e", "f"]))
    single_counts = language._count_ngrams(pa.array(["cd, E."]))
    assert (
        batch_counts.take(np.array([2])).columns.tolist()
        == single_counts.columns.tolist()
    )
    assert np.diff(batch_counts.bounds).tolist() == [7, 0, 11, 4]


def test_ngram_counts_do_not_depend_on_chunk_size(monkeypatch):
    texts = pa.array([generate_text(1, 30), None, generate_text(2, 50), "?"])
    expected = language._count_ngrams(texts).to_arrow()
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert language._count_ngrams(texts).to_arrow() == expected


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(17)
    logits = rng.normal(0, 2, (3, 5000))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=0)
    assert language._fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.05)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS], ids=["empty", "null", "odd"]
)
@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_scores_are_valid_probabilities_for_edge_case_inputs(spark, kind, rows):
    labels_df = with_conflicting_columns(
        make_labels_df(spark, [1, 0, None, 1, 0, 1, 0]).toDF("doc_id", "mark")
    )
    model = kind.fit(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows)),
        labels_df,
        "mark",
    )
    scored_df = model.score(
        with_conflicting_columns(make_documents_df_from_rows(spark, EDGE_CASE_ROWS))
    )
    assert scored_df.filter("score BETWEEN 0 AND 1 AND `a.b` = 'extra'").count() == len(
        EDGE_CASE_ROWS
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("lang", "learned"), [("string(NULL)", "und"), ("'xx'", "xx")])
def test_language_model_handles_edge_cases_with_one_or_no_language(
    spark, lang, learned
):
    corpus_df = with_conflicting_columns(
        make_documents_df_from_rows(spark, EDGE_CASE_ROWS)
    )
    corpus_df = corpus_df.selectExpr("*", f"{lang} AS lang")
    model = LanguageModel.fit(corpus_df)
    predicted = [
        lang_pred
        for _, lang_pred in collect_sorted_rows(
            model.predict(corpus_df), "doc_id", "lang_pred"
        )
    ]
    assert predicted == [learned, *["und"] * 5, *[learned] * 6]
    assert model.keep_identified(corpus_df).count() == 7
