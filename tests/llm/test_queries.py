"""Tests for the built-in queries and the pipeline on the sample corpus."""

import os
import pickletools

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import udf

import corpus_pipeline
from flightlens.llm import queries
from flightlens.llm.queries import read_corpus_table
from flightlens.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    perturb_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_values


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail the test if a serialized UDF would need to import flightlens on the executors."""
    original_wrap = udf._wrap_function

    def wrap_with_import_check(sc, func, *args, **kwargs):
        pickle_ops = pickletools.genops(cloudpickle.dumps(func, protocol=3))
        imported_names = [
            name for opcode, name, _ in pickle_ops if opcode.name == "GLOBAL"
        ]
        assert not any(name.startswith("flightlens") for name in imported_names)
        return original_wrap(sc, func, *args, **kwargs)

    monkeypatch.setattr(udf, "_wrap_function", wrap_with_import_check)


def compute_holdout_rate(predictions_df, labels_df, condition):
    joined_df = predictions_df.filter("held_out").join(labels_df, "doc_id")
    return joined_df.selectExpr(f"avg(int({condition}))").first()[0]


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = materialize(queries.toxicity(spark, data_dir))
    labels_df = read_corpus_table(spark, data_dir, "labels")
    assert (
        compute_holdout_rate(scored_df, labels_df.filter("toxic = 1"), "predicted = 1")
        > 0.9
    )
    assert (
        compute_holdout_rate(scored_df, labels_df.filter("toxic = 0"), "predicted = 1")
        < 0.01
    )


def test_quality_classifier_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = materialize(queries.quality_classifier(spark, sample_dir))
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    assert compute_holdout_rate(scored_df, labels_df, "predicted = quality") > 0.97

    os.symlink(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "quality ^ int(held_out) quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.quality_classifier(spark, str(tmp_path)), scored_df)


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_dir
):
    predictions_df = materialize(queries.language_id(spark, sample_dir))
    ground_truth_df = read_corpus_table(spark, sample_dir, "documents")
    accuracy = compute_holdout_rate(predictions_df, ground_truth_df, "lang_pred = lang")
    (confidence,) = predictions_df.filter("held_out").agg(F.avg("score")).first()
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.02)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    item_text = benchmark_df.orderBy("item_id").first().text
    lines = (
        sample_df.filter("lang = 'en'")
        .selectExpr("explode(split(text, '\n')) AS line")
        .distinct()
    )
    is_prose = "line RLIKE '^[A-Z][A-Za-z ,.]{900,}$' AND line LIKE '%, %'"
    lines = collect_sorted_values(lines.filter(is_prose), "line")
    clean_text, leak_prefix, secret_prefix = (
        " ".join(line.split()[::-1]) for line in lines[:3]
    )
    # The password is a dummy test value.
    injected_docs = {
        -6: clean_text,
        -5: perturb_text(clean_text, 150),
        -4: f"{leak_prefix} {item_text}",
        -3: f"{secret_prefix} password=made-up-1",
        -2: "1234 !!",
        -1: None,
    }
    corpus_df = sample_df.unionByName(
        make_documents_df(spark, injected_docs), allowMissingColumns=True
    )
    with_conflicting_columns(corpus_df.drop("source")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = read_corpus_table(spark, str(tmp_path), "documents")
    retained_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.count() > 0.9 * input_df.count()
        )
        retained_ids.append(
            collect_sorted_values(docs_df.filter("doc_id < 0"), "doc_id")
        )
    assert retained_ids == [[-6, -5, -4, -3], [-6, -4, -3], [-6, -3], [-6, -3]]
    redacted_row = docs_df.filter("doc_id = -3").first()
    assert (
        redacted_row.text == f"{secret_prefix} password=[REDACTED]"
        and redacted_row.n_chars == len(redacted_row.text)
    )

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert tokens_df.filter("round_trips AND n_tokens > 0").count() == docs_df.count()


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    empty_df = table(spark, [], doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    empty_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
