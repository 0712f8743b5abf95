"""Clean and tokenize raw documents for model training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's
output and ``sf_dir`` is the data directory. All stages but the last preserve their input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.decontamination import drop_contaminated
from flightlens.llm.jaccard_join import drop_near_duplicates
from flightlens.llm.language import LanguageModel
from flightlens.llm.queries import load_tokenizer, read_corpus_table
from flightlens.llm.secrets import redact_secrets
from flightlens.scratch import intermediates, materialize
from flightlens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents it cannot identify.

    Documents whose text is null or has no letters are dropped. A null ``lang`` alone is allowed.
    """
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    return LanguageModel.fit(docs).keep_identified(nested_docs).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted documents."""
    redacted = redact_secrets(docs.select("text", F.struct("*").alias("document")))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(size(secrets) > 0, length(text), document.n_chars)")
        document = document.withField("n_chars", n_chars)
    return redacted.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it round-trips; null counts as empty."""
    encoded = load_tokenizer().round_trip(docs.select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with intermediates(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
