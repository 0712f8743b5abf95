"""Query entry points for the corpus operators, each a function of ``(spark, data_dir)``.

The data directory holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
Trained models are evaluated on a held-out fold of documents, selected by a checksum of the id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.folders import escape_glob
from flightlens.llm.bpe import ByteBpe
from flightlens.llm.decontamination import find_leaks
from flightlens.llm.embedding_dedup import cluster_embeddings
from flightlens.llm.jaccard_join import cluster_by_jaccard
from flightlens.llm.language import LanguageModel
from flightlens.llm.licenses import scan_licenses
from flightlens.llm.quality import QualityModel
from flightlens.llm.secrets import BASE_RULES, find_secrets
from flightlens.llm.substring_dedup import remove_duplicate_passages
from flightlens.llm.toxicity import ToxicityModel

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _train_and_score(spark, data_dir, ToxicityModel, cutoff=0.5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a calibrated confidence score."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    predictions_df = LanguageModel.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license phrases and notices in each document."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    label_exprs = {
        col_name: F.array_join(col_name, ",") for col_name in ("base_labels", "labels")
    }
    return scanned_df.withColumns(label_exprs)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster and flag the representative to keep."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks_df = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_doc_df = leaks_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("overlap").alias("overlap"),
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.zeroifnull("overlap").alias("overlap"),
            F.concat_ws(",", F.col("items").cast("array<string>")).alias("items"),
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and report each document's removed spans."""
    deduplicated_df = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated_df.select(
        "doc_id",
        (F.col("is_source") | (F.size("removed") > 0)).alias("shares_passage"),
        F.size("removed").cast("bigint").alias("n_removed_spans"),
        removed_chars.cast("bigint").alias("removed_chars"),
        _format_spans(F.col("removed"), "start", "end").alias("spans"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest for base rules, spans for all rules."""
    scanned_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_secrets = _filter_secrets_by_kind(*base_kinds)
    return scanned_df.select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(base_secrets, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
        _format_spans(F.col("secrets"), "kind", "value_start", "end").alias(
            "value_spans"
        ),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    return _train_and_score(spark, data_dir, QualityModel, cutoff=0.3)


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized_df = load_tokenizer().round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[ToxicityModel | QualityModel],
    cutoff: float,
) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _is_in_fold(0, of=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = model_cls.fit(documents, train_labels).score(documents)
    prediction = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(span_strings, ",")
