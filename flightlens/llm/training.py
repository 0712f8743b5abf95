"""Shared training utilities for corpus models: sampling, corpus statistics and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import SparseRows
from flightlens.llm.batches import Columns, map_batches, pieces
from flightlens.scratch import intermediates


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size in bytes of a training sample."""

    rows: int
    text_bytes: int


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> DataFrame:
    """Return a deterministic sample of whole documents: ``doc_id``, ``text``, ``label``, ``weight``.

    All labelled documents are returned if they fit within ``limit``. Otherwise the sample is
    balanced across classes as far as their sizes allow, so rare classes are retained, and
    ``weight`` is the number of documents each sampled row represents. Rows with a null id, text or
    label, or with empty text, are excluded. Rows are deduplicated, and an id with several labels
    gets the maximum.
    """
    texts = documents.filter(F.col("text") != "").select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    text_sizes = texts.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    with intermediates(documents.sparkSession) as store:
        candidates = store(text_sizes.join(doc_labels, "doc_id").distinct())
        class_sizes = candidates.groupBy("label").agg(F.count("*").alias("class_size"))
        sort_key = F.shiftrightunsigned("key", 11).cast("double") * F.col("class_size")
        sampled = (
            candidates.join(store(class_sizes), "label")
            .orderBy(sort_key, "key")
            .limit(limit.rows)
        )
        sampled = sampled.select("key", "label", "bytes", "class_size").toArrow()

    selected = sampled.filter(
        _fits_budget(sampled["bytes"].to_pylist(), limit.text_bytes)
    )
    class_ids = (
        selected["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    weight = selected["class_size"].to_numpy() / np.bincount(class_ids)[class_ids]
    selected = selected.select(["key", "label"]).append_column(
        "weight", pa.array(weight)
    )
    selected_texts = texts.join(
        F.broadcast(documents.sparkSession.createDataFrame(selected)), "key"
    )
    return selected_texts.dropDuplicates(["key"]).select(
        "doc_id", "text", "label", "weight"
    )


def _fits_budget(sizes: list[int], budget: int) -> pa.Array:
    """Return a mask of the items that fit the budget, selected greedily in input order.

    Large items are considered last so that they do not displace many smaller ones.
    """
    mask = [False] * len(sizes)
    large_threshold = budget // 32
    for index in sorted(
        range(len(sizes)), key=lambda index: sizes[index] > large_threshold
    ):
        if sizes[index] <= budget:
            mask[index], budget = True, budget - sizes[index]
    return pa.array(mask, pa.bool_())


def inverse_document_frequencies(
    documents: DataFrame, count_terms: Callable[[pa.Array], SparseRows], hash_bits: int
) -> np.ndarray:
    """Compute the smoothed IDF of each of ``2 ** hash_bits`` hashed terms over all documents.

    Counts are computed per partition and summed in Spark, so only one row per term is collected.
    """
    doc_count_index = 1 << hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(doc_count_index + 1, np.int64)
        for chunk in (chunk for batch in batches for chunk in pieces(batch)):
            np.add.at(totals, count_terms(chunk["text"]).columns, 1)
            totals[doc_count_index] += len(chunk)
        terms = np.flatnonzero(totals)
        yield terms, totals[terms]

    partition_counts = map_batches(
        documents.select("text"), count_partition, "term int, documents bigint"
    )
    total_counts = (
        partition_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(doc_count_index + 1)
    doc_freq[total_counts["term"].to_numpy()] = total_counts["documents"].to_numpy()
    return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds, float))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot_product(gradient, step):
                break
            step /= 2
        else:
            break
        if _dot_product(step, new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.sqrt(_dot_product(gradient, gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot_product(step, direction) / _dot_product(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot_product(step, grad_diff) / _dot_product(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop()
            - _dot_product(grad_diff, direction) / _dot_product(step, grad_diff)
        ) * step
    return direction


def _dot_product(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, which would start threads for these short vectors."""
    return float(np.einsum("i,i", left, right))
