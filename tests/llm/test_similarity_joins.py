"""Test that both LSH self-joins yield the same degrees and clusters as an all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import jaccard_join, linking
from flightlens.llm.batches import rebatch_by_group
from flightlens.llm.embedding_dedup import PStableLsh, cluster_embeddings
from flightlens.llm.jaccard_join import choose_banding, cluster_by_jaccard
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    brute_force_connected_components,
    make_documents_df,
    perturb_text,
    plain_words,
    generate_text,
    make_documents_df_from_rows,
    shingle_set,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_jaccard_clusters_match_brute_force_across_blocks(spark):
    chain_words = words("drift", 400)
    unique_words = [f"u{i}" for i in range(14)]
    texts = [
        perturb_text(generate_text("crowd", 150), 50 + n % 40, seed=n)
        for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_text(n, 80) for n in range(30)] + [
        generate_text("copied", 30)
    ] * 40
    texts += [" ".join(unique_words[:size]) for size in (14, 12, 10)]
    texts += ["Two words", "two, WORDS!", "two"]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT + " more",
        LONG_TEXT[:300_000],
    ]
    random.Random(4).shuffle(texts)
    texts_by_id = {7 * i - 50: text for i, text in enumerate(texts)}
    shingles = {
        doc_id: shingle_set(plain_words(text)) for doc_id, text in texts_by_id.items()
    }

    def is_near_duplicate(left_id, right_id):
        if not shingles[left_id]:
            return (
                texts_by_id[left_id] is not None
                and texts_by_id[left_id] == texts_by_id[right_id]
            )
        overlap = len(shingles[left_id] & shingles[right_id])
        return 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    edges = [
        pair
        for pair in itertools.combinations(texts_by_id, 2)
        if is_near_duplicate(*pair)
    ]
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:40], (None, texts[0])]
    clusters_df = cluster_by_jaccard(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows)), block_rows=8
    )
    assert collect_sorted_rows(clusters_df) == brute_force_connected_components(
        texts_by_id, edges
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_large_cluster_with_dense_core_and_outliers_matches_brute_force(
    spark, count_links
):
    base_text = generate_text("crowd", 300)
    texts = [perturb_text(base_text, 300, seed=n) for n in range(70)] * 2
    texts += [perturb_text(base_text, 35 + n, seed=n) for n in range(40)]
    chain_words = [*base_text.split(), *words("drift", 200)]
    texts += [
        " ".join(chain_words[start : start + 300]) for start in range(15, 200, 15)
    ]
    shingles = [shingle_set(plain_words(text)) for text in texts]
    pairs = itertools.combinations(enumerate(shingles), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]

    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts), block_rows=4, count_links=count_links
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, n_links if count_links else None, *rest)
        for doc_id, n_links, *rest in brute_force_connected_components(
            range(len(texts)), edges
        )
    ]


def test_counts_dense_cluster_edges_with_linear_work(spark, monkeypatch):
    assignment_counts = []
    original_verify = linking._verify

    def spy_verify(df, assignments_df, similarity):
        assignment_counts.append(assignments_df.count())
        return original_verify(df, assignments_df, similarity)

    monkeypatch.setattr(linking, "_verify", spy_verify)
    # Vectors match up to an angle of 0.3176 radians. The two outliers match only some of the rest.
    angles = np.array([0, *np.linspace(-0.15, 0.15, 400), 0.25, -0.4])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist()
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(embeddings_df, recall=0.999_999, block_rows=8)
    assert collect_sorted_rows(clusters_df) == brute_force_connected_components(
        range(len(angles)), edges
    )
    assert sum(assignment_counts) < 4 * len(angles)


def test_duplicate_id_with_different_texts_is_counted_once(spark):
    rows = [(1, "one text"), (1, "another text"), (2, "one text"), (3, "another text")]
    actual = collect_sorted_rows(
        cluster_by_jaccard(make_documents_df_from_rows(spark, rows)),
        "doc_id",
        "n_links",
    )
    assert actual in ([(1, 1), (2, 1), (3, 0)], [(1, 1), (2, 0), (3, 1)])


def test_embedding_clusters_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(40, 32))[[0] * 80 + list(range(40)) * 3]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.21) * rng.uniform(
        0.1, 9, (200, 1)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    low_dim_vectors = [
        [1e-200, 2e-200],
        [1e200, 2e200],
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [1.0],
    ]
    edges += itertools.combinations(range(200, 204), 2)

    rows = list(enumerate([*vectors.tolist(), *low_dim_vectors, *invalid_vectors]))
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *rows[:9], (None, [1.0, 2.0])])
    )
    clusters_df = cluster_embeddings(embeddings_df, recall=0.999_999, block_rows=16)
    assert len(edges) > 500 and collect_sorted_rows(
        clusters_df
    ) == brute_force_connected_components(range(len(rows)), edges)


def test_empty_inputs_return_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).isEmpty()
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()


def collision_rate(lsh, left, right):
    buckets = [
        lsh.sketch(pa.array(side))[1].flatten().to_numpy() for side in (left, right)
    ]
    return (buckets[0] == buckets[1]).reshape(len(left), -1).any(axis=1).mean()


@pytest.mark.parametrize("vectors", [1_000, 100_000_000])
def test_p_stable_lsh_meets_target_recall_at_threshold_across_table_sizes(vectors):
    base, orthogonal = np.random.default_rng(6).normal(size=(2, 1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    lsh = PStableLsh.for_table(vectors, threshold=0.95, recall=0.99)
    at_threshold = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    assert collision_rate(lsh, base.tolist(), at_threshold.tolist()) > 0.98
    assert collision_rate(lsh, base.tolist(), orthogonal.tolist()) < 0.005


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_minhash_meets_target_recall_at_threshold(recall):
    bands, rows_per_band = choose_banding(0.8, recall, 144)
    token_lists = [
        [f"w{pair_id}x{position}" for position in range(49)] for pair_id in range(2000)
    ]
    left = [" ".join(tokens[:40]) for tokens in token_lists]
    right = [" ".join(tokens) for tokens in token_lists]
    rate = collision_rate(
        jaccard_join._MinHash(0.8, 5, bands, rows_per_band), left, right
    )
    assert bands * rows_per_band <= 144 and rate > recall - 3 * math.sqrt(
        (1 - recall) / 2000
    )


def test_intersection_sizes_accumulate_across_chunks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 20)
    rng = np.random.default_rng(7)
    left, right = (
        [np.unique(rng.integers(60, size=30)) for _ in range(n)] for n in (4, 6)
    )
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert jaccard_join._intersection_sizes(left, right).tolist() == expected


def test_rebatching_does_not_split_groups():
    keys = [[1, 1], [1, 2], [2], [3, 3], [4, 5, 5]]
    batches = [
        pa.record_batch({"text": ["x"] * len(batch_keys), "key": batch_keys})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2], [3, 3, 4], [5, 5]]
