"""Tests that texts are passed to Python workers in size-limited batches."""

import pytest

from flightlens.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches
from tests.support import collect_sorted_values


@pytest.mark.parametrize("own_limit", [None, 5 << 20])
def test_batches_respect_default_or_session_size_limit(spark, own_limit):
    session, text_bytes = spark.newSession(), 1 << 16
    if own_limit:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        f"lpad(id, {text_bytes}) AS text"
    )
    counts_df = map_batches(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "rows int"
    )
    batch_sizes = collect_sorted_values(counts_df, "rows")
    assert sum(batch_sizes) == 200
    assert max(batch_sizes) == pytest.approx(
        (own_limit or BATCH_BYTES) / text_bytes, abs=1
    )


def test_text_larger_than_batch_limit_is_not_split(spark):
    texts_df = spark.range(3).selectExpr(f"lpad(id, {2 * BATCH_BYTES}) AS text")

    def get_text_lengths(batches):
        return ([list(map(len, batch["text"].to_pylist()))] for batch in batches)

    assert (
        collect_sorted_values(
            map_batches(texts_df, get_text_lengths, "size int"), "size"
        )
        == [2 * BATCH_BYTES] * 3
    )
