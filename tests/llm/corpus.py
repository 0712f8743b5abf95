"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "pe",
    "du",
    "fa",
    "gé",
    "hi",
    "jo",
]
VOCABULARY = [
    "".join(syllables)
    for n in (1, 2, 3)
    for syllables in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 5) for rank in range(len(VOCABULARY)))
)

# Column names that operators add or use internally; extra inputs with these names must not break them.
CONFLICTING_COLUMN_NAMES = (
    "id value digest key label weight score lang_pred secrets token_ids decoded words tokens row "
    "removed is_source spans source size kept n_links class_id columns line_scores a.b"
).split()


def words(seed: object, count: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural language."""
    return random.Random(str(seed)).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def perturb_text(text: str, stride: int, seed: object = 0) -> str:
    """Replace one in every ``stride`` words with a random out-of-vocabulary word."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for index in range(rng.randrange(stride), len(tokens), stride):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "?!",
    "7",
    "İ ǅ ß 😀 中文\x00\r\n",
    "word " * 3000,
    "z" * 50_000,
]
LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(1_000))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | Mapping
) -> DataFrame:
    """Build a documents DataFrame, using mapping keys or zero-based positions as ``doc_id``."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df_from_rows(spark, rows)


def make_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(arrow_table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(tokens: list[str], width: int = 5) -> frozenset[tuple]:
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return ``(id, degree, root, is_root)`` per node; the root is its component's smallest ID."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (current := stack.pop()) not in roots:
                roots[current] = start
                stack += neighbours[current]
    return [
        (node, len(neighbours[node]), roots[node], roots[node] == node)
        for node in sorted(neighbours)
    ]
