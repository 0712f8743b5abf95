"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from flightlens.llm import bpe, queries
from flightlens.llm.bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_from_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_match_tiktoken(spark, tmp_path):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    rng = random.Random(2)
    edge_case_strings = [
        *" \n\r\t\x0b\x1c\x1f\x85\xa0 　﻿▁'!.09aAé½中😀",
        "'ll",
        "'S",
        "<unk>",
    ]
    vocab_tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        "".join(rng.choices(source, k=40))
        for source in (edge_case_strings, vocab_tokens)
        for _ in range(300)
    ]
    texts += [
        "".join(
            f"{chr(code_point)}a {chr(code_point)} 1" for code_point in range(0x800)
        ),
        "<|endoftext|>",
    ]
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = encoding.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    assert collect_sorted_rows(queries.byte_bpe(spark, str(tmp_path))) == expected


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    tokenizer = ByteBpe([*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"])
    rows = [(1, "abc"), (1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzx"), (None, None)]
    encoded_df = tokenizer.encode(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows))
    )
    assert collect_sorted_rows(
        tokenizer.decode(encoded_df), "doc_id", "token_ids", "decoded"
    ) == [
        (None, [], b""),
        (1, [97, 256], b"abc"),
        (1, [97, 256], b"abc"),
        (2, [258, 97], b"aaa"),
        (3, [259], b"xyz"),
        (4, list(b"xyzx"), b"xyzx"),
    ]
    assert (
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, []))).collect() == []
    )


def test_pre_token_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHARACTERS", 1)
    encode = bpe._Encoder(ByteBpe([*BYTE_TOKENS, b"ab"]).model, SPLIT_PATTERN)
    assert [encode(pa.array(["ab ab"]))[0].to_pylist() for _ in range(2)] == [
        [[256, 32, 256]]
    ] * 2


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[195], None, [97, None], [97, 256], [-1], []]
    encoded_df = table(
        spark,
        enumerate(token_id_lists),
        doc_id=pa.int64(),
        token_ids=pa.list_(pa.int32()),
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ByteBpe(BYTE_TOKENS).decode(encoded_df), "doc_id", "decoded"
        )
    ]
    assert decoded == [b"\xc3", None, None, None, None, b""]


def test_rejects_vocabulary_with_missing_byte_token():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(BYTE_TOKENS[1:])
