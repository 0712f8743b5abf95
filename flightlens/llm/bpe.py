"""Byte-level BPE tokenisation using a SentencePiece model built from an existing rank file.

SentencePiece merges the adjacent pair whose merged piece has the highest score. Mapping each byte
to a unique character and scoring each token by its negated rank makes this equivalent to the
byte-level rule "merge the pair of lowest rank". No training or shuffle is required.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from flightlens.llm.arrays import sizes_to_bounds, from_list_array, to_list_array
from flightlens.llm.batches import Columns, with_arrow_columns

# Pre-tokenises text into contractions, words, numbers, punctuation and whitespace.
# Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the letter U+0100 + b, so SentencePiece receives no spaces or control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

_REMEMBERED_CHARACTERS = 800_000


class ByteBpe:
    """A byte-level BPE tokeniser with regex pre-tokenisation. Each token's id is its rank."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        vocab = set(tokens)
        if len(vocab) < len(tokens) or not all(bytes([b]) in vocab for b in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs all 256 bytes and no token twice"
            )
        self.pattern = pattern
        self.pieces = [_bytes_to_chars(token) for token in tokens]
        self.model = _serialise_model(self.pieces)

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one base64 token and rank per line. Executors need no access to it."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(lines))):
            raise ValueError(f"The ranks in {path} do not count up from 0")
        return cls([tokens_by_rank[rank] for rank in range(len(lines))], pattern)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode each full ``text`` into ``token_ids``, treating special tokens as ordinary text.

        Null and empty texts produce no tokens. All rows, including duplicates, and all columns
        are preserved, except that an existing ``token_ids`` column is replaced.
        """
        return with_arrow_columns(
            df, _Encoder(self.model, self.pattern), "token_ids array<int>"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

        The result is null if the list is null or contains a null or out-of-vocabulary id.
        """
        decode_fn = partial(_decode, self._tokens)
        return with_arrow_columns(df, decode_fn, "decoded binary", inputs=["token_ids"])

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF to avoid sending the ids to Spark and back."""
        encoder = _Encoder(self.model, self.pattern)
        tokens = self._tokens

        def encode_and_decode(texts: pa.Array) -> Columns:
            (ids,) = encoder(texts)
            return ids, *_decode(tokens, ids)

        return with_arrow_columns(
            df, encode_and_decode, "token_ids array<int>, decoded binary"
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, recovered by inverting the byte-to-character mapping."""
        return pa.array([_chars_to_bytes(piece) for piece in self.pieces], pa.binary())


def _decode(tokens: pa.Array, lists: pa.Array) -> Columns:
    ids = lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_vocab, ids, None))
    return [
        pc.binary_join(
            to_list_array(token_bytes, from_list_array(lists)[1], lists.is_null()), b""
        )
    ]


class _Encoder:
    """Encodes each distinct pre-token once per batch, with a bounded cache across batches.

    The newest entries are evicted first, since the oldest include nearly all frequent pre-tokens.
    """

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._split = regex.compile(pattern)
        self._packed_ids: dict[str, bytes] = {}
        self._remembered = 0

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: rank for rank, piece in enumerate(pieces)}

    def __call__(self, texts: pa.Array) -> Columns:
        split_texts = [self._split.findall(text or "") for text in texts.to_pylist()]
        self._learn(list(set().union(*split_texts).difference(self._packed_ids)))
        packed = [
            b"".join(map(self._packed_ids.__getitem__, parts)) for parts in split_texts
        ]
        while self._remembered > _REMEMBERED_CHARACTERS:
            self._remembered -= len(self._packed_ids.popitem()[0])
        ids = np.frombuffer(b"".join(packed), np.int32)
        return [
            to_list_array(
                ids, sizes_to_bounds([len(row) // ids.itemsize for row in packed])
            )
        ]

    def _learn(self, pre_tokens: list[str]) -> None:
        model_inputs = [_bytes_to_chars(pre_token.encode()) for pre_token in pre_tokens]
        id_lists = (
            self._processor.encode(model_inputs, num_threads=1) if model_inputs else []
        )
        for pre_token, chars, ids in zip(
            pre_tokens, model_inputs, id_lists, strict=True
        ):
            # An in-vocabulary pre-token is a single token, even if no merge sequence produces it.
            ids = [self._ranks[chars]] if chars in self._ranks else ids
            self._packed_ids[pre_token] = struct.pack(f"{len(ids)}i", *ids)
        self._remembered += sum(map(len, pre_tokens))


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _serialise_model(pieces: Sequence[str]) -> bytes:
    """Serialise a ``ModelProto`` using the field numbers from ``sentencepiece_model.proto``."""
    piece_field = 1
    trainer_field = 2
    normaliser_field = 3
    text, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_field(text, piece) + _encode_field(score, -float(rank))
        for rank, piece in enumerate(pieces)
    ]
    # SentencePiece requires an unknown piece. Append it last so that each id still equals its rank.
    entries.append(_encode_field(text, "<unk>") + _encode_field(piece_type, unknown))
    disabled_options = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    normaliser = _encode_field(name, "identity") + b"".join(
        _encode_field(option, 0) for option in disabled_options
    )
    return (
        b"".join(_encode_field(piece_field, entry) for entry in entries)
        + _encode_field(trainer_field, _encode_field(model_type, bpe))
        + _encode_field(normaliser_field, normaliser)
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
