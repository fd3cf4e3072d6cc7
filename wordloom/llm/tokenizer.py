"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings in the order in which they were merged.  Each becomes a
piece of a sentencepiece BPE model whose score is the negative rank, so the library
merges the same neighbours first.  Bytes are mapped to letters from U+0100 on, and the
model's normalisation is the identity.  The model is serialised here, without training.

Texts are cut into pre-tokens by a split pattern, and each pre-token is encoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WIDE_SPACE = re.compile(r"\s ")
#: Encoded parts of texts that a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Texts handled at a time, which bounds a worker's memory.
TEXTS_AT_ONCE = 256


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a ``.tiktoken`` rank file, in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


LETTERS = {b: 0x100 + b for b in range(256)}


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float, or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which a token's id is its rank.

    The unknown piece, which every model needs, comes last and can't occur in a text.
    """
    pieces = [(as_letters(t), float(-rank), 1) for rank, t in enumerate(tokens)] + [("⁇", 0.0, 2)]
    model = b"".join(
        _field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces
    )
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))  # BPE, size, id of the unknown piece
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer + _field(41, 2**64 - 1) + _field(42, 2**64 - 1) + _field(43, 2**64 - 1)) + _field(3, identity)


class ByteTokenizer:
    """Encodes texts to ids and decodes ids to bytes.

    No pre-token goes on over white space after another character.  A text without white
    space before a space can therefore be cut at its spaces first, and each of these
    parts, most of them known words, is split and encoded once.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=build_model(tokens))
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def encode(self, texts: list[str]) -> list[list[int]]:
        cut = []
        for text in texts:
            if WIDE_SPACE.search(text):
                cut.append(self.split(text))
            else:
                first, *rest = text.split(" ")
                cut.append([first, *map(" ".__add__, rest)])
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set(chain.from_iterable(cut))
        parts = {part: self.split(part) for part in new}
        ids = self._encode_tokens(set(chain.from_iterable(parts.values())))
        for part, tokens in parts.items():
            self.known[part] = b"".join(map(ids.__getitem__, tokens))
        return [array("I", b"".join(map(self.known.__getitem__, tokens))).tolist() for tokens in cut]

    def _encode_tokens(self, tokens: set[str]) -> dict[str, bytes]:
        """Ids of pre-tokens; one that is a vocabulary entry needs no merging."""
        data = {t: t.encode("utf-8") for t in tokens}
        ids = {t: array("I", [self.whole[d]]).tobytes() for t, d in data.items() if d in self.whole}
        rest = [t for t in tokens if t not in ids]
        merged = self.model.encode([as_letters(data[t]) for t in rest], num_threads=1)
        return ids | {t: array("I", x).tobytes() for t, x in zip(rest, merged, strict=True)}

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(tokens: tuple[bytes, ...], pattern: str) -> ByteTokenizer:
    return ByteTokenizer(list(tokens), pattern)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``ids`` (array of int), ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the bytes
    that the ids decode to.  A null text counts as empty: no ids.  With ``keep_text``
    false, ``text`` and ``ids`` are left out of the result.  Columns of the added names
    are replaced.
    """
    added = ["ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    docs = docs.drop(*[c for c in added if c != text])
    shared = docs.sparkSession.sparkContext.broadcast((tuple(read_ranks(ranks_path)), SPLIT_PATTERN))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(*shared.value)
        decimal = [str(i) for i in range(len(tokenizer.tokens))]
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE].copy()
                ids = tokenizer.encode([x if isinstance(x, str) else "" for x in part[text]])
                part["n_tokens"] = [len(x) for x in ids]
                part["ids_sha256"] = [
                    hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids
                ]
                part["decoded_sha256"] = [hashlib.sha256(tokenizer.decode(x)).hexdigest() for x in ids]
                if keep_text:
                    part["ids"] = ids
                yield part if keep_text else part.drop(columns=text)

    kept = [f for f in docs.schema if keep_text or f.name != text]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    schema += ", n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_text
    return docs.mapInPandas(encoded, schema)
