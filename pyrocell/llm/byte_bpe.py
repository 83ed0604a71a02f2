"""Byte-level BPE over whole texts with a sentencepiece model made from a rank file.

A rank file lists each token's bytes and its rank; the lower rank merges first.  The same merges
come out of a sentencepiece BPE model in which every byte is one character, each token is a piece
with the negative rank as its score, and the text is not normalised.  Such a model is written
here straight from the ranks.  Texts are split into pre-tokens first, and each one is encoded
alone; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

# How the public byte-level vocabularies split text before merging: each match is merged alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match reaches over white space except to take one blank before a word.  So a text may be cut
# here first, which is cheaper, and each piece split by the pattern above when it is first seen.
# (Python counts the separators 1C to 1F as white space; the pattern does not.)
WORD_PATTERN = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"

# One printable character for each byte value: sentencepiece treats white space and control
# characters specially, so bytes are moved to a block of letters without such characters.
BYTE_CHARS = [chr(0x4E00 + b) for b in range(256)]

NORMAL, UNKNOWN = 1, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    """A length-delimited protobuf field."""
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def read_ranks(lines: list[str]) -> list[bytes]:
    """Token bytes by id, from ``base64 rank`` lines; the ranks must run from 0 without a gap."""
    ranks = {int(r): base64.b64decode(t) for t, r in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without a gap")
    return [ranks[i] for i in range(len(ranks))]


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    piece = lambda text, score, kind: _message(
        1, _message(1, text.encode()) + b"\x15" + np.float32(score).tobytes() + _number(3, kind))
    pieces = [piece("".join(BYTE_CHARS[b] for b in t), -rank, NORMAL) for rank, t in enumerate(tokens)]
    pieces.append(piece("<unk>", 0, UNKNOWN))
    trainer = _message(2, _number(3, 2))  # model_type: BPE
    plain = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + trainer + _message(3, plain)


class ByteBpe:
    """Encoder and decoder of one vocabulary.  Ids are kept as little-endian 32-bit numbers."""

    #: Words whose ids are remembered.  Beyond that the memory starts afresh, and takes over from the last one what comes again.
    REMEMBERED = 100_000

    #: Texts that are split into words at a time.
    CHUNK = 100

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.words = re.compile(WORD_PATTERN).findall
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode words not seen before: a pre-token that is itself a token needs no merging."""
        split = {w: [p.encode() for p in self.pre_tokens(w)] for w in words}
        ids = {p: [self.rank[p]] if p in self.rank else None for parts in split.values() for p in parts}
        merged = [p for p, known in ids.items() if known is None]
        pieces = ["".join(map(BYTE_CHARS.__getitem__, p)) for p in merged]
        ids.update(zip(merged, self.model.encode(pieces, num_threads=1), strict=True))
        for word, parts in split.items():
            flat = [i for p in parts for i in ids[p]]
            self.known[word] = struct.pack(f"<{len(flat)}I", *flat)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for start in range(0, len(texts), self.CHUNK):
            if len(self.known) > self.REMEMBERED:
                self.before, self.known = self.known, {}
            words = [self.words(t) for t in texts[start : start + self.CHUNK]]
            new = set().union(*words).difference(self.known)
            again = new.intersection(self.before)
            self.known.update((w, self.before[w]) for w in again)
            self._learn(new - again)
            for w in words:
                yield b"".join(map(self.known.__getitem__, w))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_tokens(spark: SparkSession, path: str) -> list[bytes]:
    """Read a rank file (about a megabyte) with Spark, so that it may lie in any store."""
    return read_ranks([row.value for row in spark.read.text(path).collect()])


def token_digests(spark: SparkSession, text: Column, tokens: list[bytes]) -> Column:
    """Encode and decode each whole text: a struct of ``n_tokens``, ``ids_sha256`` (over the ids
    as little-endian 32-bit numbers) and ``decoded_sha256``.  A null text counts as empty."""
    shared = spark.sparkContext.broadcast(tokens)

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(shared.value)
        for texts in batches:
            rows = []
            for ids in bpe.encode([t or "" for t in texts]):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def token_ids(spark: SparkSession, text: Column, tokens: list[bytes]) -> Column:
    """The ids of each whole text as ``array<int>``; a null text has none."""
    shared = spark.sparkContext.broadcast(tokens)

    @pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(shared.value)
        for texts in batches:
            encoded = bpe.encode([t or "" for t in texts])
            yield pd.Series([np.frombuffer(ids, "<i4") for ids in encoded], dtype=object)

    return ids(text)
