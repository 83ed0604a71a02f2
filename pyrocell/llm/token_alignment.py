"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE vocabulary, B a sentencepiece model with byte fallback.  B sets a
blank before every text, so both are compared on the text with a blank before it.  Offsets at
which a token of either tokenizer ends are shared cuts, and the tokens between two neighbouring
cuts form a group.  Cuts are found by divide and conquer: a common end near the middle, then the
same in both halves, until a stretch holds none.  A and B tokens whose bytes overlap are linked.
How often each pair of tokens is linked in all texts shows which translate into each other.

Neither tokenizer merges over a single blank between two other characters, so texts fall apart
there, and a word met before is not encoded again.

A text has no tokens if it is null or empty, or if B's pieces do not give its bytes back (it holds
the mark that B writes for a blank).  Repeated rows count every time.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pyrocell.llm.staging import small_batches, stored

#: A single blank between other characters: both tokenizers start a token there.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)").split
BLANK_MARK = "▁"
#: Links that documents counted together hold at least.
BLOCK_LINKS = 1_000_000
#: Characters of words whose tokens are remembered; beyond that only words of the latest so many stay.
REMEMBERED = 3_000_000


def byte_level_alphabet() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if it prints, else the next from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(others)}


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Where tokens that end at the ascending offsets ``a`` and ``b`` end together: how many of each lie before.

    The last offsets must be equal.
    """
    cuts, open_stretches = [(len(a), len(b))], [(0, len(a), 0, len(b))] if len(a) > 1 and len(b) > 1 else []
    while open_stretches:
        a_from, a_to, b_from, b_to = open_stretches.pop()
        middle = (a_from + a_to) // 2 - 1
        for away in range(a_to - a_from):
            i = middle + ((away + 1) // 2 if away % 2 else -away // 2)
            if a_from <= i < a_to - 1:
                j = bisect_left(b, a[i], b_from, b_to)
                if b[j] == a[i]:
                    cuts.append((i + 1, j + 1))
                    if i > a_from and j > b_from:
                        open_stretches.append((a_from, i + 1, b_from, j + 1))
                    if i + 2 < a_to and j + 2 < b_to:
                        open_stretches.append((i + 1, a_to, j + 1, b_to))
                    break
    return sorted(cuts)


def overlaps(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of tokens whose bytes overlap, from the offsets at which they end."""
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        pairs.append((i, j))
        step_a, step_b = a[i] <= b[j], b[j] <= a[i]
        i, j = i + step_a, j + step_b
    return pairs


class Aligner:
    """Aligns texts word by word.  ``byte_level`` is a tokenizer file's JSON text, ``pieces`` a model file's bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.a_bytes = {i: bytes(alphabet.get(c, 0x3F) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(BLANK_MARK, " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}
        self.held = 0

    def _align(self, word: str, a_ids: list[int], b_ids: list[int]) -> tuple | None:
        whole = (" " + word).encode()
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return None
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        groups, i, j = [], 0, 0
        for i_next, j_next in shared_cuts(a_ends, b_ends):
            if i_next == i + 1 and j_next == j + 1:
                groups.append(f"{a_ids[i]}|{b_ids[j]}")
            else:
                groups.append(",".join(map(str, a_ids[i:i_next])) + "|" + ",".join(map(str, b_ids[j:j_next])))
            i, j = i_next, j_next
        links = array("q", [a_ids[i] << 32 | b_ids[j] for i, j in overlaps(a_ends, b_ends)])
        return ";".join(groups), links.tobytes(), array("q", [len(a_ids), len(b_ids), len(groups)]).tobytes()

    def learn(self, words: set[str]) -> None:
        """Align words that are new; those met shortly before are taken over, so common words are never forgotten."""
        new = []
        for word in words.difference(self.known):
            if word in self.before:
                self.known[word] = self.before[word]
                self.held += len(word)
            else:
                new.append(word)
        encoded = self.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False)
        for word, a, b in zip(new, encoded, self.b.encode(new, num_threads=1), strict=True):
            self.known[word] = self._align(word, a.ids, b)
            self.held += len(word)

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: its numbers of A tokens, B tokens and groups, the groups as text, and all links as A id << 32 | B id."""
        if self.held > REMEMBERED:
            self.before, self.known, self.held = self.known, {}, 0
        for start in range(0, len(texts), 200):
            split = [WORD_GAP(t) if t else [] for t in texts[start : start + 200]]
            self.learn(set().union(*split))
            for words in split:
                parts = [self.known[w] for w in words]
                if not parts or None in parts:
                    yield 0, 0, 0, "", np.empty(0, np.int64)
                else:
                    groups, links, sizes = zip(*parts)
                    yield *np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(axis=0).tolist(), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker, as loading takes longer than a small task."""
    return Aligner(byte_level, pieces)


def read_whole(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file (a few megabytes at most), read by Spark so that it may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links``, ``times`` and ``block``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B tokens in order.  ``links`` holds the
    different pairs of linked ids as A id << 32 | B id, ``times`` how often each occurs.
    ``block`` numbers documents that follow each other and hold about a million links.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    @pandas_udf("n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>, block long")
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, block, held = load_aligner(*shared.value), TaskContext.get().partitionId() << 32, 0
        for texts in batches:
            rows = []
            for *sizes, groups, links in aligner.align(texts.tolist()):
                rows.append((*sizes, groups, *np.unique(links, return_counts=True), block))
                held += len(links)
                if held >= BLOCK_LINKS:
                    block, held = block + 1, 0
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "links", "times", "block"])

    return docs.select(F.struct("*").alias("row"), aligned(F.col(text)).alias("found")).select("row", "found.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all documents, by block in which it occurs.

    Columns ``block``, ``link``, ``n`` and ``best``: whether no A token is linked with that B token more often.
    """
    one = aligned.select("block", F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    in_block = stored(one.groupBy("block", "link").agg(F.sum("times").alias("n")), "token-links")
    total = in_block.groupBy("link").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return in_block.select("block", "link").join(total.withColumn("best", F.col("n") == F.max("n").over(of_b)), "link")


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the links of one block's documents in the counts of that block."""
    order = np.argsort(counts["link"].to_numpy())
    link, n = counts["link"].to_numpy()[order], counts["n"].to_numpy()[order]
    best = counts["best"].to_numpy()[order]
    links = docs["links"].combine_chunks()
    times = docs["times"].combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(docs)), pc.list_value_length(links).to_numpy(zero_copy_only=False))
    at = np.searchsorted(link, links.flatten().to_numpy())
    sums = np.zeros((2, len(docs)), np.int64)
    if len(at):
        np.add.at(sums[0], row, times * best[at])
        np.add.at(sums[1], row, times * n[at])
    return docs.drop_columns(["links", "times", "block"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (a stored table) with ``n_links``, ``n_best`` and ``count_sum`` in place of its links.

    ``n_best`` counts the links whose pair is the most frequent of its B token, ``count_sum`` adds up
    how often the pair of each link occurs in all documents.  Counts meet the documents block by
    block, so a frequent pair comes once a block, not once a document.
    """
    counted = aligned.withColumn("n_links", F.aggregate("times", F.lit(0).cast("long"), lambda a, n: a + n))
    schema = counted.drop("links", "times", "block").schema.add("n_best", LongType()).add("count_sum", LongType())
    return counted.groupBy("block").cogroup(count_links(aligned).groupBy("block")).applyInArrow(_score, schema)


def alignment_digests(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how frequent its links are, and a digest of its groups."""
    aligned = align_documents(docs, byte_level, pieces)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = score_links(stored(aligned.select("row.doc_id", "n_a", "n_b", "n_groups", digest, "links", "times", "block"), "aligned"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
