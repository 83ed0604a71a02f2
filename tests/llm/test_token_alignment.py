"""Aligned tokens against tokens of whole texts, compared offset by offset."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pyrocell.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def files(spark):
    return ta.read_whole(spark, f"{FOLDER}/byte_bpe_50k.json").decode(), ta.read_whole(spark, f"{FOLDER}/piece_bpe_32k.model")


def spans(parts):
    ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    return [(e - len(p), e) for p, e in zip(parts, ends)]


def align_whole(text, a, b):
    """Numbers of tokens and groups, the groups as text, and links, from both tokenizers on the whole text."""
    if not text:
        return 0, 0, 0, "", Counter()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    alphabet = ta.byte_level_alphabet()
    a_parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return 0, 0, 0, "", Counter()
    a_spans, b_spans = spans(a_parts), spans(b_parts)
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    inside = lambda ids, at, low, high: ",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high)
    groups = [inside(a_ids, a_spans, low, high) + "|" + inside(b_ids, b_spans, low, high) for low, high in zip([0, *cuts], cuts)]
    links = Counter((i, j) for i, (s, e) in zip(a_ids, a_spans) for j, (t, f) in zip(b_ids, b_spans) if s < f and t < e)
    return len(a_ids), len(b_ids), len(groups), ";".join(groups), links


ODD_TEXTS = [None, "", " ", "  two  blanks \n\n\tand tabs ", "ça va 😀 naïve 中文文本没有空格" * 3, "a▁b", "a ▁ b", "<|endoftext|> <s> <0x0A>", "x\x00y\x1c z q\x85 r", "antidisestablishmentarianism" * 20, "it's we'll  don't", "the the the"]


def test_documents_equal_whole_texts(spark, files):
    rng = random.Random(4)
    letters = "ab é中▁'\n  \x1d1.😀"
    texts = ODD_TEXTS + ["".join(rng.choice(letters if i % 9 else letters + "▁") for _ in range(rng.randint(1, 60))).replace("▁", "" if i % 9 else "▁") for i in range(300)]
    texts += texts[4:8]
    docs = spark.createDataFrame([(i % 290, t, "n", 1) for i, t in enumerate(texts)], "doc_id int, text string, links string, block int")
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    whole = [align_whole(t, a, b) for t in texts]
    aligned = ta.align_documents(docs.coalesce(1), *files).collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.groups) for r in aligned] == [w[:4] for w in whole]
    assert [{(x >> 32, x & 0xFFFFFFFF): n for x, n in zip(r.links, r.times)} for r in aligned] == [dict(w[4]) for w in whole]

    total, best = sum((w[4] for w in whole), Counter()), defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    want = Counter(
        (i % 290, w[0], w[1], w[2], w[4].total(), sum(n for x, n in w[4].items() if total[x] == best[x[1]]), sum(n * total[x] for x, n in w[4].items()))
        for i, w in enumerate(whole)
    )
    got = ta.alignment_digests(docs.repartition(5), *files).drop("groups_sha256").collect()
    assert Counter(map(tuple, got)) == want


def test_cuts_of_long_stretches():
    rng = random.Random(9)
    for _ in range(200):
        size = rng.randint(1, 300)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        assert ta.shared_cuts(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]


def test_no_documents(no_documents, files):
    assert ta.alignment_digests(no_documents, *files).collect() == []
