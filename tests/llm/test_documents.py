"""Operators that judge, mix, deal and encode whole documents, and those for pages."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pyrocell.llm import byte_bpe, fingerprints, html_text, quality_rules, sharding, source_mix, url_filter


def test_shards_are_near_equal_and_gapless(documents, texts):
    rows = sharding.shard_documents(documents, 4).collect()
    raw = [(t or "").encode() for _, t in texts]
    assert Counter((r.size, r.text_crc32) for r in rows) == Counter((len(t) + 8, zlib.crc32(t)) for t in raw)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(r.size for r in rows)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), None if i % 4 == 3 else f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, [3.0, 1.0, 2.0], share=1.5).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.row.source] += r.size * r.times
        target[r.row.source] = r.target
        assert r.times <= 2 and len(r.positions) == r.times and all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)
    again = source_mix.mix_sources(docs.repartition(7), [3.0, 1.0, 2.0], share=1.5).collect()
    assert {r.row.doc_id: r.times for r in again} == {r.row.doc_id: r.times for r in mixed}
    assert source_mix.mixed_documents(docs, [3.0, 1.0, 2.0], share=1.5).count() == sum(r.times for r in mixed)


def word_pairs(text: str) -> Counter:
    words = text.encode().split()
    return Counter(zip(words, [*words[1:], None]))


def test_fingerprints(documents, texts):
    rows = fingerprints.fingerprint_documents(documents.where("doc_id is not null and doc_id not in (4, 14)")).collect()
    ordered = sorted(((i, t or "") for i, t in texts if i not in (None, 4, 14)), reverse=True)
    by_id = {r.doc_id: r for r in rows}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = word_pairs(text), word_pairs(edited)
        if sum(a.values()) > 100:
            assert by_id[i].near_edited == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.25)
    assert by_id[1].fingerprint == by_id[2].fingerprint and by_id[2].near_next == 1


def test_fingerprints_weigh_frequent_pairs(spark):
    # Made-up texts: one pair of words stands 999 times, 200 other words follow.
    def text(word: str, ending: str) -> str:
        return " ".join([word] * 1000 + [f"{ending}{i}" for i in range(200)])

    cases = [(text("a", f"x{i}_"), text(other, f"{end}{i}_")) for i in range(20) for other, end in (("a", "y"), ("b", "x"))]
    pairs = spark.createDataFrame(cases, "a string, b string")
    rows = pairs.select("a", "b", fingerprints.likeness(*(fingerprints.signature(F.col(c)) for c in "ab")).alias("found")).collect()
    for same_word in (True, False):
        some = [r for r in rows if (r.b[0] == "a") == same_word]
        a, b = word_pairs(some[0].a), word_pairs(some[0].b)
        expected = sum((a & b).values()) / sum((a | b).values())
        assert expected == pytest.approx(0.71 if same_word else 0.09, abs=0.01)
        assert all(r.found == pytest.approx(expected, abs=0.25) for r in some)
        assert sum(r.found for r in some) / len(some) == pytest.approx(expected, abs=0.06)


def test_quality_counts(documents):
    words = ["a", "b", "c", "d", "a", "b", "c", "e"]
    assert quality_rules.text_stats(" ".join(words) + " #\n x \nx\n")[:5] == (11, 11, 1, 0, 6)
    assert quality_rules.text_stats("same\nsame\n\n\nsame")[3] == 2
    rows = {r.doc_id: r for r in quality_rules.score_documents(documents, []).collect()}
    assert rows[1].kept and not rows[5].kept and rows[5].n_words == 0 and rows[12].base_failed


def test_rules_hold_on_rows_they_were_not_learned_from():
    # Made-up counts: bad texts have many symbols, or few distinct words.
    def table(seed: int) -> pd.DataFrame:
        frame = pd.DataFrame({name: 100 for name in quality_rules.STATS}, index=range(600))
        kind = (frame.index * 7 + seed) % 5
        return frame.assign(word_chars=500, n_dup_lines=0, n_repeat_words=0, n_capitals=frame.index % 9, n_symbols=(kind == 0) * 40 + frame.index // 5 % 5,
                            n_distinct_words=90 - (kind == 1) * 60 - frame.index % 8, bad=kind < 2)

    rules = quality_rules.learn_rules(table(0))
    test = table(3)
    rejected = pd.DataFrame({i: quality_rules.covers(r, quality_rules.features_of(test)) for i, r in enumerate(rules)}).any(axis=1)
    assert (rejected == test.bad).mean() > 0.99
    assert quality_rules.learn_rules(table(0).iloc[:0]) == []


def test_urls(spark):
    rules = [url_filter.Rule(*r) for r in [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]]
    cases = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://x.net/es": ("x.net", "/es", None, "allow"), "http://x.com": ("x.com", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b.net/es/#://c.com/": ("b.net", "/es/", "net/es/", "block"),
    }
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(cases)], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


def test_equal_digests_are_told_apart_by_their_strings(monkeypatch):
    import numpy as np

    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda raw: len(raw))
    data = np.frombuffer(url_filter.rule_bytes([url_filter.Rule("ab", "/", "block"), url_filter.Rule("cd", "/", "allow")]), np.uint8)
    rules = url_filter.RuleFile(data)
    found = rules.find(["cd/", "ab/", "ef/", "abc/"])
    assert [None if i < 0 else bool(rules.blocks[i]) for i in found] == [False, True, None, None]


def test_tokens_equal_the_usual_encoder(texts):
    import tiktoken

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")) as lines:
        tokens = byte_bpe.read_ranks(lines.readlines())
    usual = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    bpe = byte_bpe.ByteBpe(tokens)
    cases = [t or "" for _, t in texts] + ["<unk> ▁ \x00\x1c a\u3000b", "don't  stop\n\n now  ", "日本語 123,4 ß"]
    for text, ids in zip(cases, bpe.encode(cases), strict=True):
        assert list(memoryview(ids).cast("I")) == usual.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_few_words_are_remembered(monkeypatch):
    monkeypatch.setattr(byte_bpe.ByteBpe, "REMEMBERED", 50)
    monkeypatch.setattr(byte_bpe.ByteBpe, "CHUNK", 5, raising=False)
    bpe = byte_bpe.ByteBpe([bytes([b]) for b in range(256)])
    texts = [" ".join(f"w{i}x{j}" for j in range(10)) + " again" for i in range(200)]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert bpe.decode(ids) == text.encode()
        assert len(bpe.known) + len(bpe.before) <= 2 * (50 + 5 * 11)


def test_main_text():
    # A made-up page without an article element.
    page = """<title>T</title><div class="menu"><a href=a>Home</a> <a href=b>News</a></div><div class="post-body"><h1>A &amp; B</h1>
    <script>var x = "<p>no</p>";</script><p>The river was high that morning, and
    nobody had come to look at it except <b>two</b> old men.<p>It rained.</div><div id=comments><p>Nice text, thank you for it, I have read all of it.</div><footer>(c)</footer>"""
    tree = html_text.trained_tree()
    assert html_text.main_text(page, tree) == "A & B\nThe river was high that morning, and nobody had come to look at it except two old men.\nIt rained."
    assert html_text.main_text(None, tree) == html_text.main_text("<nav>x</nav>", tree) == ""


def test_empty_tables(spark, no_documents):
    assert sharding.shard_documents(no_documents, 4).count() == 0
    assert source_mix.mix_sources(no_documents, [1.0]).count() == 0
    assert fingerprints.fingerprint_documents(no_documents).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.keep_good(no_documents, quality_rules.fit_rules(no_documents, labels)).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_odd_rows_get_a_row_each(documents, texts):
    assert source_mix.mix_sources(documents, [3.0, 1.0]).count() == len(texts)
    assert fingerprints.fingerprint_documents(documents).count() == len(texts)
