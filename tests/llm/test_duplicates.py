"""Near duplicates, repeated spans and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyrocell.llm import jaccard_join, jobs, line_dedup, repeated_spans, staging


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def groups(texts):
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = lambda g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None)
    return [(texts[i][0], len(s), least(group[i]) if s else texts[i][0]) for i, s in enumerate(sets)]


def test_groups_equal_brute_force(documents, texts):
    assert in_order(jaccard_join.near_duplicates(documents).collect()) == in_order(groups(texts))


def test_groups_of_edited_copies(spark):
    # Made-up copies of one text, edited so that many pass the limit only by way of the original.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [(0, " ".join(base))]
    for i in range(1, 60):
        words = list(base)
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        texts.append((i, " ".join(words)))
    found = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert in_order(found.collect()) == in_order(groups(texts))


def test_one_document_of_each_group_stays(documents, texts):
    kept = jaccard_join.keep_first(documents)
    assert kept.columns == documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and not ids[2] and not ids[3] and ids[4] == 1 and ids[5] == ids[6] == ids[7] == 1 and ids[10] == 1 and not ids[11]


def without_repeats(texts):
    raw = [(i, (t or "").encode()) for i, t in texts]
    size = repeated_spans.LENGTH
    counts = Counter(r[p : p + size] for _, r in raw for p in range(len(r) - size + 1))
    expected = []
    for i, r in raw:
        gone = set()
        for p in range(len(r) - size + 1):
            if counts[r[p : p + size]] > 1:
                gone.update(range(p, p + size))
        runs = sum(p - 1 not in gone for p in gone)
        kept = bytes(b for p, b in enumerate(r) if p not in gone)
        expected.append((i, len(r), len(gone), runs, hashlib.sha256(kept).hexdigest()))
    return expected


def test_spans_equal_brute_force(documents, texts):
    expected = without_repeats(texts)
    assert sum(e[2] for e in expected) > 2000
    assert in_order(repeated_spans.drop_repeated_spans(documents).collect()) == in_order(expected)


def test_the_text_left_by_repeated_passages_is_returned(spark, tmp_path):
    passage = "".join(f"word{i} " for i in range(80))
    texts = [(1, f"First. {passage}"), (2, f"Second. {passage}Last."), (3, "Stays \u00e9 whole."), (4, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.drop_repeated_spans(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in found.items()} == {1: "First", 2: "SecondLast.", 3: texts[2][1], 4: ""}
    assert all(r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in found.values())


def test_a_passage_in_many_surroundings_is_sorted_in_small_groups(spark, monkeypatch):
    # Made-up texts around common passages, some just too short to repeat and some long enough.
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passages = [letters(n) for n in (150, 399, 405, 520)]
    texts = [(i, letters(350) + passages[i % 4] + letters(350)) for i in range(80)]
    groups, sort = [], repeated_spans.told_apart
    monkeypatch.setattr(repeated_spans, "GROUP", 6)
    monkeypatch.setattr(repeated_spans, "told_apart", lambda parts: groups.append(sort(parts)) or groups[-1])
    found = repeated_spans.drop_repeated_spans(spark.createDataFrame(texts, "doc_id long, text string"))
    assert in_order(found.collect()) == in_order(without_repeats(texts))
    assert all(r["count"] <= 6 for small, _ in groups for r in small.groupBy("group").count().collect()) and groups


def test_only_texts_that_are_looked_for_are_flagged(spark):
    rows = spark.sql("select nullif(id, 0) as doc_id, id % 7 as text_hash, 'text' as text from range(20000)")
    wanted = rows.where("coalesce(doc_id, 0) % 40 = 0")
    found = staging.flagged(rows, ["doc_id", "text_hash"], wanted).where("wanted")
    ids = {r.doc_id for r in found.collect()}
    assert ids >= {None, *range(40, 20000, 40)} and len(ids) < 510
    assert not staging.flagged(rows, ["doc_id"], wanted.limit(0)).where("wanted").count()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_near_lines_share_a_key_and_are_told_apart():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(4, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "c"])
        b = "".join(b)
        for edits in (1, 2, 3):
            near = distance(a, b) <= edits
            assert line_dedup.within_edits(a, b, edits) == near
            if near and min(len(a), len(b)) > edits:
                short, long = sorted((a, b), key=len)
                assert set(line_dedup.segment_keys(short, edits)) & set(line_dedup.probe_keys(long, edits))


def test_near_lines_of_any_length_share_one_of_few_keys():
    rng = random.Random(4)
    for _ in range(3000):
        a = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(40, 300)))
        b = list(a)
        for _ in range(2):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "x"])
        short, long = sorted((a, "".join(b)), key=len)
        assert set(line_dedup.segment_keys(short)) & set(line_dedup.probe_keys(long))
        assert len(set(line_dedup.probe_keys(long))) <= 10
    assert len(set(line_dedup.probe_keys("".join(rng.choice("abcdefgh") for _ in range(250))))) == 5


def test_near_lines_have_a_class_of_characters_in_common():
    rng = random.Random(6)
    letters = "etaoinshrdluEX \t\x05é語🙂"
    for _ in range(2000):
        a = "".join(rng.choice(letters) for _ in range(rng.randint(3, 60)))
        b = list(a)
        for _ in range(2):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", *letters])
        ours, theirs = (line_dedup.class_hashes(line) for line in (a, "".join(b)))
        same, n = [x == y for x, y in zip(ours, theirs, strict=True)], line_dedup.CLASSES
        assert all(any(same[i : i + n]) for i in range(0, len(same), n))


def test_later_lines_go(spark):
    line = "This line of some length stands in several texts."
    rows = [(1, f"First words\n{line}\nyes"), (2, f"yes\n  {line}\nSecond words"), (3, line.replace("several", "severel") + "\nThird words"), (4, None), (5, f"{line}\n{line}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.row.doc_id: (r.kept_text, r.n_removed) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("yes\nSecond words", 1), 3: ("Third words", 1), 4: (None, 0), 5: ("", 2)}


def test_empty_tables(no_documents):
    assert jaccard_join.near_duplicates(no_documents).count() == 0
    assert repeated_spans.drop_repeated_spans(no_documents).count() == 0
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0
