"""Allow and block lists for URLs, held as one sorted array of 64-bit digests.

A rule is a host and a path prefix.  It fits every URL on its host or a subdomain whose path
starts with the rule's path.  The rules are laid out in one file: sorted xxhash64 digests of
``host + path``, then the full strings.  Every executor receives the file once and maps it into
memory, so its worker processes share the pages.  A batch of URLs is looked up with one
vectorised binary search; a digest that is found counts only if the stored string is equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pyrocell.session import fresh_dir

BLOCK, ALLOW = "block", "allow"


class Rule(NamedTuple):
    """One entry of a list: ``verdict`` is ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


class RuleFile:
    """Read access to a mapped rule file, as :func:`rule_bytes` lays it out."""

    def __init__(self, data: np.ndarray):
        n, n_lengths = (int(x) for x in data[:16].view("<u8"))
        numbers = data[16 : 16 + 8 * (2 * n + 1 + n_lengths)].view("<u8")
        self.digests, self.starts = numbers[:n], numbers[n : 2 * n + 1]
        self.path_lengths = numbers[2 * n + 1 :].tolist()
        rest = data[16 + 8 * len(numbers) :]
        self.blocks, self.text = rest[:n], rest[n:]

    def find(self, keys: list[str]) -> list[int]:
        """The rule number of each key, or -1."""
        raw = [k.encode() for k in keys]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, raw), np.uint64, len(raw))
        first = np.searchsorted(self.digests, wanted)
        found = np.full(len(raw), -1)
        if len(self.digests):
            hits = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == wanted)
            for i in hits.tolist():
                at = int(first[i])
                while at < len(self.digests) and self.digests[at] == wanted[i]:
                    if self.text[int(self.starts[at]) : int(self.starts[at + 1])].tobytes() == raw[i]:
                        found[i] = at
                        break
                    at += 1
        return found.tolist()


def rule_bytes(rules: Iterable[Rule]) -> bytes:
    """The rule file: counts, sorted digests, string starts, path lengths, verdicts, strings.

    Of two rules with the same host and path, the later one counts.
    """
    verdicts = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {rule.verdict!r}")
        if not rule.path.startswith("/"):
            raise ValueError(f"the path of a rule starts with a slash: {rule.path!r}")
        verdicts[rule.host.lower(), rule.path] = rule.verdict
    entries = sorted((xxhash.xxh64_intdigest(h + p), (h + p).encode(), v == BLOCK) for (h, p), v in verdicts.items())
    lengths = sorted({len(p) for _, p in verdicts})
    starts = np.cumsum([0, *(len(e[1]) for e in entries)])
    numbers = np.array([len(entries), len(lengths), *(e[0] for e in entries), *starts.tolist(), *lengths], "<u8")
    return numbers.tobytes() + bytes(e[2] for e in entries) + b"".join(e[1] for e in entries)


def publish_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the rule file to the shared folder, have Spark hand it to every executor, and
    return the name under which tasks find it."""
    folder = fresh_dir(spark, "url-rules")
    name = folder.rpartition("/")[2] + ".bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(rule_bytes(rules)))
    finally:
        out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def candidates(host: str, path: str, path_lengths: list[int]) -> list[tuple[str, int]]:
    """Every ``host + path`` string of a rule that could fit, with its host's length."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [(h + path[:n], len(h)) for h in hosts if h for n in path_lengths if n <= len(path)]


def judge(rules: RuleFile, hosts: list[str], paths: list[str]) -> pd.DataFrame:
    """The longest fitting rule of each URL (the longer host on a tie) and its verdict."""
    keys, owner, rank = [], [], []
    for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        for key, host_length in candidates(host, path, rules.path_lengths):
            keys.append(key)
            owner.append(i)
            rank.append((len(key), host_length))
    best: dict[int, tuple] = {}
    for key, i, r, at in zip(keys, owner, rank, rules.find(keys), strict=True):
        if at >= 0 and (i not in best or r > best[i][0]):
            best[i] = (r, key, BLOCK if rules.blocks[at] else ALLOW)
    picked = [best.get(i, (None, None, ALLOW)) for i in range(len(hosts))]
    return pd.DataFrame({"rule": pd.Series([p[1] for p in picked], dtype=object), "verdict": [p[2] for p in picked]})


def filter_urls(pages: DataFrame, rules: Iterable[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, the rule that decided (null if none), verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; the path follows, up to ``?`` or ``#``.  A null URL, or one without ``://``, has
    neither.  A URL that no rule fits is allowed.  Repeated rows are judged alike; columns other
    than the two named are ignored.
    """
    name = publish_rules(pages.sparkSession, rules)

    @pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        mapped = RuleFile(np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r"))
        for hosts, paths in batches:
            yield judge(mapped, hosts.tolist(), paths.tolist())

    url = F.coalesce(F.col(url_column), F.lit(""))
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(F.col(id_column), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    judged = parts.withColumn("judged", verdicts("host", "path"))
    return judged.select(id_column, "host", "path", "judged.rule", "judged.verdict")
