"""Raw feed parsing checked against Python's csv module over the same lines."""

import csv
import os
import re

import pyarrow.parquet as pq
import pytest

from pyrocell.schemas import FEED_COLUMNS
from pyrocell.sources.feed_csv import parse_feed_files, parse_feed_lines

NUMERIC = {n for n, t in FEED_COLUMNS if t.typeName() in ("double", "long")}
DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INT = re.compile(r"^[+-]?\d+$")


def brute_force(lines):
    """(rows, rejects) per the feed rules, line by line in plain Python."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line[:-1] if line.endswith("\r") else line
    rows, rejects = {}, {}
    for f, numbered in by_file.items():
        if 1 not in numbered:
            continue
        header = next(csv.reader([numbered[1]]))
        for n, line in numbered.items():
            if n == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                rejects[(f, n)] = "field_count"
                continue
            values = dict(zip(header, fields))
            bad = False
            for name, dtype in FEED_COLUMNS:
                v = values.get(name)
                if name in NUMERIC and v not in (None, ""):
                    if not (INT if dtype.typeName() == "long" else DEC).match(v):
                        bad = True
            if bad:
                rejects[(f, n)] = "bad_number"
                continue
            out = []
            for name, dtype in FEED_COLUMNS:
                v = values.get(name)
                v = None if v in (None, "") else v
                if v is not None and name in NUMERIC:
                    v = int(v) if dtype.typeName() == "long" else float(v)
                out.append(v)
            rows[(f, n)] = tuple(out)
    return rows, rejects


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_parse_matches_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    path = os.path.join(folder, "feed_lines.parquet")
    t = pq.read_table(path).to_pylist()
    lines = [(r["file"], r["line_no"], r["line"]) for r in t]
    want_rows, want_rejects = brute_force(lines)
    rows, rejects = parse_feed_lines(spark.read.parquet(path))
    got_rows = {(r["file"], r["line_no"]): tuple(r[n] for n, _ in FEED_COLUMNS) for r in rows.collect()}
    got_rejects = {(r["file"], r["line_no"]): r["reason"] for r in rejects.collect()}
    assert got_rows == want_rows
    assert got_rejects == want_rejects


def test_quoted_fields_and_reordered_headers(spark):
    # Feed files made up for the test: two header orders, an extra column, a quoted comma,
    # a carriage return, an empty line, a repeated header and a short line.
    files = [
        ("a.csv", "latitude,longitude,frp,satellite,acq_time\r\n1.5,2.5,3.0,\"N20, reprocessed\",0841\r\n\r\n"
                  "latitude,longitude,frp,satellite,acq_time\r\n1.0,2.0\r\n"),
        ("b.csv", "frp,extra,acq_time,longitude,latitude\n,x,17,-3.25,4.75\n"),
    ]
    df = spark.createDataFrame(files, "file string, value string")
    rows, rejects = parse_feed_files(df)
    got = {(r["file"], r["line_no"]): (r["latitude"], r["longitude"], r["frp"], r["satellite"], r["acq_time"])
           for r in rows.collect()}
    assert got == {("a.csv", 2): (1.5, 2.5, 3.0, "N20, reprocessed", 841), ("b.csv", 2): (4.75, -3.25, None, None, 17)}
    assert {(r["file"], r["line_no"]): r["reason"] for r in rejects.collect()} == {
        ("a.csv", 4): "bad_number", ("a.csv", 5): "field_count"}


def test_feed_urls_source_one_task_per_url(spark, tmp_path):
    from pyrocell.sources.feed_urls import read_feed_urls
    # Feed files made up for the test, served as file:// URLs.
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("latitude,longitude,frp\n1.0,2.0,3.0\n")
    b.write_text("frp,latitude,longitude\n4.0,5.0,6.0\n7.0,8.0\n")
    lines = read_feed_urls(spark, [a.as_uri(), b.as_uri()])
    assert lines.rdd.getNumPartitions() == 2
    rows, rejects = parse_feed_lines(lines)
    assert sorted((r["latitude"], r["frp"]) for r in rows.collect()) == [(1.0, 3.0), (5.0, 4.0)]
    assert [r["reason"] for r in rejects.collect()] == ["field_count"]
