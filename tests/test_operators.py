"""Operators checked against brute force: components, sketches, sampling, lookup, merges."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pyrocell.operators.components import connected_components
from pyrocell.operators.identity import current_detections, merge_fetches
from pyrocell.operators.lookup import lookup_with, recorded_answers
from pyrocell.operators.sampling import bernoulli_sample
from pyrocell.plans import detections, events
from pyrocell.session import fresh_dir
from pyrocell.sinks.writes import read_served
from pyrocell.sources.snapshots import list_snapshots
from tests.conftest import rows_of
from tests.reference_decode import round_half_away


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(0, 400, 2))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(i, i + 2) for i in range(1000, 1200, 2)]          # a long chain
    nodes += list(range(1000, 1202, 2))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r["node"]: r["component"] for r in got.collect()} == union_find(nodes, edges)


def _cells_by_python(merged_rows):
    nodes = set()
    for r in merged_rows:
        if r["acq_date"] is not None:
            nodes.add((r["acq_date"], round(round_half_away(r["latitude"]) * 100), round(round_half_away(r["longitude"]) * 100)))
    return nodes


def test_event_clusters_match_union_find(spark, sf001):
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    merged = current_detections(fires).collect()
    nodes = _cells_by_python(merged)
    edges = [(a, b) for a in nodes for b in [(a[0], a[1] + da, a[2] + do) for da in (-1, 0, 1) for do in (-1, 0, 1)]
             if b in nodes and b != a]
    order = {n: i for i, n in enumerate(sorted(nodes, key=lambda n: (n[0], n[1], n[2])))}
    comp = union_find(list(order.values()), [(order[a], order[b]) for a, b in edges])
    by_index = {i: n for n, i in order.items()}
    size = defaultdict(int)
    for n in order.values():
        size[comp[n]] += 1
    want = [(n[0], n[1] / 100, n[2] / 100, by_index[comp[i]][1] / 100, by_index[comp[i]][2] / 100, size[comp[i]])
            for n, i in order.items()]
    got = events.fire_event_clusters(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_event_tracks_link_consecutive_days(spark):
    from datetime import datetime
    # Detections made up for the test: one cell burning on three days, a diagonal neighbour on
    # day four, and an unrelated cell.
    rows = [(38.47, -120.23, "2024-07-01"), (38.47, -120.23, "2024-07-02"), (38.48, -120.22, "2024-07-03"),
            (38.49, -120.21, "2024-07-04"), (10.0, 10.0, "2024-07-02")]
    df = spark.createDataFrame([(i, "S1", lat, lon, d, 100, "N20", 1.0, datetime(2024, 7, 5)) for i, (lat, lon, d) in enumerate(rows)],
                               "source_row long, snapshot string, latitude double, longitude double, acq_date string, "
                               "acq_time long, satellite string, frp double, ingestion_time timestamp")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                          [("bright_ti4", "double"), ("bright_ti5", "double"), ("confidence", "string"),
                           ("daynight", "string"), ("version", "string")]])
    tracks = {(r["acq_date"], r["lat_round"]): (r["track_date"], r["track_lat"], r["n_days"])
              for r in events.event_tracks_of(current_detections(df)).collect()}
    assert tracks[("2024-07-04", 38.49)] == ("2024-07-01", 38.47, 4)
    assert tracks[("2024-07-02", 10.0)] == ("2024-07-02", 10.0, 1)


def test_approximations_within_bounds(spark, sf001):
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    merged = current_detections(fires)
    exact_cells = {r[0]: r[1] for r in fires.where(
        "latitude between -90 and 90 and longitude between -180 and 180 and not isnan(latitude) and not isnan(longitude) "
        "and acq_date is not null").groupBy("acq_date").agg(
        F.countDistinct(F.round("latitude", 2), F.round("longitude", 2))).collect()}
    approx = {r[0]: r[1] for r in detections.approx_distinct_cells_daily_of(fires).collect()}
    assert set(approx) == set(exact_cells)
    assert all(abs(approx[d] - exact_cells[d]) <= 0.05 * exact_cells[d] for d in approx)
    frp = defaultdict(list)
    for r in merged.where("frp is not null and not isnan(frp) and acq_date is not null").select("acq_date", "frp").collect():
        frp[r[0]].append(r[1])
    for r in detections.approx_frp_quantiles_of(merged).collect():
        vals = sorted(frp[r["acq_date"]])
        n = len(vals)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            exact_pos = -(-int(q * n * 1e9) // int(1e9))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9
    hot = {(r[0], r[1]): r[2] for r in detections.approx_hot_cells_of(merged).collect()}
    counts = {(r[0], r[1]): r[2] for r in detections.cell_counts_of(merged).collect()}
    n = sum(counts.values())
    assert all(c < 0.01 * n or cell in hot for cell, c in counts.items())
    assert all(counts[cell] >= 0.005 * n and abs(v - counts[cell]) <= 0.005 * n for cell, v in hot.items())


def test_sample_is_reproducible_subset(spark, sf001):
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    n = fires.count()
    a = {r[0] for r in bernoulli_sample(fires, 0.01, 11, ["source_row"]).select("source_row").collect()}
    b = {r[0] for r in bernoulli_sample(fires.repartition(7), 0.01, 11, ["source_row"]).select("source_row").collect()}
    assert a == b
    assert abs(len(a) - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5


def test_lookup_with_fetch_function(spark):
    df = spark.createDataFrame([(1, "https://x.invalid/?lat=1"), (2, "https://x.invalid/?lat=2")], "id long, url string")

    def fetch(url):
        return (200, '{"main": {"temp": 1}}') if url.endswith("1") else (500, None)
    kept = {r["id"]: r["body"] for r in lookup_with(df, fetch, partitions=2, on_error="null").collect()}
    assert kept == {1: '{"main": {"temp": 1}}', 2: None}
    with pytest.raises(Exception):
        lookup_with(df, fetch, on_error="fail").collect()


def test_recorded_answers_pick_newest(spark):
    from datetime import datetime
    rows = [(1, 1.0, 2.0, datetime(2024, 1, 1), 200, "a"), (2, 1.0, 2.0, datetime(2024, 1, 2), 200, "b"),
            (3, 1.0, 2.0, datetime(2024, 1, 2), 200, "c"), (4, 1.0, 2.0, datetime(2024, 1, 3), 500, "d")]
    df = spark.createDataFrame(rows, "response_id long, request_lat double, request_lon double, fetched_at timestamp, "
                                     "status long, body string")
    assert [r["body"] for r in recorded_answers(df).collect()] == ["c"]


def test_incremental_merge_equals_one_pass_and_resumes(spark, sf0001):
    fires = spark.read.parquet(f"{sf0001}/fire_detections.parquet")
    labels = sorted(r[0] for r in fires.select("snapshot").distinct().collect())[:5]
    subset = fires.where(F.col("snapshot").isin(labels))
    target = fresh_dir(spark, "t_merge")
    assert merge_fetches(subset, target, labels[:3]) == labels[:3]
    assert merge_fetches(subset, target, labels[:3]) == []
    assert merge_fetches(subset, target) == labels[3:]
    assert [lb for lb, _ in list_snapshots(spark, target)] == labels
    assert rows_of(read_served(spark, target).collect()) == rows_of(current_detections(subset).collect())


def test_incremental_merge_resumes_after_a_write_that_died(spark, sf0001):
    fires = spark.read.parquet(f"{sf0001}/fire_detections.parquet")
    labels = sorted(r[0] for r in fires.select("snapshot").distinct().collect())[:3]
    subset = fires.where(F.col("snapshot").isin(labels))
    target = fresh_dir(spark, "t_merge_crash")
    assert merge_fetches(subset, target, labels[:1]) == labels[:1]
    # An attempt at the second version that wrote files but died before its completion marker.
    (subset.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{target}/{labels[1]}"))
    assert merge_fetches(subset, target) == labels[1:]
    assert merge_fetches(subset, target) == []
    assert len(list_snapshots(spark, target)) == len(labels)
    assert rows_of(read_served(spark, target).collect()) == rows_of(current_detections(subset).collect())


def test_merging_into_a_stored_table_starts_no_further_jobs(spark, sf0001):
    fires = spark.read.parquet(f"{sf0001}/fire_detections.parquet")
    labels = sorted(r[0] for r in fires.select("snapshot").distinct().collect())[:2]
    target, jobs = fresh_dir(spark, "t_merge_jobs"), []
    for label in labels:
        spark.sparkContext.setJobGroup(f"merge {label}", "merge one fetch")
        assert merge_fetches(fires, target, [label]) == [label]
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge {label}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] == jobs[0] > 0


def test_message_holds_one_json_object(spark):
    from pyrocell.functions.json_codec import decode_messages

    # Made-up payloads: what follows or replaces the one object spoils the message.
    cases = {
        '{"frp": 1}': None, ' {"frp": "2.5"} ': None, '{"frp": NaN}': None, '{"frp": "nan"}': None, "{}": None,
        '{"frp":1}, "x": {"a":2}': "invalid_json", '{"frp":1},{"frp":2}': "invalid_json", '{"frp": Infinity}': "bad_number", '{"frp": -Infinity}': "bad_number",
        '{"frp": 1} x': "invalid_json", '{"frp":1}{"frp":2}': "invalid_json", "{'frp': 1}": "invalid_json", "null": "invalid_json", "": "invalid_json",
        '{"frp": "inf"}': "bad_number", '{"frp": "high"}': "bad_number",
    }
    df = spark.createDataFrame([(text, bytearray(text.encode())) for text in cases], "text string, data binary")
    found = decode_messages(df, "data", ["frp"], ["frp"]).select("text", "m.reject_reason").collect()
    assert {r.text: r.reject_reason for r in found} == cases


def test_message_is_parsed_once_for_its_fields_and_once_as_a_whole(spark):
    from pyrocell.functions.json_codec import decode_messages

    # Made-up payloads: numbers that are plain, quoted, absent, null or none stand side by side.
    cases = {
        '{"frp": 1, "scan": 2.5, "at": "x"}': (1.0, 2.5, "x", None), '{"frp": "1.5", "scan": 2, "at": 7}': (1.5, 2.0, "7", None),
        '{"scan": 2, "at": null}': (None, 2.0, None, None), '{"frp": null, "scan": "3"}': (None, 3.0, None, None),
        '{"frp": "high", "scan": 2, "at": "x"}': (None, 2.0, "x", "bad_number"), '{"frp": 1, "scan": {"a": 1}, "at": "x"}': (1.0, None, "x", "bad_number"),
    }
    df = spark.createDataFrame([(text, bytearray(text.encode())) for text in cases], "text string, data binary").repartition(2)
    decoded = decode_messages(df, "data", ["frp", "scan", "at"], ["frp", "scan"])
    assert {r.text: tuple(r.m) for r in decoded.collect()} == cases
    # The third parse reads numbers as text, for payloads where one is missing.
    plan = decoded.where("m.reject_reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 3 and plan.count("from_json(ArrayType") == 1


def test_feed_number_too_long_for_its_type(spark):
    from pyrocell.sources.feed_csv import parse_feed_lines

    lines = [("f", 1, "latitude,longitude,acq_time"), ("f", 2, "1.5,2.5,12345678901234567890"), ("f", 3, "1.5,2.5,1234")]
    rows, rejects = parse_feed_lines(spark.createDataFrame(lines, "file string, line_no long, line string"))
    assert [r.line_no for r in rows.collect()] == [3]
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(2, "bad_number")]
