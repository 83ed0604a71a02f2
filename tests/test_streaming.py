"""Streaming jobs: restarts, reruns, and results checked against plain-Python readings."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pyrocell.schemas import (
    FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC, TOPIC_MESSAGES, WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC,
)
from pyrocell.session import fresh_dir
from pyrocell.streaming import analytics, feed, topics
from pyrocell.plans.live import fire_messages_of, latest_fetch
from tests.conftest import rows_of
from tests.reference_decode import decode, load, parse_time, round_half_away, usable


def _messages(spark, start, n):
    # Fire messages made up for the test; every seventh payload is truncated JSON.
    rows = []
    for i in range(start, start + n):
        body = json.dumps({"latitude": 10 + i / 1000, "longitude": 20.0, "frp": str(i / 10), "confidence": "n",
                           "ingestion_time": "2024-07-01T00:00:00.000000+00:00"})
        if i % 7 == 0:
            body = body[:25]
        rows.append((str(i), datetime(2024, 7, 1, 0, 0, 1) + timedelta(seconds=i), bytearray(body.encode())))
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_ingest_restart_adds_each_message_once(spark):
    root = fresh_dir(spark, "t_stream")
    src, table, rejects, ck = f"{root}/topic", f"{root}/table", f"{root}/rejects", f"{root}/_ck"
    _messages(spark, 1, 250).write.mode("append").parquet(src)
    schemas = {}

    def run():
        schemas["good"], schemas["bad"] = topics.ingest_topic(
            spark, src, table, rejects, ck, FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC)

    def counts():
        return (topics.read_batches(spark, table, schemas["good"]).count(),
                topics.read_batches(spark, rejects, schemas["bad"]).count())
    run()
    first = counts()
    assert sum(first) == 250 and first[1] == len([i for i in range(1, 251) if i % 7 == 0])
    run()
    assert counts() == first
    _messages(spark, 251, 10).write.mode("append").parquet(src)
    run()
    assert sum(counts()) == 260


def test_tables_stored_as_folders_of_files(spark):
    # Weather messages made up for the test: three readings of one cell and one of another.
    root = fresh_dir(spark, "t_folders")
    rows = []
    for i, (lat, minute, temperature) in enumerate([(10.001, 1, 20.5), (10.002, 3, 21.5), (10.003, 2, 22.5), (11.0, 1, 23.5)]):
        body = {"latitude": lat, "longitude": 20.0, "temperature": temperature, "ingestion_time": f"2024-07-01T00:0{minute}:00.000000+00:00"}
        rows.append((str(i), datetime(2024, 7, 1, 1, minute), bytearray(json.dumps(body).encode())))
    spark.createDataFrame(rows, TOPIC_MESSAGES).repartition(3).write.parquet(f"{root}/weather_messages.parquet")
    _messages(spark, 1, 20).repartition(3).write.parquet(f"{root}/fire_messages.parquet")
    newest = analytics.stream_latest_weather_per_cell(spark, root)
    assert sorted((r.lat_round, r.message_id, r.temperature) for r in newest.collect()) == [(10.0, "1", 21.5), (11.0, "3", 23.5)]
    assert topics.stream_dedup_messages(spark, root).count() == 20


def _reference_ingest(folder, table, fields, numeric):
    good, bad = [], []
    for r in load(folder, table):
        rec, reason = decode(r["data"], fields, numeric)
        if rec is None:
            bad.append((r["message_id"], reason))
        else:
            good.append(tuple(rec[f] for f in fields))
    return good, bad


def test_stream_ingest_matches_python_decoding(spark, sf001):
    for job, table, fields, numeric in [
            (topics.stream_ingest_fires, "fire_messages", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC),
            (topics.stream_ingest_weather, "weather_messages", WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC)]:
        good, _ = _reference_ingest(sf001, table, fields, numeric)
        got = job(spark, sf001)
        assert got.columns == fields
        assert rows_of(got.collect()) == rows_of(good)


def test_message_rejects_match_python_decoding(spark, sf001):
    want = []
    for topic, table, fields, numeric in [("fire", "fire_messages", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC),
                                          ("weather", "weather_messages", WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC)]:
        want += [(topic, mid, reason) for mid, reason in _reference_ingest(sf001, table, fields, numeric)[1]]
    got = topics.message_rejects(spark, sf001).select("topic", "message_id", "reason").collect()
    assert rows_of(got) == rows_of(want)


def test_dedup_keeps_one_row_per_id(spark, sf001):
    got = topics.stream_dedup_messages(spark, sf001)
    ids = {r["message_id"] for r in load(sf001, "fire_messages")}
    assert got.count() == len(ids) == got.select("message_id").distinct().count()


def _good_distinct(folder, table, fields, numeric):
    seen, out = set(), []
    for r in load(folder, table):
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        rec, _ = decode(r["data"], fields, numeric)
        if rec is not None:
            rec["message_id"], rec["publish_time"] = r["message_id"], r["publish_time"]
            out.append(rec)
    return out


def test_cell_window_counts_match_python(spark, sf001):
    acc = defaultdict(lambda: [0, None])
    for rec in _good_distinct(sf001, "fire_messages", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC):
        t = parse_time(rec["ingestion_time"])
        if t is None or not usable(rec["latitude"]) or not usable(rec["longitude"]):
            continue
        key = (t.replace(minute=0, second=0, microsecond=0), round_half_away(rec["latitude"]),
               round_half_away(rec["longitude"]))
        acc[key][0] += 1
        if usable(rec["frp"]):
            acc[key][1] = (acc[key][1] or 0.0) + rec["frp"]
    want = [k + tuple(v) for k, v in acc.items()]
    got = analytics.stream_cell_window_counts(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_latest_weather_per_cell_matches_python(spark, sf001):
    best = {}
    for r in load(sf001, "weather_messages"):
        rec, _ = decode(r["data"], WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC)
        if rec is None:
            continue
        t = parse_time(rec["ingestion_time"])
        if t is None or not usable(rec["latitude"]) or not usable(rec["longitude"]):
            continue
        cell = (round_half_away(rec["latitude"]), round_half_away(rec["longitude"]))
        cand = (t, r["message_id"], rec["temperature"], rec["humidity"], rec["wind_speed"], rec["pressure"])
        if cell not in best or cand[:2] > best[cell][:2]:
            best[cell] = cand
    want = [c + v for c, v in best.items()]
    got = analytics.stream_latest_weather_per_cell(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_fire_weather_join_matches_brute_force(spark, sf001):
    fires = [f for f in _good_distinct(sf001, "fire_messages", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC)]
    weather = [w for w in _good_distinct(sf001, "weather_messages", WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC)]
    def ok(m):
        m["t"] = parse_time(m["ingestion_time"])
        return m["t"] is not None and usable(m["latitude"]) and usable(m["longitude"])
    fires, weather = [f for f in fires if ok(f)], [w for w in weather if ok(w)]
    by_point = defaultdict(list)
    for w in weather:
        by_point[(w["latitude"], w["longitude"])].append(w)
    want = []
    for f in fires:
        matches = [w for w in by_point[(f["latitude"], f["longitude"])] if f["t"] <= w["t"] <= f["t"] + timedelta(minutes=10)]
        for w in matches or [None]:
            want.append((f["message_id"], None if w is None else w["message_id"], f["latitude"], f["longitude"], f["t"],
                         f["frp"], *(None if w is None else w[c] for c in ["temperature", "humidity", "wind_speed", "pressure"])))
    got = analytics.stream_fire_weather_join(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_late_messages_match_python(spark, sf001):
    acc = {}
    for topic, table in [("fire", "fire_messages"), ("weather", "weather_messages")]:
        seen = set()
        for r in load(sf001, table):
            if r["message_id"] in seen:
                continue
            seen.add(r["message_id"])
            try:
                obj = json.loads(r["data"].decode("utf-8"))
                t = parse_time(obj.get("ingestion_time") if isinstance(obj, dict) else None)
            except (UnicodeDecodeError, ValueError):
                t = None
            pub = r["publish_time"].replace(tzinfo=None)
            key = (topic, pub.replace(minute=0, second=0, microsecond=0))
            a = acc.setdefault(key, [0, 0, None])
            a[0] += 1
            if t is not None:
                exact = pub - t
                lag = math.floor(exact.total_seconds())
                a[1] += exact > timedelta(hours=1)
                a[2] = lag if a[2] is None else max(a[2], lag)
    want = [k + tuple(v) for k, v in acc.items()]
    got = analytics.stream_late_messages(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_alerts_are_first_sightings(spark, sf001):
    from pyrocell.operators.identity import IDENTITY, detection_history
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    want = detection_history(fires).select(*IDENTITY, "first_snapshot", "first_source_row", "first_frp",
                                           "first_confidence").collect()
    got = feed.stream_new_detection_alerts(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_publish_detections_once(spark, sf001):
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    got = feed.stream_publish_detections(spark, sf001)
    assert rows_of(got.collect()) == rows_of(fire_messages_of(fires).collect())


def test_feed_file_stream_picks_up_new_files(spark):
    import os
    from pyrocell.session import local_path
    root = fresh_dir(spark, "t_feed_files")
    incoming = local_path(f"{root}/incoming")
    os.makedirs(incoming)
    # Feed files made up for the test.
    with open(os.path.join(incoming, "fires_1.csv"), "w") as fh:
        fh.write("latitude,longitude,frp\n1.0,2.0,3.0\n1.5,x,2\n")
    run = lambda: feed.ingest_feed_files(spark, f"{root}/incoming", f"{root}/table", f"{root}/rejects", f"{root}/_ck")
    run()
    assert spark.read.parquet(f"{root}/table").count() == 1
    assert spark.read.parquet(f"{root}/rejects").first()["reason"] == "bad_number"
    run()
    assert spark.read.parquet(f"{root}/table").count() == 1
    with open(os.path.join(incoming, "fires_2.csv"), "w") as fh:
        fh.write("frp,latitude,longitude\n9.0,-1.0,-2.0\n")
    run()
    rows = {(r["file"], r["latitude"], r["frp"]) for r in spark.read.parquet(f"{root}/table").collect()}
    assert rows == {("fires_1.csv", 1.0, 3.0), ("fires_2.csv", -1.0, 9.0)}


def test_enrich_fires_matches_python(spark, sf001):
    import pyarrow.parquet as pq
    w = pq.read_table(f"{sf001}/weather_readings.parquet").to_pylist()
    newest = max(r["snapshot"] for r in w)
    cells = defaultdict(set)
    for r in w:
        if r["snapshot"] == newest and usable(r["latitude"]) and usable(r["longitude"]):
            cells[(round_half_away(r["latitude"]), round_half_away(r["longitude"]))].add(
                (r["temperature"], r["humidity"], r["wind_speed"], r["pressure"]))
    want = []
    for f in _good_distinct(sf001, "fire_messages", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC):
        if not (usable(f["latitude"]) and usable(f["longitude"])):
            continue
        cell = (round_half_away(f["latitude"]), round_half_away(f["longitude"]))
        for reading in cells.get(cell) or [(None, None, None, None)]:
            want.append((f["message_id"], *cell, f["frp"], *reading))
    assert rows_of(analytics.stream_enrich_fires(spark, sf001).collect()) == rows_of(want)


def test_dedup_across_restart(spark):
    root = fresh_dir(spark, "t_dedup")
    src, table, ck = f"{root}/topic", f"{root}/table", f"{root}/_ck"
    first = _messages(spark, 1, 30)
    first.write.mode("append").parquet(src)
    topics.dedup_topic(spark, src, table, ck)
    # Redelivered copies of ten earlier messages arrive with ten new ones.
    first.where("cast(message_id as int) <= 10").unionByName(_messages(spark, 31, 10)).write.mode("append").parquet(src)
    topics.dedup_topic(spark, src, table, ck)
    got = topics.read_batches(spark, table, TOPIC_MESSAGES)
    assert got.count() == 40 and got.select("message_id").distinct().count() == 40


def test_old_messages_that_come_last_still_count(spark, sf001):
    recorded = spark.read.parquet(f"{sf001}/fire_messages.parquet")
    middle = recorded.selectExpr("timestamp_micros(cast(percentile(unix_micros(publish_time), 0.5) as bigint)) as t").first()["t"]
    root = fresh_dir(spark, "t_order")
    weather = latest_fetch(spark.read.parquet(f"{sf001}/weather_readings.parquet"))
    for part in (recorded.where(F.col("publish_time") >= middle), recorded.where(F.col("publish_time") < middle), recorded.limit(20)):
        part.write.mode("append").parquet(f"{root}/topic")
        topics.dedup_topic(spark, f"{root}/topic", f"{root}/ids", f"{root}/_ids")
        analytics.cell_window_counts(spark, f"{root}/topic", f"{root}/m1", f"{root}/counts", f"{root}/_counts", "*.parquet")
        analytics.enrich_fires(spark, f"{root}/topic", weather, f"{root}/m2", f"{root}/fires", f"{root}/_fires", "*.parquet")
    ids = topics.read_batches(spark, f"{root}/ids", TOPIC_MESSAGES)
    assert rows_of(ids.select("message_id").collect()) == rows_of(recorded.select("message_id").distinct().collect())
    counts = ["window_start", "lat_round", "lon_round", "n_messages"]
    got = analytics.read_cell_window_counts(spark, f"{root}/counts").select(counts)
    assert rows_of(got.collect()) == rows_of(analytics.stream_cell_window_counts(spark, sf001).select(counts).collect())
    got = topics.read_batches(spark, f"{root}/fires", analytics.ENRICHED)
    assert rows_of(got.collect()) == rows_of(analytics.stream_enrich_fires(spark, sf001).collect())
