"""Detections across fetches: the keyed current table, arrivals, latency, activity and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pyrocell.functions.dates import acquired_at
from pyrocell.functions.sql_text import portable_nan_checks
from pyrocell.functions.grid import grid_cell, is_missing, round_half_away, valid_point
from pyrocell.operators.cleaning import CELL, clean_fires
from pyrocell.operators.dedup import greatest_row_per_key
from pyrocell.operators.identity import IDENTITY, MERGED_COLUMNS, detection_history, merge_fetches
from pyrocell.operators.sampling import bernoulli_sample
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import read_served
from pyrocell.sources.snapshots import labels_ranked
from pyrocell.sources.tables import read_table
from pyrocell.plans.live import latest_fetch


def _fires(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "fire_detections")


# --- transforms -------------------------------------------------------------------------------

def merged_detections_of(fires: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per detection identity with the values of its newest fetch (see ``identity``).

    ``values`` narrows the carried value columns to those a caller uses, so the scan and the
    shuffle carry nothing else.
    """
    if values is None:
        return detection_history(fires).select(*MERGED_COLUMNS)
    return detection_history(fires, values).select(*IDENTITY, *values)


NEW_DETECTION_VALUES = ["bright_ti4", "frp", "confidence", "daynight"]


def new_detections_of(fires: DataFrame, newest: str, previous: str | None) -> DataFrame:
    """Identities of label ``newest`` absent from label ``previous`` (null-safe identity match)."""
    valid = fires.where(valid_point())
    cur = valid.where(F.col("snapshot") == newest)
    if previous is not None:
        prev = valid.where(F.col("snapshot") == previous).select(*IDENTITY).distinct()
        cond = [cur[c].eqNullSafe(prev[c]) for c in IDENTITY]
        cur = cur.join(prev, cond, "left_anti")
    latest = greatest_row_per_key(cur, IDENTITY, ["source_row"], NEW_DETECTION_VALUES)
    return latest.select(*IDENTITY, *NEW_DETECTION_VALUES, "source_row")


def persistence_of(fires: DataFrame) -> DataFrame:
    """Per identity: fetches holding it, first sighting and minutes from acquisition to arrival."""
    h = detection_history(fires)
    acquired = acquired_at("acq_date", "acq_time")
    delay = F.floor((F.unix_micros("first_seen") - F.unix_micros("acquired")) / F.lit(60_000_000)).cast("long")
    return (h.select(*IDENTITY, "n_fetches", "first_snapshot", "last_snapshot", "first_seen",
                     acquired.alias("acquired"))
            .withColumn("delay_minutes", delay))


LATE_MINUTES = 360


def latency_daily_of(persistence: DataFrame) -> DataFrame:
    return (persistence.where(F.col("delay_minutes").isNotNull())
            .groupBy("acq_date")
            .agg(F.count(F.lit(1)).alias("n_detections"),
                 F.count(F.when(F.col("delay_minutes") > LATE_MINUTES, 1)).alias("n_late"),
                 F.max("delay_minutes").alias("max_delay_minutes")))


def cell_daily_activity_of(merged: DataFrame) -> DataFrame:
    """Activity per cell and acquisition day, each identity counted once (partial aggregation
    absorbs a hot cell before the shuffle)."""
    return (merged.select(*grid_cell("latitude", "longitude"), "acq_date", "frp", "bright_ti4", "daynight")
            .groupBy(*CELL, "acq_date")
            .agg(F.count(F.lit(1)).alias("n_detections"), F.sum("frp").alias("total_frp"),
                 F.max("bright_ti4").alias("max_bright_ti4"),
                 F.avg(F.when(F.col("daynight") == "N", 1.0).otherwise(0.0)).alias("night_share")))


def cell_counts_of(merged: DataFrame) -> DataFrame:
    return (merged.select(*grid_cell("latitude", "longitude"))
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_detections")))


HOT_CELLS = 20


def hot_cells_top_k_of(merged: DataFrame, k: int = HOT_CELLS) -> DataFrame:
    """The ``k`` cells with most identities; a top-k that keeps k rows per task before merging."""
    order = [F.col("n_detections").desc(), F.col("lat_round").asc(), F.col("lon_round").asc()]
    top = cell_counts_of(merged).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *CELL, "n_detections")


def daynight_confidence_of(merged: DataFrame) -> DataFrame:
    return (merged.groupBy("acq_date", "daynight", "confidence")
            .agg(F.count(F.lit(1)).alias("n_detections"), F.avg("frp").alias("mean_frp")))


def fires_near_history_of(newest_fires: DataFrame, archive: DataFrame) -> DataFrame:
    """Newest clean detections in 0.1-degree cells with archived fires, with the cell's history."""
    key = ["latitude", "longitude", "acq_date", "acq_time"]
    live = clean_fires(newest_fires).select(*key, "frp")
    live = greatest_row_per_key(live.withColumn("_has_frp", F.col("frp").isNotNull()),
                                key, ["_has_frp", "frp"], []).drop("_has_frp")
    live = live.select(*key, "frp", round_half_away("latitude", 1).alias("_clat"),
                       round_half_away("longitude", 1).alias("_clon"))
    arch = archive.where(valid_point("LATITUDE", "LONGITUDE")).select(
        round_half_away("LATITUDE", 1).alias("_clat"), round_half_away("LONGITUDE", 1).alias("_clon"),
        "FOD_ID", F.when(~F.isnan("FIRE_SIZE"), F.col("FIRE_SIZE")).alias("_size"))
    per_id = arch.where(F.col("FOD_ID").isNotNull()).groupBy("_clat", "_clon", "FOD_ID").agg(F.max("_size").alias("_size"))
    unnamed = arch.where(F.col("FOD_ID").isNull())
    per_cell = (per_id.select("_clat", "_clon", "_size").unionByName(unnamed.select("_clat", "_clon", "_size"))
                .groupBy("_clat", "_clon")
                .agg(F.count(F.lit(1)).alias("n_archive_fires"), F.max("_size").alias("max_fire_size")))
    return live.join(per_cell, ["_clat", "_clon"], "inner").select(*key, "frp", "n_archive_fires", "max_fire_size")


def approx_distinct_cells_daily_of(fires: DataFrame) -> DataFrame:
    """Approximate distinct cells per acquisition day (HyperLogLog++ over a cell hash)."""
    cell_hash = F.xxhash64(round_half_away("latitude") + F.lit(0.0), round_half_away("longitude") + F.lit(0.0))
    return (fires.where(valid_point() & F.col("acq_date").isNotNull())
            .groupBy("acq_date")
            .agg(F.approx_count_distinct(cell_hash, rsd=0.01).cast("double").alias("n_cells")))


def approx_frp_quantiles_of(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of frp per day; rank error at most n / accuracy."""
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    return (merged.where(~is_missing("frp") & F.col("acq_date").isNotNull())
            .groupBy("acq_date").agg(q.alias("_q"))
            .select("acq_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


HOT_SHARE = 0.01


def approx_hot_cells_of(merged: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Cells holding at least ``share`` of all identities.

    Counts per cell come from one grouped count, combined per task before the shuffle; the
    total is a single number taken from an aggregate over those counts and applied as a literal.
    """
    counts = cell_counts_of(merged)
    n = counts.agg(F.sum("n_detections")).first()[0] or 0
    return (counts.where(F.col("n_detections") >= F.lit(share * n))
            .select(*CELL, F.col("n_detections").cast("double").alias("n_detections"),
                    (F.col("n_detections") / F.lit(float(n) if n else None)).alias("share")))


# --- jobs ----------------------------------------------------------------------------------------

def merge_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every fetch, in label order, into a keyed current-detections table; returns the table.

    One new table version per fetch (named by its label), so a rerun merges nothing and a stopped
    run resumes at the next unmerged label.  Jobs that only need the final rows use
    ``merged_detections_of``, which computes the same table in one pass.
    """
    fires = _fires(spark, folder)
    target = fresh_dir(spark, "current_detections")
    if not merge_fetches(fires, target):
        return merged_detections_of(fires)
    return read_served(spark, target)


def new_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detections of the newest fetch that the previous fetch did not return."""
    fires = _fires(spark, folder)
    labels = labels_ranked(fires, 2)
    if not labels:
        raise FileNotFoundError("no snapshot: the detection table is empty")
    return new_detections_of(fires, labels[0], labels[1] if len(labels) > 1 else None)


def detection_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fetch of every detection and how late it first arrived."""
    return persistence_of(_fires(spark, folder))


def feed_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per acquisition day, detections that arrived and how many arrived over six hours late."""
    return latency_daily_of(persistence_of(_fires(spark, folder)))


def cell_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per grid cell and day, each detection counted once across fetches."""
    return cell_daily_activity_of(merged_detections_of(_fires(spark, folder), ["frp", "bright_ti4", "daynight"]))


def hot_cells_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 grid cells with most distinct detections."""
    return hot_cells_top_k_of(merged_detections_of(_fires(spark, folder), []))


def daynight_confidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Detections and mean fire power per day, day/night flag and confidence."""
    return daynight_confidence_of(merged_detections_of(_fires(spark, folder), ["daynight", "confidence", "frp"]))


def fires_near_history(spark: SparkSession, folder: str) -> DataFrame:
    """Newest detections in 0.1-degree cells where archived fires burned."""
    fires = _fires(spark, folder)
    archive = read_table(spark, folder, "fire_archive")
    return fires_near_history_of(latest_fetch(fires), archive)


def approx_distinct_cells_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of burning cells per day."""
    return approx_distinct_cells_daily_of(_fires(spark, folder))


def approx_frp_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median, p90 and p99 of fire power over distinct detections."""
    return approx_frp_quantiles_of(merged_detections_of(_fires(spark, folder), ["frp"]))


def approx_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with at least 1% of all distinct detections."""
    return approx_hot_cells_of(merged_detections_of(_fires(spark, folder), []))


SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 20240701


def sample_detections(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of detection rows."""
    return bernoulli_sample(_fires(spark, folder), fraction, seed, ["source_row"])


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

_VALID_FIRE_SQL = ("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
                   "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
_ID_SQL = "latitude, longitude, acq_date, acq_time, satellite"
_ID_JOIN_SQL = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in IDENTITY)
_CELL2_SQL = ("CAST(round(TRY_CAST(latitude AS DECIMAL(18,8)), 2) AS DOUBLE) AS lat_round, "
              "CAST(round(TRY_CAST(longitude AS DECIMAL(18,8)), 2) AS DOUBLE) AS lon_round")

MERGE_DETECTIONS_SQL = f"""
WITH v AS (SELECT * FROM fire_detections WHERE {_VALID_FIRE_SQL}),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_ID_SQL} ORDER BY snapshot DESC, source_row DESC) AS _rn
                     FROM v) WHERE _rn = 1),
b AS (SELECT {_ID_SQL}, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
             count(DISTINCT snapshot) AS n_fetches FROM v GROUP BY ALL)
SELECT a.latitude, a.longitude, a.acq_date, a.acq_time, a.satellite, bright_ti4, bright_ti5, frp, confidence,
       daynight, version, first_snapshot, last_snapshot, n_fetches
FROM a JOIN b ON {_ID_JOIN_SQL}
"""

CELL_DAILY_ACTIVITY_SQL = f"""
SELECT lat_round, lon_round, acq_date, count(*) AS n_detections, sum(frp) AS total_frp,
       max(bright_ti4) AS max_bright_ti4, avg(CASE WHEN daynight = 'N' THEN 1.0 ELSE 0.0 END) AS night_share
FROM (SELECT {_CELL2_SQL}, * FROM ({MERGE_DETECTIONS_SQL})) GROUP BY lat_round, lon_round, acq_date
"""

HOT_CELLS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_detections DESC, lat_round, lon_round) AS INTEGER) AS rank,
       lat_round, lon_round, n_detections
FROM (SELECT lat_round, lon_round, count(*) AS n_detections
      FROM (SELECT {_CELL2_SQL} FROM ({MERGE_DETECTIONS_SQL})) GROUP BY lat_round, lon_round)
ORDER BY rank LIMIT 20
"""

DAYNIGHT_CONFIDENCE_SUMMARY_SQL = f"""
SELECT acq_date, daynight, confidence, count(*) AS n_detections, avg(frp) AS mean_frp
FROM ({MERGE_DETECTIONS_SQL}) GROUP BY acq_date, daynight, confidence
"""

DETECTION_PERSISTENCE_SQL = f"""
WITH v AS (SELECT * FROM fire_detections WHERE {_VALID_FIRE_SQL}),
g AS (SELECT {_ID_SQL}, count(DISTINCT snapshot) AS n_fetches, min(snapshot) AS first_snapshot,
             max(snapshot) AS last_snapshot, min(ingestion_time) AS first_seen FROM v GROUP BY ALL),
t AS (SELECT *, CASE WHEN TRY_CAST(acq_date AS DATE) IS NOT NULL AND acq_time >= 0 AND acq_time // 100 < 24
                          AND acq_time % 100 < 60
                     THEN CAST(CAST(TRY_CAST(acq_date AS DATE) AS VARCHAR) || ' 00:00:00+00:00' AS TIMESTAMPTZ)
                          + to_minutes(CAST((acq_time // 100) * 60 + acq_time % 100 AS BIGINT))
                END AS acquired FROM g)
SELECT {_ID_SQL}, n_fetches, first_snapshot, last_snapshot, first_seen, acquired,
       CAST(floor((epoch_us(first_seen) - epoch_us(acquired)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM t
"""

FEED_LATENCY_DAILY_SQL = f"""
SELECT acq_date, count(*) AS n_detections, count(*) FILTER (WHERE delay_minutes > 360) AS n_late,
       max(delay_minutes) AS max_delay_minutes
FROM ({DETECTION_PERSISTENCE_SQL}) WHERE delay_minutes IS NOT NULL GROUP BY acq_date
"""

NEW_DETECTIONS_SQL = f"""
WITH labels AS (SELECT DISTINCT snapshot FROM fire_detections ORDER BY snapshot DESC LIMIT 2),
l1 AS (SELECT max(snapshot) AS s FROM labels), l2 AS (SELECT min(snapshot) AS s FROM labels
                                                     WHERE (SELECT count(*) FROM labels) = 2),
a AS (SELECT * FROM fire_detections WHERE {_VALID_FIRE_SQL} AND snapshot = (SELECT s FROM l1)),
b AS (SELECT * FROM fire_detections WHERE {_VALID_FIRE_SQL} AND snapshot = (SELECT s FROM l2)),
n AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_ID_JOIN_SQL}))
SELECT {_ID_SQL}, bright_ti4, frp, confidence, daynight, source_row
FROM (SELECT *, row_number() OVER (PARTITION BY {_ID_SQL} ORDER BY source_row DESC) AS _rn FROM n) WHERE _rn = 1
"""

FIRES_NEAR_HISTORY_SQL = f"""
WITH f AS (SELECT DISTINCT latitude, longitude, acq_date, acq_time, frp FROM fire_detections
           WHERE {_VALID_FIRE_SQL} AND snapshot = (SELECT max(snapshot) FROM fire_detections)),
live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, acq_date, acq_time
                                                    ORDER BY frp DESC NULLS LAST) AS _rn FROM f) WHERE _rn = 1),
arch AS (SELECT CAST(round(TRY_CAST(LATITUDE AS DECIMAL(18,8)), 1) AS DOUBLE) AS clat,
                CAST(round(TRY_CAST(LONGITUDE AS DECIMAL(18,8)), 1) AS DOUBLE) AS clon, FOD_ID,
                CASE WHEN NOT isnan(FIRE_SIZE) THEN FIRE_SIZE END AS size
         FROM fire_archive WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT isnan(LATITUDE)
           AND NOT isnan(LONGITUDE) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
units AS (SELECT clat, clon, max(size) AS size FROM arch WHERE FOD_ID IS NOT NULL GROUP BY clat, clon, FOD_ID
          UNION ALL SELECT clat, clon, size FROM arch WHERE FOD_ID IS NULL),
cells AS (SELECT clat, clon, count(*) AS n_archive_fires, max(size) AS max_fire_size FROM units GROUP BY clat, clon)
SELECT latitude, longitude, acq_date, acq_time, frp, n_archive_fires, max_fire_size
FROM live JOIN cells ON CAST(round(TRY_CAST(latitude AS DECIMAL(18,8)), 1) AS DOUBLE) = clat
                    AND CAST(round(TRY_CAST(longitude AS DECIMAL(18,8)), 1) AS DOUBLE) = clon
"""

for _name in [n for n in list(globals()) if n.endswith("_SQL") and not n.startswith("_")]:
    globals()[_name] = portable_nan_checks(globals()[_name])
