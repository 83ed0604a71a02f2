"""Landing jobs: feed fetches as snapshots, weather lookup, topic publishing, the archive table,
raw CSV feed files and the growing detection history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.operators.cleaning import FIRE_CLEAN_COLUMNS, clean_fires
from pyrocell.operators.lookup import lookup_by_answers, recorded_answers
from pyrocell.plans.live import fire_messages_of, latest_fetch, weather_messages_of
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import (
    append_table, read_served, replace_table, write_parquet, write_snapshot, write_snapshots,
)
from pyrocell.sources.feed_csv import parse_feed_lines
from pyrocell.sources.tables import read_table

WEATHER_SNAPSHOT_COLUMNS = ["latitude", "longitude", "temperature", "humidity", "wind_speed", "pressure",
                            "ingestion_time"]
# Fixed run time used when a job is replayed over recorded tables, so reruns agree.
REPLAY_RUN_TIME = datetime(2024, 7, 11, 0, 0, 0, tzinfo=timezone.utc)
LOOKUP_LIMIT = 200
PUBLISH_LIMIT = 20


def utc_label(run_time: datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a run time in UTC."""
    return run_time.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def _utc_literal(run_time: datetime):
    return F.lit(run_time.astimezone(timezone.utc)).cast("timestamp")


# --- transforms and multi-step runs ----------------------------------------------------------------

def land_fetch(feed: DataFrame, answers: DataFrame, fires_root: str, weather_root: str,
               run_time: datetime | None = None, limit: int = LOOKUP_LIMIT) -> tuple[str, str, str]:
    """Land one feed fetch as a fire snapshot and its first ``limit`` rows' weather as a weather
    snapshot, both under the run time's label.  Returns ``(label, fire_path, weather_path)``.

    The weather rows are looked up from the fire snapshot as written, so both agree; the lookup
    result is written once and never recomputed.  An existing label raises.
    """
    run_time = run_time or datetime.now(timezone.utc)
    label = utc_label(run_time)
    spark = feed.sparkSession
    stamp = _utc_literal(run_time)
    fires = feed.drop("snapshot").withColumn("ingestion_time", stamp)
    fire_path = write_snapshot(fires, fires_root, label)
    sent = spark.read.parquet(fire_path).orderBy("source_row").limit(limit).select("latitude", "longitude")
    weather = lookup_by_answers(sent, answers).withColumn("ingestion_time", stamp).select(*WEATHER_SNAPSHOT_COLUMNS)
    weather_path = write_snapshot(weather, weather_root, label)
    return label, fire_path, weather_path


def publish_fetch(fetch: DataFrame, answers: DataFrame, topics_root: str, run_time: datetime | None = None,
                  limit: int = PUBLISH_LIMIT) -> dict[str, str]:
    """Publish a fire message and, when the lookup succeeds, a weather message for each of the
    first ``limit`` rows.  The rows and their lookups are written once and shared by both topics;
    each topic is its own folder of ``(source_row, payload)`` messages."""
    run_time = run_time or datetime.now(timezone.utc)
    spark = fetch.sparkSession
    stamp = _utc_literal(run_time)
    staged = f"{topics_root.rstrip('/')}/_rows"
    rows = fetch.orderBy("source_row").limit(limit).withColumn("ingestion_time", stamp)
    lookup_by_answers(rows, answers).write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    fire_path, weather_path = f"{topics_root.rstrip('/')}/fire", f"{topics_root.rstrip('/')}/weather"
    append_table(fire_messages_of(rows), fire_path)
    weather = rows.where("ok").select("source_row", "latitude", "longitude", "temperature", "humidity",
                                      "wind_speed", "pressure", "ingestion_time")
    append_table(weather_messages_of(weather, key="source_row"), weather_path)
    return {"fire": fire_path, "weather": weather_path}


def read_topics(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = [spark.read.parquet(p).select(F.lit(t).alias("topic"), "source_row", "payload") for t, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_archive(source: DataFrame, dest: str, drop: tuple[str, ...] = ("Shape",)) -> DataFrame:
    """Publish the archive table at ``dest`` as one Parquet dataset (a new complete version that
    replaces the previous one for readers) without its geometry column; returns it read back.

    Columns are matched by name; a column to drop that is absent is an error.
    """
    missing = [c for c in drop if c not in source.columns]
    if missing:
        raise ValueError(f"expected columns missing from the source table: {missing}")
    replace_table(source.drop(*drop), dest)
    return read_served(source.sparkSession, dest)


def scan_feed(lines: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Typed rows of the raw feed; the rejected lines go to ``rejects_path`` when given."""
    rows, rejects = parse_feed_lines(lines)
    if rejects_path:
        write_parquet(rejects, rejects_path)
    return rows


def append_fetches(fires: DataFrame, history_root: str) -> list[str]:
    """Append each fetch's clean detections, with its label, to the history table, one append per
    fetch in label order, each into its own ``snapshot=<label>`` folder so readers prune by label.
    Existing rows are never rewritten and nothing is deduplicated."""
    labels = [r[0] for r in fires.select("snapshot").distinct().orderBy("snapshot").collect()]
    for label in labels:
        fetch = fires.where(F.col("snapshot") == F.lit(label))
        append_table(clean_fires(fetch), f"{history_root.rstrip('/')}/snapshot={label}")
    return labels


HISTORY_COLUMNS = ["snapshot"] + FIRE_CLEAN_COLUMNS


def read_history(spark: SparkSession, history_root: str, schema) -> DataFrame:
    """The history table with its columns in their declared order; ``schema`` keeps the label as
    text however it looks."""
    return (spark.read.schema(schema).option("basePath", history_root).parquet(history_root)
            .select(*HISTORY_COLUMNS))


# --- jobs ----------------------------------------------------------------------------------------

def ingest_live(spark: SparkSession, folder: str, run_time: datetime = REPLAY_RUN_TIME) -> DataFrame:
    """Land the newest recorded fetch and the weather of its first 200 fires; returns the weather
    snapshot as read back."""
    configure(spark)
    fires = read_table(spark, folder, "fire_detections")
    answers = recorded_answers(read_table(spark, folder, "weather_responses"))
    root = fresh_dir(spark, "ingest_live")
    _, _, weather_path = land_fetch(latest_fetch(fires), answers, f"{root}/fires", f"{root}/weather", run_time)
    return spark.read.parquet(weather_path)


def publish_live(spark: SparkSession, folder: str, run_time: datetime = REPLAY_RUN_TIME) -> DataFrame:
    """Publish messages for the first 20 rows of the newest fetch; returns both topics' messages."""
    configure(spark)
    fires = read_table(spark, folder, "fire_detections")
    answers = recorded_answers(read_table(spark, folder, "weather_responses"))
    paths = publish_fetch(latest_fetch(fires), answers, fresh_dir(spark, "publish_live"), run_time)
    return read_topics(spark, paths)


def lookup_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather for every detection from the recorded lookup answers; failed lookups keep null measures.

    The result is written once and read back, so a retried task cannot change it."""
    configure(spark)
    fires = read_table(spark, folder, "fire_detections").select("source_row", "latitude", "longitude")
    answers = recorded_answers(read_table(spark, folder, "weather_responses"))
    out = fresh_dir(spark, "lookup_weather")
    lookup_by_answers(fires, answers).drop("latitude", "longitude").write.parquet(out)
    return spark.read.parquet(out)


def write_snapshot_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write every fetch as its own snapshot folder; returns per label the rows and ingestion time
    read back."""
    configure(spark)
    fires = read_table(spark, folder, "fire_detections")
    root = fresh_dir(spark, "snapshots")
    write_snapshots(fires, root)
    back = spark.read.option("basePath", root).parquet(f"{root}/*")
    return back.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n_rows"), F.max("ingestion_time").alias("ingestion_time"))


def ingest_historical(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archive table as a Parquet dataset without its geometry; returns it read back."""
    configure(spark)
    return land_archive(read_table(spark, folder, "fire_archive"), fresh_dir(spark, "historical_raw"))


def scan_fire_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed detections from the raw feed lines; rejected lines are quarantined next to them."""
    configure(spark)
    lines = read_table(spark, folder, "feed_lines")
    return scan_feed(lines, fresh_dir(spark, "feed_rejects"))


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines that cannot be read as detections, with the reason."""
    configure(spark)
    return parse_feed_lines(read_table(spark, folder, "feed_lines"))[1]


def append_fire_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every fetch into the append-only history table; returns the table."""
    configure(spark)
    fires = read_table(spark, folder, "fire_detections")
    root = fresh_dir(spark, "fire_history")
    append_fetches(fires, root)
    return read_history(spark, root, clean_fires(fires, keep=["snapshot"]).schema)
