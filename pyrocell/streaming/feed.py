"""Streams over the detection feed: raw CSV files as they arrive, first-sighting alerts and
publishing every fetch to the fire topic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pyrocell.functions.grid import valid_point
from pyrocell.operators.identity import IDENTITY
from pyrocell.plans.live import fire_messages_of
from pyrocell.schemas import FIRE_DETECTIONS
from pyrocell.session import configure, fresh_dir
from pyrocell.sources.feed_csv import parse_feed_files
from pyrocell.sinks.writes import complete_parts, write_once
from pyrocell.sources.snapshots import subfolders
from pyrocell.streaming.common import drain, drain_batches, file_stream, read_sink

FIRE_GLOB = "fire_detections.parquet"


def ingest_feed_files(spark: SparkSession, source: str, table: str, rejects: str, checkpoints: str) -> tuple:
    """Parse CSV feed files as they arrive under ``source``; each file is processed once across
    restarts (the file source's commit log), rejected lines go to ``rejects``."""
    files = (spark.readStream.format("text").option("wholetext", "true").load(source)
             .select(F.col("_metadata.file_name").alias("file"), "value"))
    rows, bad = parse_feed_files(files)
    return drain(rows, table, f"{checkpoints}/table"), drain(bad, rejects, f"{checkpoints}/rejects")


ALERT_COLUMNS = IDENTITY + ["snapshot", "source_row", "frp", "confidence"]
#: Alerts lie in one folder per acquisition day, so that a batch opens those of its own days only.
DAY, NO_VALUE = "_day", "__HIVE_DEFAULT_PARTITION__"


def _alerts(spark: SparkSession, parts: list[str], days: set[str | None] | None = None) -> DataFrame:
    """Alerts in the given batch folders; ``days`` leaves out the folders of other acquisition days."""
    folders = [folder for part in parts for folder in subfolders(spark, part)]
    if days is not None:
        asked = {f"{DAY}={day or NO_VALUE}" for day in days}
        # Folder names escape some characters; a day that needs it is always read.
        folders = [(name, path) for name, path in folders if name in asked or "%" in name]
    types = {f.name: f for f in FIRE_DETECTIONS}
    schema = T.StructType([types[c] for c in ALERT_COLUMNS])
    return spark.read.schema(schema).parquet(*[path for _, path in folders]) if folders else spark.createDataFrame([], schema)


def new_detection_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None,
                         use: Callable[[DataFrame, str, datetime | None], None] | None = None) -> None:
    """Emit one alert per detection identity, from its first fetch (least label, then least
    source_row).  Each micro-batch keeps the first sighting per identity and writes those not
    alerted by an earlier batch into its own batch folder, once: a replayed batch finds its folder
    complete and writes nothing, so no alert is emitted twice.

    ``use(alerts, name, latest)`` gets what a batch added and the latest ingestion time of its rows.
    A replayed batch hands over the same again under the same name, so ``use`` writes under that
    name, once."""
    stream = file_stream(spark, source, FIRE_DETECTIONS, glob).select(*ALERT_COLUMNS, "ingestion_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch_{batch_id:012d}"
        days = batch.groupBy("acq_date").agg(F.max("ingestion_time").alias("latest")).collect()
        first = (batch.where(valid_point()).groupBy(*IDENTITY)
                 .agg(F.min(F.struct("snapshot", "source_row", "frp", "confidence")).alias("_f"))
                 .select(*IDENTITY, "_f.*"))
        parts = [p for n, p in complete_parts(spark, table) if n < name]
        if parts:
            earlier = _alerts(spark, parts, {d.acq_date for d in days}).select(*IDENTITY)
            cond = [first[c].eqNullSafe(earlier[c]) for c in IDENTITY]
            first = first.join(earlier, cond, "left_anti")
        write_once(first.withColumn(DAY, F.col("acq_date")).hint("rebalance", DAY), table, name, partition_by=[DAY])
        if use:
            use(_alerts(spark, [dict(complete_parts(spark, table))[name]]), name, max((d.latest for d in days if d.latest), default=None))

    drain_batches(stream, handle, checkpoint)


def publish_detections(spark: SparkSession, source: str, topic: str, checkpoint: str,
                       glob: str | None = None):
    """Publish every arriving detection row as one fire-topic message keyed by source_row,
    exactly once (file sink commit log plus checkpoint)."""
    stream = file_stream(spark, source, FIRE_DETECTIONS, glob)
    return drain(fire_messages_of(stream), topic, checkpoint)


# --- jobs ----------------------------------------------------------------------------------------

def stream_new_detection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """First-sighting alerts over the detection feed; returns the alert table."""
    configure(spark)
    root = fresh_dir(spark, "alerts")
    new_detection_alerts(spark, folder, f"{root}/table", f"{root}/_checkpoint", FIRE_GLOB)
    return read_alerts(spark, f"{root}/table")


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Every alert written so far (one complete folder per micro-batch)."""
    return _alerts(spark, [p for _, p in complete_parts(spark, table)])


def stream_publish_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection published to the fire topic; returns the topic's messages."""
    configure(spark)
    root = fresh_dir(spark, "publish_detections")
    schema = publish_detections(spark, folder, f"{root}/topic", f"{root}/_checkpoint", FIRE_GLOB)
    return read_sink(spark, f"{root}/topic", schema)
