"""Topic ingest: decode, coerce, quarantine and deduplicate messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.schemas import (
    FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC, TOPIC_MESSAGES, WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC,
)
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import complete_parts, write_once
from pyrocell.streaming.common import decoded, drain_batches, topic_stream

TOPICS = {
    "fire": ("fire_messages.parquet", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC),
    "weather": ("weather_messages.parquet", WEATHER_MESSAGE_FIELDS, WEATHER_MESSAGE_NUMERIC),
}


def good_messages(stream: DataFrame, fields: list[str]) -> DataFrame:
    return stream.where(F.col("m.reject_reason").isNull()).select(*[F.col("m")[f].alias(f) for f in fields])


def bad_messages(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("m.reject_reason").isNotNull()).select(
        "message_id", "publish_time", F.col("m.reject_reason").alias("reason"), "data")


def ingest_topic(spark: SparkSession, source: str, table: str, rejects: str, checkpoints: str,
                 fields: list[str], numeric: list[str], glob: str | None = None) -> tuple:
    """Drain a topic into its append-only table, bad payloads (raw bytes kept) into ``rejects``.

    One consumer reads and decodes each message once per micro-batch and writes both outputs as
    that batch's folders, once: a replayed batch finds them complete and writes nothing, so each
    message lands exactly once in exactly one of the two outputs.  Returns both schemas.
    """
    dec = decoded(topic_stream(spark, source, glob), fields, numeric)
    good_schema = good_messages(dec, fields).schema
    bad_schema = bad_messages(dec).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch_{batch_id:012d}"
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        write_once(good_messages(batch, fields), table, name)
        write_once(bad_messages(batch), rejects, name)
        batch.unpersist()

    drain_batches(dec, handle, checkpoints)
    return good_schema, bad_schema


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows committed to a table of write-once micro-batch folders."""
    parts = [p for _, p in complete_parts(spark, root)]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def land_distinct(stream: DataFrame, store: str, checkpoint: str, keys: tuple[str, ...] = ("message_id",),
                  use: Callable[[DataFrame, str], None] | None = None) -> None:
    """Land each message of a stream once in ``store``, whenever it comes and however late its copies.

    Redelivered copies repeat the row, publish time included.  So a micro-batch is compared with the
    stored messages of its own publish days only; no state is kept and no message is too old.
    ``use(new, name)`` gets what a batch added.  A replayed batch hands over the same messages under
    the same name again, so ``use`` writes them under that name, once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch_{batch_id:012d}"
        day = F.coalesce(F.to_date("publish_time"), F.lit("0001-01-01").cast("date"))
        new = batch.dropDuplicates(list(keys)).withColumn("publish_day", day)
        schema = new.schema
        earlier = [p for n, p in complete_parts(spark, store) if n < name]
        if earlier:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            known = spark.read.schema(schema).parquet(*earlier).where(F.col("publish_day").isin(days)).select(*keys)
            new = new.join(known, [new[k].eqNullSafe(known[k]) for k in keys], "left_anti")
        write_once(new.sortWithinPartitions("publish_day"), store, name)
        if use:
            use(spark.read.schema(schema).parquet(dict(complete_parts(spark, store))[name]).drop("publish_day"), name)

    drain_batches(stream, handle, checkpoint)


def dedup_topic(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None) -> None:
    """Land each message id of a topic once; ``read_batches`` reads the table."""
    land_distinct(topic_stream(spark, source, glob), table, checkpoint)


def _ingest(spark: SparkSession, folder: str, topic: str, root: str) -> tuple[DataFrame, DataFrame]:
    glob, fields, numeric = TOPICS[topic]
    table, rejects = f"{root}/{topic}_streaming", f"{root}/{topic}_rejects"
    good, bad = ingest_topic(spark, folder, table, rejects, f"{root}/_checkpoints/{topic}", fields, numeric, glob)
    return read_batches(spark, table, good), read_batches(spark, rejects, bad)


def stream_ingest_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the fire topic into fire_streaming; returns the table."""
    configure(spark)
    return _ingest(spark, folder, "fire", fresh_dir(spark, "stream_ingest"))[0]


def stream_ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the weather topic into weather_streaming; returns the table."""
    configure(spark)
    return _ingest(spark, folder, "weather", fresh_dir(spark, "stream_ingest"))[0]


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both topics that cannot be decoded, with the reason and the raw payload."""
    configure(spark)
    root = fresh_dir(spark, "stream_ingest")
    out = None
    for topic in TOPICS:
        _, rejects = _ingest(spark, folder, topic, root)
        part = rejects.select(F.lit(topic).alias("topic"), "message_id", "publish_time", "reason", "data")
        out = part if out is None else out.unionByName(part)
    return out


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The fire topic with redelivered copies dropped; returns the deduplicated table."""
    configure(spark)
    root = fresh_dir(spark, "stream_dedup")
    dedup_topic(spark, folder, f"{root}/table", f"{root}/_checkpoint", TOPICS["fire"][0])
    return read_batches(spark, f"{root}/table", TOPIC_MESSAGES)
