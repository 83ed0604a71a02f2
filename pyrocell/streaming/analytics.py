"""Event-time analytics on the topics: windowed cell counts, lateness, newest reading per cell,
enrichment with batch weather and the fire-weather stream join."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.functions.dates import parse_iso_timestamp
from pyrocell.functions.json_codec import decode_messages
from pyrocell.functions.grid import grid_cell, is_missing
from pyrocell.operators.cleaning import CELL, clean_weather
from pyrocell.operators.dedup import greatest_row_per_key
from pyrocell.plans.live import latest_fetch
from pyrocell.schemas import TOPIC_MESSAGES
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import read_served, write_once
from pyrocell.sources.tables import read_table
from pyrocell.streaming.common import decoded, drain, drain_batches, read_sink, topic_stream, upsert_by_key
from pyrocell.streaming.topics import TOPICS, land_distinct, read_batches

LATENESS = "25 hours"
WINDOW = "1 hour"
MATCH_MINUTES = 10


def _decoded_topic(spark: SparkSession, source: str, topic: str, glob: str | None = None) -> DataFrame:
    default_glob = TOPICS[topic][0]
    return _good(topic_stream(spark, source, glob or default_glob), topic)


def _good(messages: DataFrame, topic: str) -> DataFrame:
    """The messages whose payload can be decoded, with its fields."""
    _, fields, numeric = TOPICS[topic]
    dec = decoded(messages, fields, numeric)
    return dec.where(F.col("m.reject_reason").isNull()).select(
        "message_id", "publish_time", *[F.col("m")[f].alias(f) for f in fields])


def _timed_points(df: DataFrame) -> DataFrame:
    """Messages with a usable point and event time (payload ingestion_time)."""
    return (df.withColumn("event_time", parse_iso_timestamp("ingestion_time"))
            .where(F.col("event_time").isNotNull() & ~is_missing("latitude") & ~is_missing("longitude")))


# --- cell window counts ----------------------------------------------------------------------------

WINDOW_KEYS = ["window_start"] + CELL
WINDOW_COUNTS = "window_start timestamp, lat_round double, lon_round double, n_messages bigint, total_frp double"


def cell_window_counts(spark: SparkSession, source: str, messages: str, table: str, checkpoint: str,
                       glob: str | None = None) -> None:
    """Fire messages per cell and one-hour event-time window, deduplicated by id in ``messages``.

    Each micro-batch adds its own counts to ``table``, so late messages update earlier windows and
    nothing is rewritten; ``read_cell_window_counts`` adds them up."""
    def count(new: DataFrame, name: str) -> None:
        frp = F.when(~F.isnan("frp"), F.col("frp"))
        counts = (_timed_points(_good(new, "fire"))
                  .select("event_time", *grid_cell("latitude", "longitude"), frp.alias("frp"))
                  .groupBy(F.window("event_time", WINDOW), *CELL)
                  .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("frp").alias("total_frp"))
                  .select(F.col("window.start").alias("window_start"), *CELL, "n_messages", "total_frp"))
        write_once(counts, table, name)

    land_distinct(topic_stream(spark, source, glob or TOPICS["fire"][0]), messages, checkpoint, use=count)


def read_cell_window_counts(spark: SparkSession, table: str) -> DataFrame:
    return (read_batches(spark, table, WINDOW_COUNTS).groupBy(*WINDOW_KEYS)
            .agg(F.sum("n_messages").alias("n_messages"), F.sum("total_frp").alias("total_frp")))


# --- lateness --------------------------------------------------------------------------------------

LATE_COUNTS = "topic string, publish_hour timestamp, n_messages bigint, n_late bigint, max_lag_seconds bigint"


def late_messages(spark: SparkSession, source: str, messages: str, table: str, checkpoint: str) -> None:
    """Per topic and publish hour: messages, those published over an hour after their payload
    time, and the greatest lag in whole seconds.  Each micro-batch adds its own counts to
    ``table``; ``read_late_messages`` adds them up."""
    fires, weather = (topic_stream(spark, source, glob).withColumn("topic", F.lit(topic)) for topic, (glob, _, _) in TOPICS.items())

    def count(new: DataFrame, name: str) -> None:
        new = decode_messages(new, "data", ["ingestion_time"], [])
        event = F.when(F.col("m.reject_reason").isNull(), parse_iso_timestamp(F.col("m.ingestion_time")))
        lag_us = F.unix_micros("publish_time") - F.unix_micros("event_time")
        counts = (new.withColumn("event_time", event).withColumn("lag_us", lag_us)
                  .groupBy("topic", F.date_trunc("hour", "publish_time").alias("publish_hour"))
                  .agg(F.count(F.lit(1)).alias("n_messages"),
                       F.count(F.when(F.col("lag_us") > 3_600_000_000, 1)).alias("n_late"),
                       F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))
        write_once(counts, table, name)

    land_distinct(fires.unionByName(weather), messages, checkpoint, keys=("topic", "message_id"), use=count)


def read_late_messages(spark: SparkSession, table: str) -> DataFrame:
    return (read_batches(spark, table, LATE_COUNTS).groupBy("topic", "publish_hour")
            .agg(F.sum("n_messages").alias("n_messages"), F.sum("n_late").alias("n_late"), F.max("max_lag_seconds").alias("max_lag_seconds")))


# --- newest reading per cell -----------------------------------------------------------------------

WEATHER_VALUES = ["temperature", "humidity", "wind_speed", "pressure"]


def _newest_per_cell(df: DataFrame) -> DataFrame:
    return greatest_row_per_key(df, CELL, ["observed", "message_id"], WEATHER_VALUES)


def latest_weather_per_cell(spark: SparkSession, source: str, table: str, checkpoint: str,
                            glob: str | None = None) -> None:
    """Upsert the newest reading per cell; an older message never replaces a newer reading."""
    msgs = _timed_points(_decoded_topic(spark, source, "weather", glob))
    rows = msgs.select(*grid_cell("latitude", "longitude"), F.col("event_time").alias("observed"),
                       "message_id", *WEATHER_VALUES)

    def handle(batch: DataFrame, _id: int) -> None:
        upsert_by_key(_newest_per_cell(batch), table, CELL, combine=_newest_per_cell)

    drain_batches(rows, handle, checkpoint)


# --- enrichment with batch weather ----------------------------------------------------------------

ENRICHED = ("message_id string, lat_round double, lon_round double, frp double, "
            "temperature double, humidity bigint, wind_speed double, pressure bigint")


def enrich_fires(spark: SparkSession, source: str, weather: DataFrame, messages: str, table: str, checkpoint: str,
                 glob: str | None = None) -> None:
    """Join each distinct fire message to the batch weather of its cell (left join);
    ``read_batches`` reads the table."""
    static = clean_weather(weather)

    def enrich(new: DataFrame, name: str) -> None:
        fires = _good(new, "fire").where(~is_missing("latitude") & ~is_missing("longitude"))
        out = fires.select("message_id", *grid_cell("latitude", "longitude"), "frp").join(static, CELL, "left")
        write_once(out.select("message_id", *CELL, "frp", *WEATHER_VALUES), table, name)

    land_distinct(topic_stream(spark, source, glob or TOPICS["fire"][0]), messages, checkpoint, use=enrich)


# --- fire-weather stream join ---------------------------------------------------------------------

END_OF_INPUT_ID = "__end_of_input__"
_END_TIME = datetime(9999, 12, 31, tzinfo=timezone.utc)


def close_input(spark: SparkSession, control: str, topic: str) -> None:
    """Write an end-of-input control record for a bounded replay.

    Its far-future time moves the watermark past every real message, so a last run emits every
    fire row whose match can no longer arrive.  The record itself never reaches the output.
    """
    payload = ('{"latitude": 0.0, "longitude": 0.0, "ingestion_time": "9999-12-30T00:00:00.000000+00:00"}')
    rows = [(END_OF_INPUT_ID, _END_TIME.replace(tzinfo=None), bytearray(payload.encode()))]
    spark.createDataFrame(rows, TOPIC_MESSAGES).write.mode("append").parquet(f"{control}/{topic}")


def fire_weather_join(spark: SparkSession, source: str, control: str, table: str, checkpoint: str):
    """Pair each fire message with weather messages of the same point published within
    ``MATCH_MINUTES`` after it; unmatched fires are emitted with null weather once the weather
    watermark shows no match can arrive.  State is bounded by the event-time watermarks."""
    def side(topic: str) -> DataFrame:
        glob, fields, numeric = TOPICS[topic]
        recorded = topic_stream(spark, source, glob)
        ctl = topic_stream(spark, f"{control}/{topic}")
        dec = decoded(recorded.unionByName(ctl), fields, numeric)
        return (_timed_points(good_messages_with_id(dec, fields))
                .withWatermark("event_time", LATENESS)
                .dropDuplicatesWithinWatermark(["message_id"]))

    fires = side("fire").select(F.col("message_id").alias("fire_message_id"), "latitude", "longitude",
                                F.col("event_time").alias("fire_time"), "frp")
    weather = side("weather").select(F.col("message_id").alias("weather_message_id"),
                                     F.col("latitude").alias("w_lat"), F.col("longitude").alias("w_lon"),
                                     F.col("event_time").alias("weather_time"),
                                     *[F.col(c).alias(c) for c in WEATHER_VALUES])
    cond = ((fires["latitude"] == weather["w_lat"]) & (fires["longitude"] == weather["w_lon"])
            & (weather["weather_time"] >= fires["fire_time"])
            & (weather["weather_time"] <= fires["fire_time"] + F.expr(f"INTERVAL {MATCH_MINUTES} MINUTES")))
    joined = (fires.join(weather, cond, "leftOuter")
              .where(F.col("fire_message_id") != F.lit(END_OF_INPUT_ID))
              .select("fire_message_id",
                      F.when(F.col("weather_message_id") != F.lit(END_OF_INPUT_ID), F.col("weather_message_id")).alias("weather_message_id"),
                      "latitude", "longitude", "fire_time", "frp", *WEATHER_VALUES))
    return drain(joined, table, checkpoint)


def good_messages_with_id(dec: DataFrame, fields: list[str]) -> DataFrame:
    return dec.where(F.col("m.reject_reason").isNull()).select(
        "message_id", "publish_time", *[F.col("m")[f].alias(f) for f in fields])


# --- jobs ----------------------------------------------------------------------------------------

def stream_cell_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fire messages per cell and hour; returns the totals."""
    configure(spark)
    root = fresh_dir(spark, "cell_windows")
    cell_window_counts(spark, folder, f"{root}/messages", f"{root}/table", f"{root}/_checkpoint")
    return read_cell_window_counts(spark, f"{root}/table")


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic lateness per publish hour; returns the totals."""
    configure(spark)
    root = fresh_dir(spark, "late_messages")
    late_messages(spark, folder, f"{root}/messages", f"{root}/table", f"{root}/_checkpoint")
    return read_late_messages(spark, f"{root}/table")


def stream_latest_weather_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Newest weather reading per cell from the weather topic; returns the totals."""
    configure(spark)
    root = fresh_dir(spark, "latest_weather")
    latest_weather_per_cell(spark, folder, f"{root}/table", f"{root}/_checkpoint")
    return read_served(spark, f"{root}/table")


def stream_enrich_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Fire messages enriched with the newest weather fetch by cell; returns the table."""
    configure(spark)
    root = fresh_dir(spark, "enrich_fires")
    weather = latest_fetch(read_table(spark, folder, "weather_readings"))
    enrich_fires(spark, folder, weather, f"{root}/messages", f"{root}/table", f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/table", ENRICHED)


def stream_fire_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fire and weather messages paired by point and time; the replay is closed with an
    end-of-input record so every unmatched fire is emitted.  Returns the table."""
    configure(spark)
    root = fresh_dir(spark, "fire_weather_join")
    control = f"{root}/_control"
    for topic in TOPICS:
        spark.createDataFrame([], TOPIC_MESSAGES).write.mode("append").parquet(f"{control}/{topic}")
    fire_weather_join(spark, folder, control, f"{root}/table", f"{root}/_checkpoint")
    for topic in TOPICS:
        close_input(spark, control, topic)
    schema = fire_weather_join(spark, folder, control, f"{root}/table", f"{root}/_checkpoint")
    return read_sink(spark, f"{root}/table", schema)
