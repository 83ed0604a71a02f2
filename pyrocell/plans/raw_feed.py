"""Raw feed fetches end to end: from the text of the feed's CSV files to snapshots or topic messages.

The text is parsed once.  Every detection is looked up with the weather service that the caller
connects (see ``operators.lookup``); a failed lookup leaves its measures null and stops nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pyrocell.functions.dates import iso_utc_text
from pyrocell.functions.json_codec import json_object, with_weather_measures
from pyrocell.operators.lookup import LookupService, recorded_service
from pyrocell.plans.ingest import REPLAY_RUN_TIME
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import append_table, write_parquet, write_snapshots
from pyrocell.sources.feed_csv import parse_feed_lines
from pyrocell.sources.tables import read_table

MEASURES = ["temperature", "humidity", "wind_speed", "pressure"]
WEATHER_COLUMNS = ["file", "line_no", "latitude", "longitude", "status", *MEASURES, "ingestion_time"]

TOPICS = {
    "fire": "latitude double, longitude double, brightness double, confidence string, frp double, daynight string, acq_date string, ingestion_time string",
    "weather": "latitude double, longitude double, temperature double, humidity bigint, wind_speed double, pressure bigint, ingestion_time string",
}
MESSAGE_COLUMNS = ["latitude", "longitude", "brightness", "confidence", "frp", "daynight", "acq_date", *MEASURES, "ingestion_time"]


def fetch_label(file: Column) -> Column:
    """The label of a fetch: its file name without the feed's prefix and the ending."""
    return F.regexp_replace(file, r"^fires_|\.csv$", "")


def _with_weather(detections: DataFrame, service: LookupService) -> DataFrame:
    answered = service(detections)
    return with_weather_measures(answered.withColumn("body", F.when(F.col("status") == 200, F.col("body"))), "body").drop("body")


def land_fetches(lines: DataFrame, service: LookupService, root: str, run_time: datetime | None = None) -> list[str]:
    """Land every feed file as a fire and a weather snapshot under one label; returns the labels.

    Below ``root``, ``fires`` holds all parsed detections, ``weather`` one row for each, ``rejects``
    the lines that could not be read.  Weather is looked up for the fire snapshots as written.  A file
    without detections gives two empty snapshots; a label that exists is refused before anything is
    written.
    """
    spark, now = lines.sparkSession, F.lit(run_time or datetime.now(timezone.utc)).cast("timestamp")
    detections, rejects = parse_feed_lines(lines)
    labels = [r[0] for r in lines.select(fetch_label(F.col("file"))).distinct().collect()]
    fires = detections.withColumn("ingestion_time", now).withColumn("snapshot", fetch_label(F.col("file")))
    write_snapshots(fires, f"{root}/fires", expected=labels)
    landed = spark.read.schema(fires.schema).parquet(*(f"{root}/fires/{label}" for label in labels))
    weather = _with_weather(landed.select("file", "line_no", "latitude", "longitude", "snapshot"), service).withColumn("ingestion_time", now)
    write_snapshots(weather.select(*WEATHER_COLUMNS, "snapshot"), f"{root}/weather", expected=labels)
    append_table(rejects, f"{root}/rejects")
    return sorted(labels)


def publish_fetches(lines: DataFrame, service: LookupService, root: str, run_time: datetime | None = None) -> dict[str, str]:
    """Publish a fire message for every detection and a weather message for every successful lookup.

    Detections and their lookups are written once and feed both topics, so a task that runs again
    publishes what it did before.  Returns the folder of each topic; ``rejects`` lies beside them.
    """
    spark, now = lines.sparkSession, F.lit(run_time or datetime.now(timezone.utc)).cast("timestamp")
    detections, rejects = parse_feed_lines(lines)
    looked_up = _with_weather(detections.withColumnRenamed("bright_ti4", "brightness"), service)
    write_parquet(looked_up.withColumn("ingestion_time", iso_utc_text(now)), f"{root}/rows")
    write_parquet(rejects, f"{root}/rejects")
    rows = spark.read.parquet(f"{root}/rows")
    for topic, members in TOPICS.items():
        names = [member.split()[0] for member in members.split(", ")]
        sent = rows if topic == "fire" else rows.where(F.col("status") == 200)
        append_table(sent.select(F.encode(json_object(rows, [(n, n) for n in names]), "UTF-8").alias("data")), f"{root}/{topic}")
    return {topic: f"{root}/{topic}" for topic in TOPICS}


def read_messages(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The messages of both topics, decoded; members that a topic lacks are null."""
    decoded = [
        spark.read.parquet(path).select(F.lit(topic).alias("topic"), F.inline(F.array(F.from_json(F.decode("data", "UTF-8"), TOPICS[topic]))))
        for topic, path in paths.items()
    ]
    return decoded[0].unionByName(decoded[1], allowMissingColumns=True).select("topic", *MESSAGE_COLUMNS)


def land_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land every recorded fetch, answered by the recorded lookups; returns the weather snapshots read back."""
    configure(spark)
    root = fresh_dir(spark, "land_feed")
    labels = land_fetches(read_table(spark, folder, "feed_lines"), recorded_service(read_table(spark, folder, "feed_responses")), root)
    weather = "file string, line_no bigint, latitude double, longitude double, status bigint, temperature double, humidity bigint, wind_speed double, pressure bigint, ingestion_time timestamp"
    return spark.read.schema(weather).parquet(*(f"{root}/weather/{label}" for label in labels)) if labels else spark.createDataFrame([], weather)


def publish_feed(spark: SparkSession, folder: str, run_time: datetime = REPLAY_RUN_TIME) -> DataFrame:
    """Publish every recorded fetch, answered by the recorded lookups; returns both topics' messages."""
    configure(spark)
    service = recorded_service(read_table(spark, folder, "feed_responses"))
    return read_messages(spark, publish_fetches(read_table(spark, folder, "feed_lines"), service, fresh_dir(spark, "publish_feed"), run_time))


