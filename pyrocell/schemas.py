"""Declared schemas of the datasets the jobs read and write."""

from pyspark.sql import types as T

D, S, L, TS = T.DoubleType(), T.StringType(), T.LongType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Detection feed after landing: one row per feed line of one fetch.
FIRE_DETECTIONS = _struct(
    ("source_row", L), ("snapshot", S), ("latitude", D), ("longitude", D), ("bright_ti4", D),
    ("scan", D), ("track", D), ("acq_date", S), ("acq_time", L), ("satellite", S),
    ("instrument", S), ("confidence", S), ("version", S), ("bright_ti5", D), ("frp", D),
    ("daynight", S), ("ingestion_time", TS),
)

# Columns of a detection that the raw CSV feed carries, with their types.
FEED_COLUMNS = [
    ("latitude", D), ("longitude", D), ("bright_ti4", D), ("scan", D), ("track", D),
    ("acq_date", S), ("acq_time", L), ("satellite", S), ("instrument", S), ("confidence", S),
    ("version", S), ("bright_ti5", D), ("frp", D), ("daynight", S),
]

WEATHER_READINGS = _struct(
    ("snapshot", S), ("latitude", D), ("longitude", D), ("temperature", D), ("humidity", L),
    ("wind_speed", D), ("pressure", L), ("ingestion_time", TS),
)

# The part of a weather lookup response body the jobs use.
WEATHER_BODY = T.StructType([
    T.StructField("main", T.StructType([
        T.StructField("temp", D), T.StructField("humidity", D), T.StructField("pressure", D),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", D)])),
])

# Message payload fields per topic, in alphabetical order, and which of them are numeric.
FIRE_MESSAGE_FIELDS = ["acq_date", "brightness", "confidence", "daynight", "frp", "ingestion_time", "latitude", "longitude"]
FIRE_MESSAGE_NUMERIC = ["brightness", "frp", "latitude", "longitude"]
WEATHER_MESSAGE_FIELDS = ["humidity", "ingestion_time", "latitude", "longitude", "pressure", "temperature", "wind_speed"]
WEATHER_MESSAGE_NUMERIC = ["humidity", "latitude", "longitude", "pressure", "temperature", "wind_speed"]

TOPIC_MESSAGES = _struct(("message_id", S), ("publish_time", TS), ("data", T.BinaryType()))

FEED_LINES = _struct(("file", S), ("line_no", L), ("line", S))
