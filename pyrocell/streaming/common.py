"""Stream sources, sinks and the per-batch upsert shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, types as T

from pyrocell.functions.json_codec import decode_messages
from pyrocell.schemas import TOPIC_MESSAGES
from pyrocell.sinks.writes import read_served, replace_table
from pyrocell.sources.snapshots import list_snapshots


def file_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream.

    ``glob`` narrows it to the entries of that name; one may be a file, or a folder whose files all count.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # In braces a plain name is a pattern too; a path without one has to be a folder.
    return reader.parquet(f"{path.rstrip('/')}/{{{glob}}}" if glob else path)


def topic_stream(spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A topic's landed messages ``(message_id, publish_time, data)`` as a stream."""
    return file_stream(spark, path, TOPIC_MESSAGES, glob, max_files)


def decoded(stream: DataFrame, fields: list[str], numeric: list[str]) -> DataFrame:
    """Messages with their payload decoded into struct ``m`` (fields plus ``reject_reason``)."""
    return decode_messages(stream, "data", fields, numeric, "m")


def drain(df: DataFrame, path: str, checkpoint: str) -> T.StructType:
    """Append a stream to a Parquet file sink until the available input is consumed; returns the
    sink's schema for reading it back."""
    q = (df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(path))
    q.awaitTermination()
    return df.schema


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a file sink (its commit log decides), empty with ``schema`` if none."""
    return spark.read.schema(schema).parquet(path)


def drain_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Run ``handler(batch, batch_id)`` per micro-batch until the available input is consumed."""
    q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()


def upsert_by_key(updates: DataFrame, root: str, keys: list[str],
                  combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge ``updates`` into the versioned table at ``root`` by ``keys``.

    Without ``combine`` an update replaces the stored row of its key.  With ``combine`` the stored
    rows and the updates are unioned and ``combine`` picks one row per key (for example the
    newest).  A new complete version is published; replaying a batch gives the same contents.
    """
    spark = updates.sparkSession
    if list_snapshots(spark, root):
        current = read_served(spark, root)
        if combine is None:
            merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        else:
            merged = combine(current.unionByName(updates))
    else:
        merged = updates if combine is None else combine(updates)
    replace_table(merged, root)
