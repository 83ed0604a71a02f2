"""Detection identities across overlapping fetches.

The feed returns the same detection in up to 16 consecutive fetches.  A detection is identified
by (latitude, longitude, acq_date, acq_time, satellite); nulls compare equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pyrocell.functions.grid import valid_point

IDENTITY = ["latitude", "longitude", "acq_date", "acq_time", "satellite"]
CURRENT_VALUES = ["bright_ti4", "bright_ti5", "frp", "confidence", "daynight", "version"]


def detection_history(fires: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per identity among valid detections.

    Columns: the identity; ``values`` (default ``CURRENT_VALUES``) from its row in the greatest label holding it (the
    greatest ``source_row`` there); ``first_snapshot``, ``last_snapshot``; ``n_fetches`` (distinct
    labels); ``first_seen`` (least ingestion_time); and ``first_source_row``, ``first_frp``,
    ``first_confidence`` from its first fetch (least label, then least source_row).

    One aggregation with one shuffle: the label set per identity is bounded by the number of
    fetches and merges map-side, so even an identity repeated across a third of all rows is
    combined per task before the exchange.
    """
    values = CURRENT_VALUES if values is None else values
    valid = fires.where(valid_point())
    per_identity = valid.groupBy(*IDENTITY).agg(
        F.max(F.struct("snapshot", "source_row", *values)).alias("_last"),
        F.min(F.struct("snapshot", "source_row", "frp", "confidence")).alias("_first"),
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
        F.size(F.collect_set("snapshot")).cast("long").alias("n_fetches"),
        F.min("ingestion_time").alias("first_seen"),
    )
    return per_identity.select(
        *IDENTITY,
        *[F.col("_last")[c].alias(c) for c in values],
        "first_snapshot", "last_snapshot", "n_fetches", "first_seen",
        F.col("_first.source_row").alias("first_source_row"),
        F.col("_first.frp").alias("first_frp"),
        F.col("_first.confidence").alias("first_confidence"),
    )


MERGED_COLUMNS = IDENTITY + ["bright_ti4", "bright_ti5", "frp", "confidence", "daynight", "version",
                             "first_snapshot", "last_snapshot", "n_fetches"]


def current_detections(fires: DataFrame) -> DataFrame:
    """The keyed table of current detections: what upserting every fetch in label order leaves."""
    return detection_history(fires).select(*MERGED_COLUMNS)


def upsert_fetch(current: DataFrame | None, fetch: DataFrame) -> DataFrame:
    """The keyed table after merging one more fetch (all its rows share one label, newer than any
    label already merged).  Known identities take the fetch's values and count one more fetch;
    new ones are inserted.

    Stored rows and the fetch's valid rows are unioned and reduced per identity in a single
    aggregation (one shuffle, partial combining); the fetch adds at most one to an identity's
    count however many of its rows repeat it.
    """
    rows = fetch.where(valid_point())
    incoming = rows.select(
        *IDENTITY, F.struct("snapshot", "source_row", *CURRENT_VALUES).alias("_v"),
        F.col("snapshot").alias("_first"), F.col("snapshot").alias("_last"),
        F.lit(0).cast("long").alias("_n"), F.lit(1).alias("_in"))
    if current is not None:
        stored = current.select(
            *IDENTITY,
            F.struct(F.col("last_snapshot").alias("snapshot"), F.lit(None).cast("long").alias("source_row"),
                     *CURRENT_VALUES).alias("_v"),
            F.col("first_snapshot").alias("_first"), F.col("last_snapshot").alias("_last"),
            F.col("n_fetches").alias("_n"), F.lit(0).alias("_in"))
        incoming = stored.unionByName(incoming)
    merged = incoming.groupBy(*IDENTITY).agg(
        F.max("_v").alias("_v"), F.min("_first").alias("first_snapshot"), F.max("_last").alias("last_snapshot"),
        (F.sum("_n") + F.max("_in")).alias("n_fetches"))
    return merged.select(*IDENTITY, *[F.col("_v")[c].alias(c) for c in CURRENT_VALUES],
                         "first_snapshot", "last_snapshot", "n_fetches")


def merge_fetches(fires: DataFrame, target_root: str, labels: list[str] | None = None) -> list[str]:
    """Upsert fetches into the keyed table at ``target_root``, one new version per fetch, in label
    order, named by the label it merged.  Labels at or below the newest merged label are skipped,
    so re-merging changes nothing and a stopped run resumes at the next unmerged label.  Returns
    the labels merged by this call."""
    from pyrocell.sinks.writes import replace_table_as
    from pyrocell.sources.snapshots import list_snapshots

    spark = fires.sparkSession
    done = list_snapshots(spark, target_root)
    last = done[-1][0].split("~")[0] if done else None
    if labels is None:
        labels = [r[0] for r in fires.select("snapshot").distinct().orderBy("snapshot").collect()]
    todo = [lb for lb in sorted(labels) if last is None or lb > last]
    # Given to the reader, as it would otherwise start a job for every fetch to look it up.
    schema = upsert_fetch(None, fires).schema
    for label in todo:
        current = spark.read.schema(schema).parquet(done[-1][1]) if done else None
        merged = upsert_fetch(current, fires.where(F.col("snapshot") == F.lit(label)))
        path = replace_table_as(merged, target_root, label)
        done.append((label, path))
    return todo
