"""Shards of near-equal size by sampled splitters.

Records are put in the order of a hash of their content.  A sample of keys, drawn with a chance in
proportion to the record's size, gives quantiles that cut this order into ranges of about equal
bytes; ranges that turn out too full are cut again.  Each range is numbered on its own, the
totals of the ranges before it are added, and the running byte count decides the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocell.llm.staging import range_index, stored

#: Bytes of records that one task sorts, and the most ranges that are planned.
RANGE_BYTES = 8 << 20
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 40


def _range_totals(sized: DataFrame, cuts: list[int]) -> list:
    """Bytes, rows and the extreme keys of each range: one small row a range."""
    ranged = sized.groupBy(range_index(F.col("key"), cuts).alias("range"))
    return ranged.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()


def find_splitters(sized: DataFrame, total: int, n_ranges: int) -> tuple[list[int], list]:
    """Cuts between ranges of ``key``, and the totals of the ranges they make.

    No range keeps more than twice its share unless it holds a single key.
    """
    share = max(total // n_ranges, 1)
    chance = SAMPLES_PER_RANGE * F.col("size") / F.lit(float(share))
    draw = F.pmod(F.xxhash64("key", F.lit("splitter")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keys = sorted(row.key for row in sized.where(draw < chance).select("key").collect()) if n_ranges > 1 else []
    cuts = sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)}) if keys else []
    while True:
        totals = _range_totals(sized, cuts)
        full = [r for r in totals if r.bytes > 2 * share and r.low < r.high]
        if not full:
            return cuts, totals
        # Keys are hashes, so even steps between a range's extremes cut it evenly.
        new = {r.low + (r.high - r.low) * i // parts + 1 for r in full for parts in [-(-r.bytes // share)] for i in range(1, parts)}
        new |= {r.high for r in full}
        cuts = sorted({*cuts, *new})


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Deal every document to one of ``n_shards`` shards so that their bytes are nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 8), ``text_crc32``,
    ``law`` (``bytes``), ``shard``, ``slot`` (position in the shard, from 0 without gaps) and
    ``grown_shard`` (null: another shard count deals anew).  A shard is off its share by at most
    the documents at its ends.  Repeated rows and null ids each get a slot of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64("doc_id", text).alias("key"),
        ),
        "shard-sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    n_ranges = min(MAX_RANGES, max(4 * n_shards, total // RANGE_BYTES))
    cuts, totals = find_splitters(sized, total, n_ranges)
    starts, rows, size = [], 0, 0
    for r in totals:
        starts.append((r.range, rows, size))
        rows, size = rows + r.rows, size + r.bytes
    spark = docs.sparkSession
    before = spark.createDataFrame(starts, "range int, rows_before long, bytes_before long")  # at most a few times MAX_RANGES rows

    in_range = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("range", range_index(F.col("key"), cuts))
        .withColumns({"row": F.count("*").over(in_range), "end": F.sum("size").over(in_range)})
        .join(F.broadcast(before), "range")
        .withColumn("place", F.col("rows_before") + F.col("row") - 1)
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * n_shards / max(total, 1)), F.lit(n_shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    placed = stored(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row a shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
