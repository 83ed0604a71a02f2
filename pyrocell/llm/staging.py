"""Intermediate tables in the shared folder, and lookups in sorted cut points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocell.session import fresh_dir


def stored(df: DataFrame, name: str, within: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared root, or under ``within``, and read it back.

    Cuts the lineage: a lost executor costs only its running tasks, never the steps before.
    """
    path = f"{within}/{name}" if within else fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder of ``stored`` tables that this run made and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of ``rows``, from now on in this session.

    With Spark's usual 10,000 a batch of long texts and what is made of it can outgrow a worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


#: Bits of the bitmap that tells which rows to look for (8 MB).
BITMAP = 1 << 26


def flagged(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """``rows`` with ``wanted``: false only where no row of ``wanted`` has the same ``keys``.

    The keys go to all tasks as a bitmap of their hashes.  It has the same size however many there
    are, so that rows which are not looked for need no shuffle.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(BITMAP))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = wanted.select(bucket.alias("mark_bucket"), bit.alias("mark_bit")).repartition("mark_bucket")
    marks = marks.groupBy("mark_bucket").agg(F.bitmap_construct_agg("mark_bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(marks), bucket == F.col("mark_bucket"), "left").select(*(rows[c] for c in rows.columns), found.alias("wanted"))


def long_array(values: list[int]) -> Column:
    """A constant array, planned as one literal however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_index(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by binary search; 0 for null."""
    if not cuts:
        return F.lit(0)
    table = long_array(cuts)
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(F.get(table, low + step - 1) <= value, low + step).otherwise(low),
    )
