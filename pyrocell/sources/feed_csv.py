"""Raw CSV feed files: per-file headers, columns bound by name, bad lines quarantined.

Feed files differ in column order and sometimes add columns, so one schema cannot be applied
to all of them.  Instead every file's header line is split once, each target column's position
is looked up in it, and the body lines pick their fields by position.  All work is column
expressions plus one join of lines to their file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pyrocell.schemas import FEED_COLUMNS

NUMERIC = [n for n, t in FEED_COLUMNS if t.typeName() in ("double", "long")]
# A CSV number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_TEXT = r"^[+-]?\d+$"
# Commas that are not inside a double-quoted field.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line; quoted fields are unquoted and doubled quotes undone.

    Lines without a quote (nearly all) take a plain comma split; only quoted lines pay for the
    quote-aware pattern.
    """
    quoted = F.transform(F.split(line, FIELD_SPLIT, -1), lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(x))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _parse_against_header(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse body lines that carry their file's split header in ``_header``."""
    staged = lines.select(
        "file", "line_no", "line", "_header", F.size("_header").alias("_n_header"),
        *[F.array_position("_header", F.lit(name)).cast("int").alias(f"_pos_{name}") for name, _ in FEED_COLUMNS],
        split_csv_line(F.col("line")).alias("_f"))

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.when(pos > 0, F.element_at("_f", pos))

    count_ok = F.size("_f") == F.col("_n_header")
    integer_names = [n for n, t in FEED_COLUMNS if t.typeName() == "long"]
    decimal_names = [n for n in NUMERIC if n not in integer_names]

    def bad_field(x: Column) -> Column:
        v = x["v"]
        return (v != "") & (
            (F.array_contains(F.array(*[F.lit(n) for n in integer_names]), x["h"]) & (~v.rlike(INTEGER_TEXT) | v.try_cast("bigint").isNull()))
            | (F.array_contains(F.array(*[F.lit(n) for n in decimal_names]), x["h"]) & ~v.rlike(DECIMAL_TEXT)))

    pairs = F.arrays_zip(F.col("_header").alias("h"), F.col("_f").alias("v"))
    number_ok = ~F.exists(pairs, bad_field)
    staged = staged.withColumn(
        "_reason", F.when(~count_ok, F.lit("field_count")).when(~number_ok, F.lit("bad_number")))

    def typed(name: str, dtype) -> Column:
        v = field(name)
        v = F.when(v != "", v)
        return v.cast(dtype).alias(name) if name in NUMERIC else v.alias(name)

    rows = staged.where(F.col("_reason").isNull()).select(
        "file", "line_no", *[typed(n, t) for n, t in FEED_COLUMNS])
    rejects = staged.where(F.col("_reason").isNotNull()).select(
        "file", "line_no", F.col("_reason").alias("reason"), "line")
    return rows, rejects


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed detections and rejected lines from ``(file, line_no, line)`` rows.

    Line 1 of each file is its header.  A later line that is empty is skipped.  A line parses
    when it has as many fields as the header and every numeric field is empty or a number
    (``acq_time`` an integer).  Rejects carry ``reason`` ``field_count`` or ``bad_number`` and
    the line without its trailing carriage return.  Lines meet their header through one join on
    ``file`` (one header row per file).
    """
    text = lines.select("file", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    headers = text.where(F.col("line_no") == 1).select("file", split_csv_line(F.col("line")).alias("_header"))
    body = text.where((F.col("line_no") > 1) & (F.length("line") > 0))
    return _parse_against_header(body.join(headers, "file", "inner"))


def parse_feed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``parse_feed_lines`` for whole files given as ``(file, value)`` rows; no join needed,
    so it also runs on a stream of arriving files."""
    lines = files.select("file", F.split("value", "\n", -1).alias("_lines"))
    lines = lines.select("file", split_csv_line(F.regexp_replace(F.col("_lines")[0], "\r$", "")).alias("_header"),
                         F.posexplode("_lines").alias("_pos", "line"))
    body = lines.select("file", (F.col("_pos") + 1).cast("long").alias("line_no"),
                        F.regexp_replace("line", "\r$", "").alias("line"), "_header")
    body = body.where((F.col("line_no") > 1) & (F.length("line") > 0))
    return _parse_against_header(body)


def feed_lines_from_text(files: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` from rows of whole files (``file``, ``value``), line numbers from 1."""
    return files.select("file", F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line")).select(
        "file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV feed files under ``path`` as ``(file, value)`` rows, one per whole file.

    A file is read whole so its lines keep their numbers; feed files are bounded shards.
    """
    return spark.read.option("wholetext", "true").text(path).select(
        F.col("_metadata.file_name").alias("file"), "value")
