"""JSON encoding and decoding of topic messages and lookup responses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from pyrocell.functions.dates import iso_utc_text
from pyrocell.schemas import WEATHER_BODY

# Text a numeric message field may hold: a decimal number with an optional exponent, or nan in any
# case, with optional sign and outer white space.
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*$"


def _json_value(c: Column, dtype: T.DataType) -> Column:
    """One JSON value as text: numbers bare (NaN and infinities as bare tokens), text escaped,
    timestamps as ISO-8601 UTC text, null as ``null``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = (F.when(F.isnan(c), F.lit("NaN"))
                .when(c == float("inf"), F.lit("Infinity"))
                .when(c == float("-inf"), F.lit("-Infinity"))
                .otherwise(c.cast("string")))
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)):
        text = c.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    else:
        if isinstance(dtype, T.TimestampType):
            c = iso_utc_text(c)
        quoted = F.to_json(F.array(c.cast("string")))
        text = F.regexp_extract(quoted, r"(?s)^\[(.*)\]$", 1)
    return F.coalesce(text, F.lit("null"))


def json_object(df: DataFrame, fields: list[tuple[str, str]]) -> Column:
    """A JSON object with one member per ``(key, column)``; null members are written, not omitted."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = [F.lit("{")]
    for i, (key, name) in enumerate(fields):
        parts.append(F.lit(("" if i == 0 else ", ") + '"' + key + '": '))
        parts.append(_json_value(F.col(name), types[name]))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def lenient_double(as_double: Column, as_text: Column) -> Column:
    """A numeric message field: a JSON number (bare NaN included) or text holding a number."""
    # The parser also takes bare infinities, which are no numbers in a message.
    finite = F.when(F.abs(as_double) != float("inf"), as_double)
    return F.coalesce(finite, F.when(as_text.rlike(NUMBER_TEXT), as_text.try_cast("double")))


def _whole(data: Column) -> Column:
    """Whether the payload is UTF-8 text holding one JSON object.

    The parser stops after one value.  So the payload is read as the first of two elements,
    before its own checksum: text after the object would add elements or break the array.
    """
    text = data.cast("string")
    mark = F.xxhash64(text).cast("string")
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]')), T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"})
    # Read in one place only, as each place that reads the array would parse the payload again.
    one = (F.slice(framed, 2, 2) == F.array(mark)) & text.rlike(r"^\s*\{")
    return F.is_valid_utf8(data) & F.coalesce(one, F.lit(False))


def _fields(data: Column, fields: list[str], numeric: list[str]) -> Column:
    """The payload's fields, those in ``numeric`` as doubles and the others as text."""
    types = [T.StructField(f, T.DoubleType() if f in numeric else T.StringType()) for f in fields]
    return F.from_json(data.cast("string"), T.StructType(types), {"allowSingleQuotes": "false"})


def _number_texts(data: Column, values: Column, numeric: list[str]) -> Column:
    """The numeric fields as text if one of them has no finite double: it is absent, quoted or no number."""
    unclear = F.lit(False)
    for f in numeric:
        unclear = unclear | values[f].isNull() | (F.abs(values[f]) == float("inf"))
    return F.when(unclear, _fields(data, numeric, []))


def decode_message(data: Column, fields: list[str], numeric: list[str]) -> Column:
    """Decode a UTF-8 JSON payload into a struct of the declared fields plus ``reject_reason``.

    Numeric fields become doubles; the others stay text.  ``reject_reason`` is null for a good
    message, ``invalid_json`` when the bytes are not UTF-8 text holding one JSON object, and
    ``bad_number`` when a numeric field holds text that is not a number.  Null or absent fields
    are null.  Two parses are needed: one tells whether all of the text is one object, one reads
    the fields.  Only where a number is missing, a third reads it as text, which keeps quoted numbers.
    Over a DataFrame prefer ``decode_messages``, which does each parse once.
    """
    values = _fields(data, fields, numeric)
    return _decoded_struct(values, _number_texts(data, values, numeric), _whole(data), fields, numeric)


def decode_messages(df: DataFrame, data: str, fields: list[str], numeric: list[str], out: str = "m") -> DataFrame:
    """``df`` with column ``out`` holding ``decode_message`` of ``data``, each parse done once.

    The parses are produced by one-row generators, whose outputs are computed once per row
    and cannot be inlined into later filters or projections that read several fields.
    """
    once = lambda **parses: F.inline(F.array(F.struct(*[parse.alias(name) for name, parse in parses.items()])))
    parsed = df.select("*", once(_values=_fields(F.col(data), fields, numeric), _whole=_whole(F.col(data))))
    parsed = parsed.select("*", once(_texts=_number_texts(F.col(data), F.col("_values"), numeric)))
    struct = _decoded_struct(F.col("_values"), F.col("_texts"), F.col("_whole"), fields, numeric)
    return parsed.withColumn(out, struct).drop("_values", "_texts", "_whole")


def _decoded_struct(values: Column, texts: Column, whole: Column, fields: list[str], numeric: list[str]) -> Column:
    read = {f: lenient_double(values[f], texts[f]) if f in numeric else values[f] for f in fields}
    bad = F.lit(False)
    for f in numeric:
        bad = bad | (texts[f].isNotNull() & read[f].isNull())
    reason = F.when(~whole | values.isNull(), F.lit("invalid_json")).when(bad, F.lit("bad_number"))
    return F.struct(*[read[f].alias(f) for f in fields], reason.alias("reject_reason"))


def _integral(c: Column) -> Column:
    return F.when(~F.isnan(c), c.try_cast("long"))


def with_weather_measures(df: DataFrame, body: str) -> DataFrame:
    """``df`` plus temperature, humidity, wind_speed and pressure parsed from column ``body``,
    each body parsed once per row (through a one-row generator, as in ``decode_messages``)."""
    parsed = df.select("*", F.inline(F.array(F.struct(F.from_json(F.col(body), WEATHER_BODY).alias("_body")))))
    b = F.col("_body")
    return parsed.select(
        *[F.col(c) for c in df.columns],
        b["main"]["temp"].alias("temperature"), _integral(b["main"]["humidity"]).alias("humidity"),
        b["wind"]["speed"].alias("wind_speed"), _integral(b["main"]["pressure"]).alias("pressure"))


def extract_weather_measures(body) -> list[Column]:
    """temperature, humidity, wind_speed and pressure from a lookup response body.

    humidity and pressure are integers (57.0 gives 57); a missing object or field gives null.
    """
    body = F.col(body) if isinstance(body, str) else body
    b = F.from_json(body, WEATHER_BODY)
    return [
        b["main"]["temp"].alias("temperature"),
        _integral(b["main"]["humidity"]).alias("humidity"),
        b["wind"]["speed"].alias("wind_speed"),
        _integral(b["main"]["pressure"]).alias("pressure"),
    ]
