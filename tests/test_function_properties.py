"""Column functions against plain-Python references on generated values."""

import csv
import json
import math
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from pyrocell.functions.dates import julian_to_calendar_date, julian_to_reference_date
from pyrocell.functions.grid import round_half_away
from pyrocell.functions.json_codec import decode_messages
from pyrocell.functions.labels import normalize_label
from pyrocell.functions.urls import shortest_decimal_text
from pyrocell.schemas import FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC
from pyrocell.sources.feed_csv import split_csv_line
from tests.reference_decode import decode

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
coords = st.integers(-18_000_000, 18_000_000).map(lambda i: i / 100_000)


def _col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


@SETTINGS
@given(st.lists(coords, min_size=1, max_size=40))
def test_rounding_is_half_away_on_written_value(spark, values):
    got = [r[0] for r in _col(spark, values, "x double").select(round_half_away("x", 2)).collect()]
    want = [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(coords, st.floats(min_value=-1e-3, max_value=1e-3, allow_nan=False),
                          st.floats(min_value=1e7, max_value=1e20)), min_size=1, max_size=40))
def test_shortest_decimal_text(spark, values):
    def positional(v):
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"
    got = [r[0] for r in _col(spark, values, "x double").select(shortest_decimal_text("x")).collect()]
    assert got == [positional(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ \t/-", max_size=12), min_size=1, max_size=30))
def test_label_tidying(spark, values):
    def ref(s):
        s = s.lower().strip(" ")
        return "".join(c.upper() if i == 0 or s[i - 1] == " " else c for i, c in enumerate(s))
    got = [r[0] for r in _col(spark, values, "s string").select(normalize_label("s")).collect()]
    assert got == [ref(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(2_300_000_0, 2_500_000_0).map(lambda i: i / 10), min_size=1, max_size=30))
def test_julian_dates(spark, values):
    rows = _col(spark, values, "jd double").select(julian_to_calendar_date("jd"), julian_to_reference_date("jd")).collect()
    for (cal, ref), jd in zip(rows, values):
        assert cal == date(1970, 1, 1) + timedelta(days=math.floor(jd - 2440587.5))
        assert ref == date(1858, 11, 16) + timedelta(days=int(jd - 2400000.5))


field = st.text(alphabet='ab1.,"é\u0085 ', max_size=6)


@SETTINGS
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_split_matches_python_csv(spark, rows):
    lines = []
    for fields in rows:
        buf = []
        for f in fields:
            buf.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
        lines.append(",".join(buf))
    got = [r[0] for r in _col(spark, lines, "line string").select(split_csv_line(F.col("line"))).collect()]
    want = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == want


payload_value = st.one_of(st.none(), st.floats(allow_infinity=False), st.integers(-1000, 1000),
                          st.sampled_from(["1.5", " 2 ", "NaN", "x", "", "1e3", "n/a"]), st.booleans(),
                          st.text(max_size=5))


@SETTINGS
@given(st.lists(st.dictionaries(st.sampled_from(FIRE_MESSAGE_FIELDS + ["extra"]), payload_value, max_size=6),
                min_size=1, max_size=20))
def test_payload_decoding_matches_python(spark, objs):
    payloads = [json.dumps(o).encode() for o in objs] + [b"{bad", b"[1]"]
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i long, data binary")
    got = {r["i"]: r["m"] for r in decode_messages(df, "data", FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC).collect()}
    for i, p in enumerate(payloads):
        rec, reason = decode(p, FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC)
        assert got[i]["reject_reason"] == reason, (p, got[i])
        if rec is None:
            continue
        for f in FIRE_MESSAGE_NUMERIC:
            a, b = got[i][f], rec[f]
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b, (p, f, a, b)
