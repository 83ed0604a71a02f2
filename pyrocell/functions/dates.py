"""Date and time expressions: Julian days, snapshot labels, ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Julian days of 0001-01-01 and 10000-01-01: the range a Spark DATE can hold.
JD_MIN, JD_MAX = 1721425.5, 5373484.5
# Julian day of the Unix epoch and of the Modified Julian Day origin.
JD_UNIX_EPOCH, JD_MJD_ORIGIN = 2440587.5, 2400000.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(jd: Column) -> Column:
    return (jd >= F.lit(JD_MIN)) & (jd < F.lit(JD_MAX))


def julian_to_calendar_date(c) -> Column:
    """The UTC calendar date holding Julian day ``jd``: 1970-01-01 + floor(jd - 2440587.5)."""
    jd = _col(c)
    return F.when(_in_range(jd), F.date_from_unix_date(F.floor(jd - F.lit(JD_UNIX_EPOCH)).cast("int")))


def julian_to_reference_date(c) -> Column:
    """1858-11-16 plus trunc(jd - 2400000.5) days.

    This is how the served archive table has always dated fires: one day before the
    calendar date, because Modified Julian Day 0 is 1858-11-17.  Kept for compatibility.
    """
    jd = _col(c)
    days = (jd - F.lit(JD_MJD_ORIGIN)).cast("int")
    return F.when(_in_range(jd), F.date_add(F.lit("1858-11-16").cast("date"), days))


def julian_to_date(c, day_offset: int = 0) -> Column:
    """Calendar date of a Julian day shifted by ``day_offset`` days; null outside years 1-9999."""
    d = julian_to_calendar_date(c)
    return d if day_offset == 0 else F.date_add(d, day_offset)


def snapshot_label(ts) -> Column:
    """Sortable one-second UTC label ``yyyyMMdd_HHmmss``; the session time zone must be UTC."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def iso_utc_text(ts) -> Column:
    """ISO-8601 UTC text with six fraction digits and ``+00:00``; session time zone UTC."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def parse_iso_timestamp(c) -> Column:
    """Parse ISO-8601 text with an offset (fraction optional) to a timestamp; null if invalid."""
    c = _col(c)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def acquired_at(acq_date, acq_time) -> Column:
    """Acquisition instant from ``yyyy-MM-dd`` text and ``HHmm`` as a number; null if invalid."""
    d = F.try_to_date(_col(acq_date), "yyyy-MM-dd")
    t = _col(acq_time)
    hh, mm = F.floor(t / 100), t % 100
    ok = d.isNotNull() & t.isNotNull() & (t >= 0) & (hh < 24) & (mm < 60)
    secs = F.unix_timestamp(d.cast("timestamp")) + hh * 3600 + mm * 60
    return F.when(ok, F.timestamp_seconds(secs))
