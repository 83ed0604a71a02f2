"""Grid cells: coordinates rounded to a fixed number of decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a double is null or NaN (both count as missing)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def round_half_away(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, ties away from zero, on its shortest decimal text.

    Spark's ``round`` on doubles rounds the decimal value as written (1.005 -> 1.01), which is
    what a grid cell needs; ``bround`` would round ties to even.  NaN gives null.
    """
    c = _col(c)
    return F.when(~F.isnan(c), F.round(c, scale))


def grid_cell(lat, lon, scale: int = 2, names=("lat_round", "lon_round")) -> list[Column]:
    """The two cell columns of a point at ``scale`` decimals."""
    return [round_half_away(lat, scale).alias(names[0]), round_half_away(lon, scale).alias(names[1])]


def valid_point(lat="latitude", lon="longitude") -> Column:
    """Coordinates present, not NaN and within [-90, 90] x [-180, 180], bounds inclusive."""
    lat, lon = _col(lat), _col(lon)
    return (~is_missing(lat) & ~is_missing(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
