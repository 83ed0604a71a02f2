"""Keyed deduplication with a repeatable survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def least_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the least by ``order`` (ascending, nulls first), all columns from it.

    A grouped ``min`` over a struct aggregates partially before the shuffle, so a hot key
    (even a null key holding a large share of rows) costs one row per map task, never a whole
    group in one task.  Columns not in ``keys`` or ``order`` are dropped.
    """
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(*order)).alias("_least"))
            .select(*keys, *[F.col("_least")[c].alias(c) for c in order]))


def greatest_row_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` then ``values``, with ``values`` taken from it."""
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(*order, *values)).alias("_top"))
            .select(*keys, *[F.col("_top")[c].alias(c) for c in order + values]))
