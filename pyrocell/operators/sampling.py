"""Reproducible row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_UNIT = float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of ``seed`` and the row's key mapped to [0, 1), so the same seed over the
    same rows keeps the same rows however the input is split into tasks (``DataFrame.sample``
    depends on the partitioning).  No shuffle; the filter runs in the scan's stage.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)
    return df.where(u < F.lit(float(fraction)))
