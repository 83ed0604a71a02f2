"""Helpers for the DuckDB reference SQL kept beside the jobs."""

import re

_ISNAN = re.compile(r"isnan\((\w+)\)")


def portable_nan_checks(sql: str) -> str:
    """Rewrite ``isnan(col)`` so it also catches NaN values that DuckDB's Parquet reader reports
    as not-NaN (their text form is still ``nan``)."""
    return _ISNAN.sub(r"(isnan(\1) OR lower(CAST(\1 AS VARCHAR)) = 'nan')", sql)
