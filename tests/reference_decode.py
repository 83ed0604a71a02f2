"""Plain-Python reading of topic messages, used to check the streaming jobs row by row."""

from __future__ import annotations

import json
import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

NUM = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*$")


def decode(data: bytes, fields, numeric):
    """(record, None) for a good payload, (None, reason) for a bad one."""
    try:
        obj = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, "invalid_json"
    if not isinstance(obj, dict):
        return None, "invalid_json"
    rec = {}
    for f in fields:
        v = obj.get(f)
        if f in numeric:
            if v is None:
                rec[f] = None
            elif isinstance(v, bool):
                return None, "bad_number"
            elif isinstance(v, (int, float)):
                rec[f] = float(v)
            elif isinstance(v, str) and NUM.match(v):
                rec[f] = float(v)
            else:
                return None, "bad_number"
        else:
            rec[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    return rec, None


def load(folder: str, table: str):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def parse_time(text):
    if text is None:
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def usable(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def round_half_away(x: float, scale: int = 2) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)) + 0.0
