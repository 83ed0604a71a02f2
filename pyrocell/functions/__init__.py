"""Column expressions used by the jobs; all run inside Spark's generated code, no Python UDFs."""

from pyrocell.functions.grid import grid_cell, round_half_away, valid_point, is_missing
from pyrocell.functions.labels import normalize_label
from pyrocell.functions.dates import (
    julian_to_date, julian_to_calendar_date, julian_to_reference_date, snapshot_label, iso_utc_text,
    parse_iso_timestamp, acquired_at,
)
from pyrocell.functions.json_codec import (
    json_object, decode_message, decode_messages, extract_weather_measures, with_weather_measures, lenient_double,
)
from pyrocell.functions.urls import build_request_url, shortest_decimal_text

__all__ = [
    "grid_cell", "round_half_away", "valid_point", "is_missing", "normalize_label",
    "julian_to_date", "julian_to_calendar_date", "julian_to_reference_date", "snapshot_label",
    "iso_utc_text", "parse_iso_timestamp", "acquired_at", "json_object", "decode_message", "decode_messages",
    "extract_weather_measures", "with_weather_measures", "lenient_double", "build_request_url", "shortest_decimal_text",
]
