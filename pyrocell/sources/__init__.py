"""Readers: named Parquet tables, snapshot folders, raw CSV feed lines and SQLite tables."""

from pyrocell.sources.tables import read_table
from pyrocell.sources.feed_urls import read_feed_urls
from pyrocell.sources.database import read_sqlite_table
from pyrocell.sources.snapshots import list_snapshots, latest_snapshot, read_latest_snapshot, rows_of_latest_label
from pyrocell.sources.feed_csv import parse_feed_lines, parse_feed_files, read_feed_files, feed_lines_from_text

__all__ = [
    "read_table", "read_feed_urls", "read_sqlite_table", "list_snapshots", "latest_snapshot", "read_latest_snapshot", "rows_of_latest_label",
    "parse_feed_lines", "parse_feed_files", "read_feed_files", "feed_lines_from_text",
]
