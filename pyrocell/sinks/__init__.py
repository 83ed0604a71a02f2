"""Writers: snapshots, safely replaced served tables, appends and load-once tables."""

from pyrocell.sinks.writes import (
    write_parquet, write_snapshot, write_snapshots, replace_table, read_served, append_table,
    load_if_empty, SnapshotExistsError, write_once, complete_parts,
)

__all__ = [
    "write_parquet", "write_snapshot", "write_snapshots", "replace_table", "read_served",
    "append_table", "load_if_empty", "SnapshotExistsError", "write_once", "complete_parts",
]
