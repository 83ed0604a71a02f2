"""SQLite tables as a Spark data source, read in parallel by rowid range.

Register once per session with ``register_sqlite(spark)``, then
``spark.read.format("sqlite_table").option("path", db).option("table", "Fires").load()``.
Options: ``numPartitions`` (default 4) splits [min(rowid), max(rowid)] into ranges, one task
each; ``columns`` (comma list) reads only those columns, so a large blob column is never read.
The database file must be readable by every executor (a shared path).
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Declared SQLite column types (by affinity) and the Spark type each maps to.
_AFFINITY = [("INT", "bigint"), ("CHAR", "string"), ("CLOB", "string"), ("TEXT", "string"),
             ("BLOB", "binary"), ("REAL", "double"), ("FLOA", "double"), ("DOUB", "double")]


def _spark_type(declared: str) -> str:
    d = (declared or "").upper()
    for token, spark_type in _AFFINITY:
        if token in d:
            return spark_type
    return "binary" if not d else "double"


def sqlite_columns(path: str, table: str) -> list[tuple[str, str]]:
    """``(name, spark type)`` of a table's columns in declared order."""
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        rows = con.execute(f'PRAGMA table_info("{table}")').fetchall()
    if not rows:
        raise ValueError(f"table {table} not found in {path}")
    return [(r[1], _spark_type(r[2])) for r in rows]


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options["table"]
        self.n = int(options.get("numPartitions", "4"))
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        if lo is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(hi - lo + 1) // self.n))
        return [RowidRange(s, min(hi, s + step - 1)) for s in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange):
        cols = ", ".join(f'"{c}"' for c in self.names)
        sql = f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid'
        con = sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)
        try:
            for row in con.execute(sql, (partition.lo, partition.hi)):
                yield tuple(row)
        finally:
            con.close()


class SqliteTable(DataSource):
    @classmethod
    def name(cls):
        return "sqlite_table"

    def schema(self):
        cols = sqlite_columns(self.options["path"], self.options["table"])
        wanted = self.options.get("columns")
        if wanted:
            keep = [c.strip() for c in wanted.split(",")]
            types = dict(cols)
            missing = [c for c in keep if c not in types]
            if missing:
                raise ValueError(f"columns not in table: {missing}")
            cols = [(c, types[c]) for c in keep]
        return ", ".join(f"`{n}` {t}" for n, t in cols)

    def reader(self, schema):
        return SqliteReader(self.options, schema)


def register_sqlite(spark: SparkSession) -> None:
    spark.dataSource.register(SqliteTable)


def read_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 4,
                      exclude: list[str] | None = None):
    """A SQLite table as a DataFrame, read in ``partitions`` rowid ranges, without ``exclude`` columns.

    Every excluded column must exist; a missing one is an error rather than silently ignored.
    """
    register_sqlite(spark)
    cols = [n for n, _ in sqlite_columns(path, table)]
    exclude = exclude or []
    missing = [c for c in exclude if c not in cols]
    if missing:
        raise ValueError(f"columns to drop are not in {table}: {missing}")
    keep = [c for c in cols if c not in exclude]
    return (spark.read.format("sqlite_table").option("path", path).option("table", table)
            .option("numPartitions", str(partitions)).option("columns", ",".join(keep)).load())
