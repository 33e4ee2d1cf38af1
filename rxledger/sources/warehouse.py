"""Versioned Parquet warehouse tables with an append-only commit log.

Each write of a table goes to a new folder ``<root>/<table>/<version>``; only
after Spark has finished writing it (its output committer has published every
task's file) is one row per table appended to ``<root>/_commits``. Readers take
the latest committed version, so they never see a half-written table, and a
job stopped mid-write leaves an uncommitted folder that nothing reads. Several
tables committed together (claims and their audit rows) share one commit file,
so they become visible together.

Tables written in ``append`` mode (the audit and issue logs) are the union of
all their committed parts; nothing already committed is ever rewritten.

A large table that small batches change can be written in buckets of its key.
A change then rewrites only the buckets that hold its keys; the table is the
latest version of each bucket.

A ``Warehouse`` object is meant to be the only writer of its folder while it
lives: it reads the commit log once and then keeps it current with its own
commits.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of a table. Stored tables depend on it.
BUCKETS = 64

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    # ------------------------------------------------------------ commit log
    def commits(self) -> list:
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
            except AnalysisException:
                rows = []
            self._log = sorted(rows, key=lambda r: r.seq)
        return list(self._log)

    def _next_seq(self) -> int:
        rows = self.commits()
        return (rows[-1].seq + 1) if rows else 0

    def commit(self, entries: list[tuple[str, str, str, int]], note: str = "") -> None:
        """Publishes written versions: entries of (table, version, mode, rows)."""
        seq = self._next_seq()
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(seq + i, t, v, m, n, now, note) for i, (t, v, m, n) in enumerate(entries)]
        frame = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._log = self.commits() + frame.collect()

    # ---------------------------------------------------------------- tables
    def stage(self, table: str, df: DataFrame, by: str | None = None) -> str:
        """Writes ``df`` as a new, not yet visible version of ``table``; returns the version."""
        version = f"v-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{table}/{version}", partitionBy=by)
        return version

    def stage_buckets(self, table: str, df: DataFrame, key: str) -> list[tuple[str, str, str, int]]:
        """Writes ``df`` as new, not yet visible versions of its keys' buckets; returns the entries to commit."""
        version = self.stage(table, df.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket"), by="bucket")
        counts = self.read_version(table, version).groupBy("bucket").count().collect()
        return [(table, f"{version}/bucket={b}", "bucket", n) for b, n in counts]

    def stage_whole(self, table: str, df: DataFrame, key: str) -> list[tuple[str, str, str, int]]:
        """Writes ``df`` to replace the whole table, in buckets if the table has them; returns the entries to commit."""
        if any("bucket=" in v for v in self.versions(table)):
            # The empty snapshot ends the buckets that get no rows.
            return [(table, self.stage(table, df.limit(0)), "snapshot", 0), *self.stage_buckets(table, df, key)]
        version = self.stage(table, df)
        return [(table, version, "snapshot", self.read_version(table, version).count())]

    def read_version(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/{version}")

    def versions(self, table: str) -> list[str]:
        """Committed versions that make up the current table (one, all parts of a log, or the last of each bucket)."""
        mine = [r for r in self.commits() if r.table_name == table]
        if not mine:
            return []
        last_snapshot = max((i for i, r in enumerate(mine) if r.mode == "snapshot"), default=-1)
        start = max(last_snapshot, 0)
        return list({r.version.partition("/")[2] or r.version: r.version for r in mine[start:]}.values())

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(self, table: str, schema: T.StructType | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The current table, or only some buckets of it."""
        versions = [v for v in self.versions(table) if buckets is None or "bucket=" not in v or int(v.rpartition("=")[2]) in buckets]
        if not versions:
            if schema is None:
                raise KeyError(f"table {table} has no committed version")
            # The filter tells the optimizer that there are no rows, so joins with a table not yet stored shuffle nothing.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.read_versions(table, versions, schema)

    def read_versions(self, table: str, versions: list[str], schema: T.StructType | None = None) -> DataFrame:
        paths = [f"{self.root}/{table}/{v}" for v in versions]
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def rows(self, table: str) -> int:
        return sum(r.rows for r in self.commits() if r.table_name == table and r.version in self.versions(table))

    def write(self, table: str, df: DataFrame, mode: str = "snapshot", rows: int | None = None) -> str:
        """Stages and commits ``df`` in one step; ``mode`` is ``snapshot`` or ``append``."""
        version = self.stage(table, df)
        n = self.read_version(table, version).count() if rows is None else rows
        self.commit([(table, version, mode, n)])
        return version
