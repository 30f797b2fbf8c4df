"""Versioned Parquet tables with a commit log.

Each write goes to a new folder ``<root>/<table>/<version>``; nothing that a
reader may be reading is ever overwritten.  Versions written by a run become
visible together when the run commits: one append to the commit log
``<root>/_commits`` after all its data is written.  A run that fails before
its commit leaves every previous version in place and readable.  The log also records each run's time, which lets a job
refuse to run at a time earlier than the last one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pending: list[tuple] = []

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest(self, table: str) -> dict | None:
        """The newest committed version of ``table`` (one log row), or None."""
        rows = (self.commits().where(F.col("table_name") == table)
                .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
        return rows[0].asDict() if rows else None

    def has_later_run(self, run_ts: datetime) -> bool:
        """True when a committed run is later than ``run_ts`` (compared in Spark, as instants)."""
        t = F.lit(run_ts).cast("timestamp")
        return self.commits().where(F.col("run_ts") > t).limit(1).count() > 0

    def read(self, table: str) -> DataFrame | None:
        commit = self.latest(table)
        return self.spark.read.parquet(commit["path"]) if commit else None

    def write(self, table: str, df: DataFrame, run_ts: datetime) -> DataFrame:
        """Write ``df`` as a new, not yet visible version of ``table``; return it read back."""
        version = f"{run_ts.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{version}"
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        self.pending.append((table, version, path, written.count(), run_ts))
        return written

    def commit(self) -> DataFrame:
        """Publish every version written since the last commit; returns their log rows."""
        now = datetime.now(timezone.utc)
        rows = [(*entry, now) for entry in self.pending]
        entries = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        self.pending = []
        return entries
