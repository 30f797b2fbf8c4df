"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["products_raw", "api_pages", "fetch_attempts", "crawl_manifest", "landed_files",
          "load_log", "product_history", "member_history", "fact_archive", "curated_aliases"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _Approx(v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


class _Approx(float):
    """A float that compares equal to floats within a relative 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark result and the statement's rows."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got, want = normalise(spark_rows(spark_df)), normalise(expected)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected, {sum(missing.values())} missing rows")
        problems += [f"  unexpected {r}" for r in list(extra)[:limit]]
        problems += [f"  missing    {r}" for r in list(missing)[:limit]]
    return problems
