"""Slowly changing dimension Type 2 merges on Parquet tables.

A history table holds versions ``[valid_from, valid_to)``; ``valid_to`` NULL
marks the open version.  A run compares the source with the open versions on
the key: new keys are inserted, keys whose tracked columns differ get their
open version closed at the run time and a new version from it, and keys absent
from the source stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    """NULL-safe equality of every listed column between two aliases."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def scd2_merge(history: DataFrame, source: DataFrame, key: str,
               tracked: Sequence[str], run_ts: datetime,
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Return the whole history after merging ``source`` at ``run_ts``.

    ``source`` must hold one row per key.  Untracked columns of a stored
    version never change.  New versions take their other columns from the
    source (columns the source lacks are NULL).  Running the merge again with
    the same source changes nothing.  A version that began at ``run_ts`` itself
    is replaced rather than closed, so no interval is empty and no key repeats.
    A run time before the newest version is refused.
    """
    cols = history.columns
    ts = F.lit(run_ts).cast("timestamp")
    if history.where(F.col(valid_from) > ts).limit(1).count():
        raise ValueError(f"run time {run_ts} is earlier than the newest version in the history")
    open_rows = history.where(F.col(valid_to).isNull())
    closed_rows = history.where(F.col(valid_to).isNotNull())

    # Open versions, closed at run_ts when the source row for the key differs.
    src_tracked = source.select(key, *tracked)
    joined = open_rows.alias("h").join(
        src_tracked.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "left")
    differs = F.col(f"s.{key}").isNotNull() & ~_same(tracked, "h", "s")
    replaced = differs & (F.col(f"h.{valid_from}") == ts)
    reviewed = joined.where(~replaced).select(*[
        (F.when(differs, ts).otherwise(F.col(f"h.{c}")) if c == valid_to else F.col(f"h.{c}")).alias(c)
        for c in cols
    ])

    # Source rows with no open version equal to them on the tracked columns.
    cond = (F.col(f"s.{key}") == F.col(f"h.{key}")) & _same(tracked, "s", "h")
    inserts = source.alias("s").join(
        open_rows.select(key, *tracked).alias("h"), cond, "left_anti")
    new_rows = inserts.select(*[
        (ts if c == valid_from else
         F.lit(None).cast("timestamp") if c == valid_to else
         F.col(c) if c in source.columns else F.lit(None)).alias(c)
        for c in cols
    ])
    return closed_rows.unionByName(reviewed).unionByName(
        new_rows.select(*[F.col(c).cast(history.schema[c].dataType) for c in cols]))


class DuplicateKeyError(ValueError):
    """The source of a merge holds a key more than once."""


def require_unique_keys(source: DataFrame, key: str) -> None:
    """Refuse a merge source that holds a key twice (one aggregation, stops at the first)."""
    repeated = source.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"merge source repeats {key} {repeated[0][key]!r}")


def classify_changes(history: DataFrame, source: DataFrame, key: str,
                     tracked: Sequence[str], valid_to: str = "valid_to",
                     valid_from: str = "valid_from") -> DataFrame:
    """Per key in the source or open in the history: new, changed, unchanged or absent.

    Returns one row per key: ``key, change_kind`` plus the open version's and
    the source's tracked values prefixed ``old_`` and ``new_``.  A key is
    unchanged when some open version equals the source row, as the merge
    then keeps that version.  Where a broken history leaves several open
    versions, the old values come from the matching one, else the newest.
    """
    o = history.where(F.col(valid_to).isNull()).select(
        F.col(key).alias("__ok"), F.col(valid_from).alias("__from"),
        *[F.col(c).alias(f"old_{c}") for c in tracked])
    s = source.select(F.col(key).alias("__sk"), *[F.col(c).alias(f"new_{c}") for c in tracked])
    j = o.join(s, F.col("__ok") == F.col("__sk"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in tracked])
    pairs = j.select(
        F.coalesce("__sk", "__ok").alias(key),
        F.col("__ok").isNotNull().alias("__has_old"), F.col("__sk").isNotNull().alias("__has_new"),
        (F.col("__ok").isNotNull() & F.col("__sk").isNotNull() & same).alias("__same"),
        F.struct(*[f"old_{c}" for c in tracked]).alias("__old"),
        F.struct(*[f"new_{c}" for c in tracked]).alias("__new"), "__from")
    per_key = pairs.groupBy(key).agg(
        F.max("__has_old").alias("__has_old"), F.max("__has_new").alias("__has_new"),
        F.max("__same").alias("__same"),
        F.max_by("__old", F.struct("__same", "__from")).alias("__old"),
        F.max_by("__new", F.col("__has_new")).alias("__new"))
    kind = (F.when(~F.col("__has_old"), F.lit("new"))
            .when(~F.col("__has_new"), F.lit("absent"))
            .when(F.col("__same"), F.lit("unchanged"))
            .otherwise(F.lit("changed")))
    return per_key.select(key, kind.alias("change_kind"),
                          *[F.col("__old")[f"old_{c}"].alias(f"old_{c}") for c in tracked],
                          *[F.col("__new")[f"new_{c}"].alias(f"new_{c}") for c in tracked])


def add_new_members(history: DataFrame, members: DataFrame, keys: Sequence[str],
                    run_ts: datetime, loaded_at: str = "loaded_at",
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Insert-only history: members not yet present are added from ``run_ts``.

    Members are only ever added, so the merge is an anti-join and a union;
    members no longer seen stay current.
    """
    ts = F.lit(run_ts).cast("timestamp")
    new = members.select(*keys).join(history.select(*keys), list(keys), "left_anti")
    added = new.select(*keys, ts.alias(loaded_at), ts.alias(valid_from),
                       F.lit(None).cast("timestamp").alias(valid_to))
    return history.unionByName(added.select(*history.columns))
