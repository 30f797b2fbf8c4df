"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   rank_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``row_number() = 1`` so Catalyst plans a partial group limit
    before the shuffle: each map task forwards at most one row per key, so a
    key holding a large share of the rows does not overload its reducer.
    Ties can only be exact repeats, so any copy serves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    rn = rank_col or "__rn"
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1)
    return out if rank_col else out.drop(rn)
