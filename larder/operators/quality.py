"""Key checks: repeated keys, NULL counts and declared column checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: Column | str, label: str) -> DataFrame:
    """Groups of more than one row per key: ``check_type, key_value, occurrence_count, duplicate_count``.

    NULL keys form one group.  Partial aggregation combines counts before the
    shuffle, so a hot key costs one row per map task.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (df.groupBy(k.cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrence_count"))
            .where(F.col("occurrence_count") > 1)
            .select(F.lit(label).alias("check_type"), "key_value", "occurrence_count",
                    (F.col("occurrence_count") - 1).alias("duplicate_count")))


def key_checks(df: DataFrame, column: str, unique_where: Column | None = None) -> DataFrame:
    """One aggregation giving both checks of a column.

    Returns one row: ``unique_failures`` (distinct non-NULL values found in
    more than one row, counting only rows where ``unique_where`` holds) and
    ``null_failures`` (rows where the column is NULL).
    """
    counted = F.lit(1) if unique_where is None else F.when(unique_where, F.lit(1))
    per_key = df.groupBy(column).agg(F.count(counted).alias("__n"), F.count(F.lit(1)).alias("__rows"))
    key = F.col(column)
    return per_key.agg(
        F.count_if(key.isNotNull() & (F.col("__n") > 1)).alias("unique_failures"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("__rows"))), F.lit(0)).cast("long").alias("null_failures"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failures``: distinct non-NULL values found in more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.count(F.lit(1)).alias("failures")))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failures``: rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
