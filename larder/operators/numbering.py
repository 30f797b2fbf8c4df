"""Global row numbers in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the caller supplies a bucket expression that never decreases along
the sort order (for hashed keys, a prefix of the hash).  Rows are numbered
within their bucket in parallel, and each bucket's offset is the running sum
of the sizes of the buckets before it.  The offsets table has one row per
bucket, so its size is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize


def number_in_order(df: DataFrame, bucket: Column, order: Sequence[Column],
                    out: str = "row_id", extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` over the whole frame.

    ``extra`` adds window columns computed over the same bucket window (for
    example ``lag`` to find the first row of a group), so they share its sort.
    ``order`` must be a total order up to rows that are interchangeable.
    """
    # Written once: the numbering and the bucket sizes need different columns, so
    # Spark would otherwise compute the rows for each of them.
    d = materialize(df.withColumn("__bucket", bucket), "rows-to-number")
    w = Window.partitionBy("__bucket").orderBy(*order)
    numbered = d.withColumn("__rn", F.row_number().over(w))
    for name, expr in (extra or {}).items():
        numbered = numbered.withColumn(name, expr.over(w))
    sizes = d.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # The offsets table holds one row per bucket: a bounded broadcast.
    return (numbered.join(F.broadcast(offsets), "__bucket")
            .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("long"))
            .drop("__bucket", "__offset", "__rn"))


def hash_prefix_bucket(keys: Sequence[str], digits: int) -> Column:
    """Bucket for an order over hex-hash keys sorted ascending with NULLs last.

    The bucket is the number of leading NULL keys followed by the first
    ``digits`` hex digits of the first non-NULL key, which never decreases
    along that order and spreads rows whose leading keys are NULL.
    """
    expr = F.lit(str(len(keys)))
    for i in reversed(range(len(keys))):
        k = F.col(keys[i])
        expr = F.when(k.isNotNull(), F.concat(F.lit(str(i)), F.substring(k, 1, digits))).otherwise(expr)
    return expr
