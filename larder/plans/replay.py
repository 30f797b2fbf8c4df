"""Rebuilding the product history from the raw table, and taking a load batch back out.

A snapshot after batch ``b`` sees the newest valid row of every product up to ``b``.  As batches are
the first thing that rows are ordered by, that is the newest row of the last batch that has the
product.  The whole history thus follows from one row per product and batch: in batch order, a row
opens a version where it differs from the one before.  All batches are replayed in one pass, however
many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.functions import text
from larder.operators.dedup import newest_per_key
from larder.plans.silver import cleaned_columns, raw_products, silver_candidates
from larder.schemas import LINEAGE_FIELDS, PRODUCT_FIELDS, PRODUCT_TRACKED
from larder.session import new_work_dir
from larder.sources.tables import TableStore

# The batch taken out when the caller names none: the last weekly load.
RETRACTED_BATCH = 16


def history_by_batch(raw: DataFrame) -> DataFrame:
    """Every product version with the batches that opened and closed it.

    Equals merging a snapshot after each batch, in order, into an empty history.  A product that is
    absent from a batch keeps its version; earlier values that return open a new one.
    """
    needed = silver_candidates(raw).select("__id", "__name", *[c for c in PRODUCT_TRACKED if c != "product_name"],
                                           *LINEAGE_FIELDS)
    rows = newest_per_key(needed, ["__id", "_batch_id"], LINEAGE_FIELDS).select(
        F.col("__id").alias("id"), F.col("_batch_id").alias("from_batch"), text.clean_code("code").alias("code"),
        F.col("__name").alias("product_name"), text.clean_ingredients("ingredients_text").alias("ingredients_text"),
        text.clean_grade("nutriscore_grade").alias("nutriscore_grade"))
    in_order = Window.partitionBy("id").orderBy("from_batch")
    values = F.struct(*PRODUCT_TRACKED)
    versions = rows.withColumn("__before", F.lag(values).over(in_order)).where(
        F.col("__before").isNull() | ~F.col("__before").eqNullSafe(values))
    return versions.select("id", *PRODUCT_TRACKED, "from_batch",
                           F.lead("from_batch").over(in_order).alias("to_batch"))


def _equal(left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(left)[c].eqNullSafe(F.col(right)[c]) for c in PRODUCT_FIELDS])


def retraction_effects(raw: DataFrame, batch: int) -> DataFrame:
    """What becomes of each silver product whose row came from ``batch`` once that batch is gone.

    ``effect`` is ``removed`` if no other valid row is left, ``unchanged`` if the row that takes its
    place has the same cleaned values, else ``reverted``.  The newest row of the batch and that of
    all others decide, so each product sends two rows at most from every task.
    """
    faulty = F.col("_batch_id") == batch
    newest = newest_per_key(silver_candidates(raw).withColumn("__faulty", faulty), ["__id", "__faulty"], LINEAGE_FIELDS)
    rows = newest.select("__faulty", F.struct(*LINEAGE_FIELDS).alias("place"),
                         F.struct(*cleaned_columns("__id", "__name")).alias("product"))
    row = F.struct("place", "product")
    sides = rows.groupBy(F.col("product.id").alias("id")).agg(
        F.first(F.when(F.col("__faulty"), row), ignorenulls=True).alias("gone"),
        F.first(F.when(~F.col("__faulty"), row), ignorenulls=True).alias("left"))
    kept = sides.where(F.col("left").isNull() | (F.col("gone.place") > F.col("left.place"))).where("gone is not null")
    pairs = kept.select("id", F.col("gone.product").alias("before"), F.col("left.product").alias("after"),
                        F.col("left.place._batch_id").alias("fallback_batch"))
    effect = (F.when(F.col("after").isNull(), "removed").when(_equal("before", "after"), "unchanged")
              .otherwise("reverted"))
    return pairs.select("id", effect.alias("effect"), "fallback_batch")


def retract_batch(store: TableStore, raw: DataFrame, load_log: DataFrame, batch: int, run_ts=RUN_TS) -> None:
    """Write the raw table and the load log without ``batch`` and publish both at once.

    A run that stops before its end leaves the present versions of both in place.  The batch's files
    are no longer logged, so the next load takes them again.  A batch that doesn't occur changes
    nothing: no version is written.
    """
    if not (raw.where(F.col("_batch_id") == batch).limit(1).count()
            or load_log.where(F.col("batch_id") == batch).limit(1).count()):
        return
    store.write("products_raw", raw.where(F.col("_batch_id") != batch), run_ts)
    store.write("load_log", load_log.where(F.col("batch_id") != batch), run_ts)
    store.commit()


# Entry points over a catalog folder.

def rebuild_product_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The product history replayed from all raw batches, written as a new version of its table."""
    store = TableStore(spark, store_root or new_work_dir(spark, "rebuilt-history"))
    rebuilt = store.write("product_history_by_batch", history_by_batch(raw_products(spark, folder)), RUN_TS)
    store.commit()
    return rebuilt


def retract_load_batch(spark: SparkSession, folder: str, batch: int = RETRACTED_BATCH,
                       store_root: str | None = None) -> DataFrame:
    """Take a faulty batch out of the raw table and the load log; returns what it changes in silver."""
    raw = raw_products(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "retraction"))
    retract_batch(store, raw, catalog.read_table(spark, folder, "load_log"), batch)
    return retraction_effects(raw, batch)
