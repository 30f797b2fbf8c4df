"""Product and member histories (SCD Type 2) and queries over them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import catalog
from larder.config import AS_OF_TS, RUN_TS
from larder.operators.scd2 import add_new_members, classify_changes, require_unique_keys, scd2_merge
from larder.plans.warehouse import from_folder
from larder.schemas import PRODUCT_TRACKED


def snapshot_product_history(history: DataFrame, silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Merge silver products into the product history on ``id``."""
    return scd2_merge(history, silver, "id", PRODUCT_TRACKED, run_ts)


def snapshot_member_history(history: DataFrame, members: DataFrame, run_ts: datetime) -> DataFrame:
    """Add members not yet in the member history; nothing is ever closed."""
    return add_new_members(history, members, ["kind", "member"], run_ts)


def product_changes(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Per id: new, changed, unchanged or absent, with old and new grade."""
    c = classify_changes(history, silver, "id", PRODUCT_TRACKED)
    return c.select("id", "change_kind", F.col("old_nutriscore_grade").alias("old_grade"),
                    F.col("new_nutriscore_grade").alias("new_grade"))


def change_summary(history: DataFrame, silver: DataFrame, after: DataFrame) -> DataFrame:
    """One row of counts describing a snapshot run."""
    kinds = classify_changes(history, silver, "id", PRODUCT_TRACKED)
    counts = kinds.agg(*[F.count_if(F.col("change_kind") == k).alias(f"{k}_products")
                         for k in ("new", "changed", "unchanged", "absent")])
    # The history sizes are scalar subqueries evaluated once each.
    before = history.select(F.count(F.lit(1))).scalar()
    rows_after = after.select(F.count(F.lit(1))).scalar()
    return counts.select("*", before.alias("history_rows_before"), rows_after.alias("history_rows_after"))


def versions_with_predecessor(history: DataFrame) -> DataFrame:
    """Each version with the tracked values of the previous version of its id."""
    w = Window.partitionBy("id").orderBy("valid_from")
    cols = ["code", "product_name", "ingredients_text", "nutriscore_grade"]
    out = history.select("id", "valid_from", *cols)
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out.withColumn("has_prev", F.lag(F.lit(1)).over(w).isNotNull())


def change_log(history: DataFrame) -> DataFrame:
    """For every version after the first: which tracked attributes changed."""
    v = versions_with_predecessor(history).where("has_prev")
    flag = {"code": "code_changed", "product_name": "name_changed",
            "ingredients_text": "ingredients_changed", "nutriscore_grade": "grade_changed"}
    return v.select("id", F.col("valid_from").alias("changed_at"),
                    *[(~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias(name) for c, name in flag.items()])


def transitions(history: DataFrame) -> DataFrame:
    """Counts of grade moves between consecutive versions."""
    v = versions_with_predecessor(history).where("has_prev")
    return (v.groupBy(F.col("prev_nutriscore_grade").alias("from_grade"),
                      F.col("nutriscore_grade").alias("to_grade"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The version of each product valid at ``instant`` (half-open intervals)."""
    t = F.lit(instant).cast("timestamp")
    return (history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
            .select("id", "code", "product_name", "ingredients_text", "nutriscore_grade",
                    "valid_from", "valid_to"))


def integrity_violations(history: DataFrame) -> DataFrame:
    """Per id: open versions, overlapping version pairs and empty intervals.

    Overlapping pairs are counted with a sweep instead of pairing versions:
    after ordering an id's non-empty intervals by start, interval ``i``
    overlaps every earlier interval that has not ended by its start.  Every
    version gives a start event and every closed non-empty version an end
    event; ends sort first at equal instants (intervals are half-open).  One
    window over the id's events yields the running counts, and the per-id
    totals aggregate on the same partitioning, so the history is shuffled once.
    """
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    starts = history.select(
        "id", F.col("valid_from").alias("t"), F.lit(1).alias("is_start"),
        nonempty.cast("int").alias("opens"), F.lit(0).alias("closes"),
        F.col("valid_to").isNull().cast("int").alias("is_open"),
        F.coalesce((F.col("valid_to") <= F.col("valid_from")).cast("int"), F.lit(0)).alias("is_empty"))
    ends = history.where(F.col("valid_to").isNotNull() & nonempty).select(
        "id", F.col("valid_to").alias("t"), F.lit(0).alias("is_start"), F.lit(0).alias("opens"),
        F.lit(1).alias("closes"), F.lit(0).alias("is_open"), F.lit(0).alias("is_empty"))
    w = (Window.partitionBy("id").orderBy("t", "is_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    ev = starts.unionByName(ends).select(
        "id", "opens", "is_open", "is_empty",
        (F.coalesce(F.sum("opens").over(w), F.lit(0))
         - F.coalesce(F.sum("closes").over(w), F.lit(0))).alias("open_before"))
    return ev.groupBy("id").agg(
        F.sum("is_open").cast("long").alias("open_versions"),
        F.sum(F.when(F.col("opens") == 1, F.col("open_before")).otherwise(F.lit(0))).cast("long").alias("overlaps"),
        F.sum("is_empty").cast("long").alias("empty_intervals"))


# Entry points over a catalog folder.

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, "product_history")


def snapshot_products(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The product history after merging the current silver products.

    Refuses a source that repeats an id.
    """
    w = from_folder(spark, folder, run_ts)
    require_unique_keys(w.silver_products, "id")
    return w.snap_products


def snapshot_members(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The member history after adding newly seen members."""
    return from_folder(spark, folder, run_ts).snap_members


def snapshot_product_changes(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Audit list of a snapshot run: each id as new, changed, unchanged or absent."""
    w = from_folder(spark, folder, run_ts)
    return product_changes(w.product_history, w.silver_products)


def snapshot_change_summary(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Counts of new, changed, unchanged and absent products, and history sizes."""
    w = from_folder(spark, folder, run_ts)
    return change_summary(w.product_history, w.silver_products, w.snap_products)


def product_as_of(spark: SparkSession, folder: str, instant: datetime = AS_OF_TS) -> DataFrame:
    """The version of each product valid at ``instant``."""
    return as_of(_history(spark, folder), instant)


def product_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which tracked attributes changed at each new product version."""
    return change_log(_history(spark, folder))


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How grades moved between consecutive versions."""
    return transitions(_history(spark, folder))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose history breaks the SCD Type 2 rules."""
    v = integrity_violations(_history(spark, folder))
    return v.where((F.col("open_versions") != 1) | (F.col("overlaps") > 0) | (F.col("empty_intervals") > 0))
