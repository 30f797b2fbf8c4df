"""The facts of all loads, seen with the dimension rows that were valid when they were loaded.

A dimension row is valid from ``valid_from`` up to, but not at, ``valid_to``.  The few versions of a
key travel as one array to its facts, where the right one is picked: facts join on the key alone, so
none is multiplied and no join has to compare times.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.functions.keys import surrogate_key
from larder.plans.dimensional import FACT_KEYS, MEMBER_DIMS
from larder.plans.warehouse import Warehouse, for_star

MEASURES = ["energy_100g", "sugars_100g"]


def all_loads(fact: DataFrame, archive: DataFrame, load_time: datetime) -> DataFrame:
    """The present fact, loaded at ``load_time``, and the archived facts of all other loads."""
    columns = ["load_time", "fact_id", *FACT_KEYS, *MEASURES]
    other = F.col("load_time") != F.lit(load_time).cast("timestamp")
    return fact.select(*columns).unionByName(archive.where(other).select(*columns))


def _valid(version: Column, at: Column) -> Column:
    return (version["valid_from"] <= at) & (version["valid_to"].isNull() | (at < version["valid_to"]))


def with_valid_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with id, name and grade of the product version valid at its load time.

    They are NULL if there is none: the key is NULL or unknown, or the load precedes the first
    version.  Should a broken history have several, the one that began last counts.
    """
    versions = history.groupBy(surrogate_key("id").alias("product_sk")).agg(F.collect_list(F.struct(
        "valid_from", "valid_to", F.col("id").alias("product_id"), "product_name", "nutriscore_grade")).alias("versions"))
    found = F.array_max(F.filter("versions", lambda v: _valid(v, F.col("load_time"))))
    return (facts.join(versions, "product_sk", "left").withColumn("version", found)
            .select("load_time", "fact_id", "version.product_id", "version.product_name", "version.nutriscore_grade",
                    F.col("version.valid_from").alias("version_from"), *MEASURES))


def reference_violations(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per load and key column: facts whose key is missing, unknown or has no version valid at the load.

    ``dimensions`` maps a key column to a table with that column, ``valid_from`` and ``valid_to``.
    Facts are first counted per load and key, for all columns in one pass, so that only distinct keys
    meet the dimensions.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key")) for c in dimensions])
    used = (facts.select("load_time", F.inline(keys)).groupBy("load_time", "key_column", "key")
            .agg(F.count(F.lit(1)).alias("n")))
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(c).alias("key_column"), F.col(c).alias("key"), "valid_from", "valid_to")
        for c, dim in dimensions.items()])
    versions = known.groupBy("key_column", "key").agg(
        F.collect_list(F.struct("valid_from", "valid_to")).alias("versions"))

    def facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    has_key, is_known = F.col("key").isNotNull(), F.col("versions").isNotNull()
    timely = F.exists("versions", lambda v: _valid(v, F.col("load_time")))
    counts = used.join(versions, ["key_column", "key"], "left").groupBy("load_time", "key_column").agg(
        F.sum("n").cast("long").alias("fact_rows"), facts_where(~has_key).alias("null_keys"),
        facts_where(has_key & ~is_known).alias("unknown_keys"),
        facts_where(has_key & is_known & ~timely).alias("untimely_keys"))
    return counts.withColumn("passed", (F.col("unknown_keys") == 0) & (F.col("untimely_keys") == 0))


# Entry points over a catalog folder.

def _facts(spark: SparkSession, folder: str, run_ts: datetime) -> tuple[Warehouse, DataFrame]:
    w = for_star(spark, folder, run_ts)
    return w, all_loads(w.fact_nutrition, catalog.read_table(spark, folder, "fact_archive"), run_ts)


def fact_by_product_version(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The facts of all loads, each with the product version that was valid at its load time."""
    w, facts = _facts(spark, folder, run_ts)
    return with_valid_version(facts, w.snap_products)


def fact_reference_check(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Missing, unknown and untimely keys of every fact load, per key column."""
    w, facts = _facts(spark, folder, run_ts)
    dims = {"product_sk": w.dim_product} | {MEMBER_DIMS[kind][0]: dim for kind, dim in w.member_dims.items()}
    return reference_violations(facts, dims)
