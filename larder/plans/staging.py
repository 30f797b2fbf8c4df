"""Silver lists to staged elements, bridges and distinct members.

Brands, categories and countries are comma lists on each silver product.
Staging splits them into one row per element (repeats kept); bridges are the
distinct product/member pairs; distinct members feed the member history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import RUN_TS
from larder.functions import text
from larder.operators.explode import explode_list, split_elements
from larder.plans.silver import build_silver_products, raw_products

# Member kind, silver list column and staged column of each list.
LISTS = {
    "brand": ("brands", "brand_name"),
    "category": ("categories", "category_name"),
    "country": ("countries", "country_code"),
}


def staged_list(silver: DataFrame, kind: str) -> DataFrame:
    """``product_id, product_code, <member column>, loaded_at`` per list element."""
    list_col, out_col = LISTS[kind]
    keep = [F.col("id").alias("product_id"), F.col("code").alias("product_code")]
    return (explode_list(silver, list_col, out_col, keep + [F.col("loaded_at")])
            .select("product_id", "product_code", out_col, "loaded_at"))


def bridge(staged: DataFrame, member_col: str) -> DataFrame:
    """Distinct ``(product_id, member)`` pairs, compared exactly."""
    return staged.select("product_id", member_col).distinct()


def _tag(kind: str, name: str):
    """Element-to-struct function for ``transform`` that labels an element with its kind."""
    return lambda e: F.struct(F.lit(kind).alias("kind"), e.alias(name))


def listed_members() -> Column:
    """The elements of a silver row's three lists as one array of (kind, member) pairs."""
    return F.flatten(F.array(*[
        F.transform(split_elements(F.col(list_col)), _tag(kind, "member"))
        for kind, (list_col, _) in LISTS.items()
    ]))


def cleaned_member(name: Column) -> Column:
    """A list element cleaned by the rule of its list; the row's ``kind`` says which."""
    return (F.when(F.col("kind") == "country", text.clean_country_list(name))
            .otherwise(text.clean_label_list(name)))


def members_of(silver: DataFrame, run_ts: datetime = RUN_TS) -> DataFrame:
    """Distinct ``(kind, member)`` over all three lists, stamped ``loaded_at``.

    One pass over silver and one shuffle.  Partial aggregation collapses a hot member within each
    map task.
    """
    return (silver.select(F.inline(listed_members())).distinct()
            .withColumn("loaded_at", F.lit(run_ts).cast("timestamp")))


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Per kind, cleaned member and raw spelling: how many list elements have it."""
    # A NULL list contributes nothing: coalesce each list to an empty array.
    pairs = F.flatten(F.array(*[
        F.coalesce(
            F.transform(
                F.filter(F.transform(F.split(F.col(list_col), ",", -1), lambda e: F.trim(e)),
                         lambda e: e != ""),
                _tag(kind, "spelling")),
            F.array().cast("array<struct<kind:string,spelling:string>>"))
        for kind, (list_col, _) in LISTS.items()
    ]))
    exploded = raw.select(F.inline(pairs))
    return (exploded.withColumn("member", cleaned_member(F.col("spelling"))).where(F.col("member") != "")
            .groupBy("kind", "member", "spelling").agg(F.count(F.lit(1)).alias("occurrences")))


# Entry points over a catalog folder.

def explode_brands(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Staged brands: one row per brand element of each silver product."""
    return staged_list(build_silver_products(spark, folder, run_ts), "brand")


def explode_categories(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Staged categories: one row per category element of each silver product."""
    return staged_list(build_silver_products(spark, folder, run_ts), "category")


def explode_countries(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Staged countries: one row per country element of each silver product."""
    return staged_list(build_silver_products(spark, folder, run_ts), "country")


def bridge_product_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product and brand pairs."""
    return bridge(explode_brands(spark, folder), "brand_name")


def bridge_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product and category pairs."""
    return bridge(explode_categories(spark, folder), "category_name")


def bridge_product_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product and country pairs."""
    return bridge(explode_countries(spark, folder), "country_code")


def distinct_members(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Distinct brand, category and country members of the staged lists."""
    return members_of(build_silver_products(spark, folder, run_ts), run_ts)


def member_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw spellings the cleaning merges into each member."""
    return spelling_variants(raw_products(spark, folder))
