"""Analytic reports over the star schema and silver products.

Reports over the fact count a product once per fact row, so its weight in a
brand's average is its categories times countries; reports over silver count
each product once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import RUN_TS
from larder.plans.warehouse import for_star, from_folder, lazy


def grade_report(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows per current product name and grade, grade ascending, NULL last."""
    cur = dim_product.where("is_current").select("product_sk", "product_name",
                                                 F.col("nutriscore_grade").alias("dim_grade"))
    return (fact.join(cur, "product_sk")
            .groupBy("product_name", F.col("dim_grade").alias("nutriscore_grade"))
            .agg(F.count(F.lit(1)).alias("brand_count"))
            .orderBy(F.col("nutriscore_grade").asc_nulls_last()))


def member_nutrition(fact: DataFrame, dim: DataFrame, sk: str, name: str,
                     with_rows: bool) -> DataFrame:
    """Mean energy and sugars over fact rows per current member."""
    cur = dim.where("is_current").select(sk, name)
    aggs = ([F.count(F.lit(1)).alias("fact_rows")] if with_rows else []) + [
        F.avg("energy_100g").alias("avg_energy"), F.avg("sugars_100g").alias("avg_sugars")]
    return fact.join(cur, sk).groupBy(name).agg(*aggs)


def silver_grade_report(silver: DataFrame) -> DataFrame:
    """Per cleaned grade (NULL a group): products, energy values and means."""
    return silver.groupBy("nutriscore_grade").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("energy_100g").alias("energy_values"),
        F.avg("energy_100g").alias("avg_energy"),
        F.avg("sugars_100g").alias("avg_sugars"))


def brand_country_matrix(bridge_brand: DataFrame, bridge_country: DataFrame) -> DataFrame:
    """Products per (brand, country).  Bridge pairs are distinct, so rows are products."""
    return (bridge_brand.join(bridge_country, "product_id")
            .groupBy("brand_name", "country_code").agg(F.count(F.lit(1)).alias("products")))


def portfolio(silver: DataFrame, bridge_brand: DataFrame, bridge_category: DataFrame,
              bridge_country: DataFrame) -> DataFrame:
    """Per brand: products, categories, countries, graded products and mean energy."""
    per_product = silver.select(F.col("id").alias("product_id"), "nutriscore_grade", "energy_100g")
    base = (bridge_brand.join(per_product, "product_id").groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("nutriscore_grade").alias("graded_products"),
        F.avg("energy_100g").alias("avg_energy")))
    cats = (bridge_brand.join(bridge_category, "product_id").select("brand_name", "category_name")
            .distinct().groupBy("brand_name").agg(F.count(F.lit(1)).alias("categories")))
    ctys = (bridge_brand.join(bridge_country, "product_id").select("brand_name", "country_code")
            .distinct().groupBy("brand_name").agg(F.count(F.lit(1)).alias("countries")))
    return (base.join(cats, "brand_name", "left").join(ctys, "brand_name", "left")
            .select("brand_name", "products",
                    F.coalesce("categories", F.lit(0)).alias("categories"),
                    F.coalesce("countries", F.lit(0)).alias("countries"),
                    "graded_products", "avg_energy"))


def completeness_by_country(silver: DataFrame, bridge_country: DataFrame) -> DataFrame:
    """Per country (NULL for products without one): products lacking measures or grade."""
    s = silver.select("id", "energy_100g", "sugars_100g", "nutriscore_grade")
    j = s.join(bridge_country, s["id"] == bridge_country["product_id"], "left")
    # Silver ids are unique and bridge pairs distinct, so each joined row is a
    # distinct (country, product): plain counts, no distinct aggregation.
    return j.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("energy_100g").isNull()).alias("missing_energy"),
        F.count_if(F.col("sugars_100g").isNull()).alias("missing_sugars"),
        F.count_if(F.col("nutriscore_grade").isNull()).alias("missing_grade"))


def name_brand_groups(silver: DataFrame) -> DataFrame:
    """Groups of two or more ids sharing cleaned name and brand list."""
    return (silver.groupBy("product_name", "brands")
            .agg(F.count(F.lit(1)).alias("products"), F.min("id").alias("first_id"))
            .where(F.col("products") >= 2))


# Entry points over a catalog folder.

def products_by_grade(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Fact rows per current product name and grade, ordered by grade."""
    w = for_star(spark, folder, run_ts)
    return grade_report(w.fact_nutrition, w.dim_product)


def nutrition_by_brand(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Mean energy and sugars per current brand over fact rows, highest energy first."""
    w = for_star(spark, folder, run_ts)
    return (member_nutrition(w.fact_nutrition, w.dim_brand, "brand_sk", "brand_name", False)
            .orderBy(F.col("avg_energy").desc_nulls_first()))


def nutrition_by_category(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Fact rows and mean energy and sugars per current category."""
    w = for_star(spark, folder, run_ts)
    return member_nutrition(w.fact_nutrition, w.dim_category, "category_sk", "category_name", True)


def nutrition_by_country(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Fact rows and mean energy and sugars per current country."""
    w = for_star(spark, folder, run_ts)
    return member_nutrition(w.fact_nutrition, w.dim_country, "country_sk", "country_code", True)


def nutrition_by_grade(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Per cleaned grade: products and mean measures, each product once."""
    return silver_grade_report(from_folder(spark, folder, run_ts, stage=lazy).silver_products)


def brand_country_products(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """How many products carry each brand in each country."""
    w = from_folder(spark, folder, run_ts)
    return brand_country_matrix(w.bridge_product_brand, w.bridge_product_country)


def brand_portfolio(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Per brand: reach over products, categories and countries, graded share, energy."""
    w = from_folder(spark, folder, run_ts)
    return portfolio(w.silver_products, w.bridge_product_brand, w.bridge_product_category,
                     w.bridge_product_country)


def nutrition_completeness_by_country(spark: SparkSession, folder: str,
                                      run_ts: datetime = RUN_TS) -> DataFrame:
    """Per country: products missing energy, sugars or a valid grade."""
    w = from_folder(spark, folder, run_ts)
    return completeness_by_country(w.silver_products, w.bridge_product_country)


def same_name_brand_groups(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Likely duplicate products: different ids with the same name and brands."""
    return name_brand_groups(from_folder(spark, folder, run_ts, stage=lazy).silver_products)


# Pure fat holds about 900 kcal per 100 g, so no food can exceed it; kilojoules per kilocalorie.
MAX_KCAL_PER_100G = 900.0
KJ_PER_KCAL = 4.184


def kj_suspects(silver: DataFrame, bound: float = MAX_KCAL_PER_100G) -> DataFrame:
    """Products whose energy is too high for kcal, with the kcal value if it were kJ."""
    return (silver.where(F.col("energy_100g") > bound)
            .select(F.col("id").alias("product_id"), "product_name", "energy_100g",
                    F.round(F.col("energy_100g") / KJ_PER_KCAL, 1).alias("kcal_if_kj"),
                    (F.col("energy_100g") / KJ_PER_KCAL <= bound).alias("plausible_as_kj")))


def energy_unit_suspects(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Silver products whose energy looks recorded in kJ rather than kcal."""
    return kj_suspects(from_folder(spark, folder, run_ts, stage=lazy).silver_products)


# Upper bounds of the fan-out bands: products by how many fact rows each one produces.
FANOUT_BANDS = [1, 4, 16, 64, 256, 1024]


def fanout_profile(silver: DataFrame, bridges: dict[str, DataFrame]) -> DataFrame:
    """Products and fact rows per fan-out band, from the bridge list sizes.

    A product's fan-out is max(1,brands) x max(1,categories) x max(1,countries),
    the number of fact rows it produces; the profile shows how the fact grows
    and how large the largest single product's share is.  Silver and bridge
    rows are grouped together per product, then per band.
    """
    kinds = list(bridges)
    parts = [silver.select(F.col("id").alias("product_id"), F.lit(1).alias("__product"),
                           *[F.lit(0).alias(k) for k in kinds])]
    parts += [df.select("product_id", F.lit(0).alias("__product"),
                        *[F.lit(1 if k == kind else 0).alias(k) for k in kinds])
              for kind, df in bridges.items()]
    per_product = (reduce(DataFrame.unionByName, parts).groupBy("product_id")
                   .agg(F.max("__product").alias("__product"), *[F.sum(k).alias(k) for k in kinds])
                   .where(F.col("__product") == 1))
    fanout = reduce(lambda a, b: a * b, [F.greatest(F.col(k), F.lit(1)) for k in kinds])
    band = F.lit(f">{FANOUT_BANDS[-1]}")
    for lo, hi in reversed(list(zip([0] + FANOUT_BANDS, FANOUT_BANDS))):
        label = f"{lo + 1}" if lo + 1 == hi else f"{lo + 1}-{hi}"
        band = F.when(fanout <= hi, F.lit(label)).otherwise(band)
    return (per_product.select(fanout.alias("fanout"), band.alias("fanout_band"))
            .groupBy("fanout_band").agg(F.count(F.lit(1)).alias("products"),
                                        F.sum("fanout").cast("long").alias("fact_rows"),
                                        F.max("fanout").cast("long").alias("max_fanout")))


def fact_fanout_profile(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """How many products fall in each fan-out band, and the fact rows they produce."""
    w = from_folder(spark, folder, run_ts)
    return fanout_profile(w.silver_products, w.bridges)
