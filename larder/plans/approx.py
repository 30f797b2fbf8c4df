"""Approximate dashboard queries whose state stays small at any scale.

Distinct counts use HyperLogLog++ sketches and quantiles use the
Greenwald-Khanna summary of ``percentile_approx``; both merge partial
sketches before the shuffle, so a hot group costs one sketch per map task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import RUN_TS
from larder.plans.warehouse import from_folder, lazy

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1 / accuracy of the group.
QUANTILE_ACCURACY = 10000


def distinct_products_by_country(bridge_country: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return bridge_country.groupBy("country_code").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("est_products"))


def energy_quantiles_by_grade(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("energy_100g", [0.5, 0.9], accuracy)
    return (silver.where(F.col("energy_100g").isNotNull()).groupBy("nutriscore_grade")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("nutriscore_grade", "n_values", F.col("q")[0].alias("p50_energy"),
                    F.col("q")[1].alias("p90_energy")))


def heavy_hitters(staged: DataFrame, member_col: str, share: float = 0.01) -> DataFrame:
    """Members holding at least ``share`` of all staged rows, with their counts.

    Counts are exact (a hash aggregate with map-side combining, state per
    distinct member); the total is a scalar subquery evaluated once.
    """
    total = staged.select(F.count(F.lit(1))).scalar()
    return (staged.groupBy(member_col).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") >= F.lit(share) * total)
            .select(member_col, F.col("__n").cast("double").alias("est_rows")))


def approx_distinct_products_by_country(spark: SparkSession, folder: str,
                                        run_ts: datetime = RUN_TS) -> DataFrame:
    """Estimated distinct products per country, for dashboards."""
    return distinct_products_by_country(from_folder(spark, folder, run_ts, stage=lazy).bridge_product_country)


def approx_energy_quantiles_by_grade(spark: SparkSession, folder: str,
                                     run_ts: datetime = RUN_TS) -> DataFrame:
    """Estimated median and 90th percentile of energy per cleaned grade."""
    return energy_quantiles_by_grade(from_folder(spark, folder, run_ts, stage=lazy).silver_products)


def approx_top_brands(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Brands holding at least one percent of all staged brand rows."""
    # Silver is read twice here (the counts and the total), so it is staged.
    return heavy_hitters(from_folder(spark, folder, run_ts).stg_brands, "brand_name")
