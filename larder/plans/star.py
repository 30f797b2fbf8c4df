"""Entry points for the dimensions and the nutrition fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.config import RUN_TS
from larder.plans import dimensional
from larder.plans.warehouse import for_star, from_folder


def dim_product(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Every product version after this run's snapshot, keyed by hashed id."""
    return from_folder(spark, folder, run_ts).dim_product


def dim_brand(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Brand dimension from the member history after this run's snapshot."""
    return from_folder(spark, folder, run_ts).dim_brand


def dim_category(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Category dimension from the member history after this run's snapshot."""
    return from_folder(spark, folder, run_ts).dim_category


def dim_country(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Country dimension from the member history after this run's snapshot."""
    return from_folder(spark, folder, run_ts).dim_country


def fact_nutrition(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The nutrition fact: product x brand x category x country with current keys."""
    return for_star(spark, folder, run_ts).fact_nutrition


def fact_denormalized(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Fact rows with readable product and member names."""
    w = for_star(spark, folder, run_ts)
    return dimensional.denormalize_fact(w.fact_nutrition, w.dim_product, w.member_dims)


def fact_grain_check(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Per product: do its fact rows equal the product of its list sizes?"""
    w = for_star(spark, folder, run_ts)
    return dimensional.grain_check(w.silver_products, w.bridges, w.fact_nutrition)
