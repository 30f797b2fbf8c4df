"""One warehouse refresh as a set of lazily defined DataFrames.

``assemble`` wires silver, staged lists, bridges, histories, dimensions and
the fact from the three inputs: the raw table, the product history and the
member history.  Nothing runs until a result is read or written; the refresh
job in ``larder.plans.refresh`` writes the tables and reads each one back
before building the next layer.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder import catalog
from larder.config import RUN_TS
from larder.operators.scd2 import add_new_members, scd2_merge
from larder.plans import dimensional, silver, staging
from larder.schemas import PRODUCT_TRACKED
from larder.session import materialize

Stage = Callable[[DataFrame, str], DataFrame]


def lazy(df: DataFrame, name: str) -> DataFrame:
    """Leave a layer as a plan; every reader recomputes it."""
    return df


def checkpointed(df: DataFrame, name: str) -> DataFrame:
    """Compute a layer once into a new folder under the shared checkpoint root; read it back.

    Layers read by several later steps (silver feeds staging, both histories
    and the fact) would otherwise be recomputed by each reader, each time
    with a shuffle of the raw table.  Writing Parquet computes the layer
    exactly once (a reliable RDD checkpoint would compute it twice) and gives
    later plans file statistics for their join choices.
    """
    return materialize(df, name)


@dataclass
class Warehouse:
    raw: DataFrame
    product_history: DataFrame
    member_history: DataFrame
    run_ts: datetime = RUN_TS
    stage: Stage = lazy

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.stage(silver.silver_products(self.raw, self.run_ts), "silver_products")

    @cached_property
    def stg_brands(self) -> DataFrame:
        return staging.staged_list(self.silver_products, "brand")

    @cached_property
    def stg_categories(self) -> DataFrame:
        return staging.staged_list(self.silver_products, "category")

    @cached_property
    def stg_countries(self) -> DataFrame:
        return staging.staged_list(self.silver_products, "country")

    @cached_property
    def bridge_product_brand(self) -> DataFrame:
        return staging.bridge(self.stg_brands, "brand_name")

    @cached_property
    def bridge_product_category(self) -> DataFrame:
        return staging.bridge(self.stg_categories, "category_name")

    @cached_property
    def bridge_product_country(self) -> DataFrame:
        return staging.bridge(self.stg_countries, "country_code")

    @cached_property
    def distinct_members(self) -> DataFrame:
        return staging.members_of(self.silver_products, self.run_ts)

    @cached_property
    def snap_products(self) -> DataFrame:
        # Read by the product dimension, which the fact and the reports both join.
        return self.stage(scd2_merge(self.product_history, self.silver_products, "id", PRODUCT_TRACKED,
                                     self.run_ts), "snap_products")

    @cached_property
    def snap_members(self) -> DataFrame:
        # Read by all three member dimensions: computed once.
        return self.stage(add_new_members(self.member_history, self.distinct_members, ["kind", "member"],
                                          self.run_ts), "snap_members")

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensional.product_dimension(self.snap_products)

    @cached_property
    def dim_brand(self) -> DataFrame:
        return dimensional.member_dimension(self.snap_members, "brand")

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensional.member_dimension(self.snap_members, "category")

    @cached_property
    def dim_country(self) -> DataFrame:
        return dimensional.member_dimension(self.snap_members, "country")

    def prefetch(self, *layers: str) -> Warehouse:
        """Compute independent staged layers at once, from parallel Spark jobs.

        Silver is computed first because every layer reads it.
        """
        self.silver_products
        with ThreadPoolExecutor(max_workers=max(1, len(layers))) as pool:
            list(pool.map(lambda name: getattr(self, name), layers))
        return self

    @property
    def bridges(self) -> dict[str, DataFrame]:
        return {"brand": self.bridge_product_brand, "category": self.bridge_product_category,
                "country": self.bridge_product_country}

    @property
    def member_dims(self) -> dict[str, DataFrame]:
        return {"brand": self.dim_brand, "category": self.dim_category, "country": self.dim_country}

    @cached_property
    def fact_nutrition(self) -> DataFrame:
        return dimensional.fact_nutrition(self.silver_products, self.dim_product,
                                          self.bridges, self.member_dims)


def for_star(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> Warehouse:
    """A refresh whose silver and both histories are staged, ready for the star schema."""
    return from_folder(spark, folder, run_ts).prefetch("snap_products", "snap_members")


def from_folder(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                stage: Stage = checkpointed) -> Warehouse:
    """A refresh over the input tables of a catalog folder.

    Silver and both histories are computed once (``stage``) because several
    later layers read them.
    """
    return Warehouse(
        raw=catalog.read_table(spark, folder, "products_raw"),
        product_history=catalog.read_table(spark, folder, "product_history"),
        member_history=catalog.read_table(spark, folder, "member_history"),
        run_ts=run_ts,
        stage=stage,
    )
