"""Product identity: raw keys that are the same product under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text
from larder.operators.graph import connected_components, with_component_sizes
from larder.plans.silver import raw_products


def identity_clusters(raw: DataFrame) -> DataFrame:
    """Each non-empty product key with the least key linked to it through shared barcodes."""
    keyed = raw.select(text.product_key("id").alias("node"),
                       F.coalesce(F.trim(F.lower("code")), F.lit("")).alias("hub"))
    keyed = keyed.where(F.col("node") != "")
    edges = keyed.where(F.col("hub") != "")
    comps = with_component_sizes(connected_components(keyed.select("node"), edges))
    return comps.select(F.col("node").alias("product_key"), F.col("component").alias("cluster_key"),
                        F.col("size").alias("cluster_size"))


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product keys grouped by chains of shared cleaned barcodes."""
    return identity_clusters(raw_products(spark, folder))
