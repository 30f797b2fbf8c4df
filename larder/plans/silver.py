"""Raw table to silver products: filter, clean, deduplicate, stamp.

Filtering comes before deduplication, so a newer raw row whose name is blank
never hides an older valid row.  Dedup keeps, per cleaned id, the row with the
greatest ``(_batch_id, _source_file, _ingest_seq)``: the last load batch, then
the landing file, then the position in it.

Only the id and the name are needed to filter and deduplicate, and both are
short, so only they are cleaned before the shuffle.  The other columns (long
ingredient texts among them) are cleaned after it, on the one row kept per
product rather than on every raw copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.functions import text
from larder.operators.dedup import newest_per_key
from larder.schemas import LINEAGE_FIELDS


def cleaned_columns(id_col: str = "id", name_col: str = "product_name") -> list:
    """The ten silver columns from raw ones; id and name may come pre-cleaned."""
    return [
        (F.col(id_col) if id_col != "id" else text.clean_id("id")).alias("id"),
        text.clean_code("code").alias("code"),
        (F.col(name_col) if name_col != "product_name" else text.clean_name("product_name")).alias("product_name"),
        text.clean_label_list("brands").alias("brands"),
        text.clean_country_list("countries").alias("countries"),
        text.clean_label_list("categories").alias("categories"),
        text.clean_ingredients("ingredients_text").alias("ingredients_text"),
        text.clean_grade("nutriscore_grade").alias("nutriscore_grade"),
        text.valid_energy("energy_100g").alias("energy_100g"),
        text.valid_sugars("sugars_100g").alias("sugars_100g"),
    ]


def clean_products(raw: DataFrame) -> DataFrame:
    """Apply the silver rules field by field; no filtering, lineage kept."""
    return raw.select(*cleaned_columns(), *LINEAGE_FIELDS)


def silver_candidates(raw: DataFrame) -> DataFrame:
    """Raw rows that pass both name filters, with cleaned ``__id`` and ``__name`` added."""
    named = raw.where(~text.is_blank("product_name"))
    keyed = named.select("*", text.clean_id("id").alias("__id"),
                         text.clean_name("product_name").alias("__name"))
    return keyed.where(F.col("__name") != "")


def silver_products(raw: DataFrame, run_ts: datetime = RUN_TS, keep_lineage: bool = False) -> DataFrame:
    """One current row per cleaned id, stamped ``loaded_at = run_ts``."""
    newest = newest_per_key(silver_candidates(raw), ["__id"], LINEAGE_FIELDS)
    extra = LINEAGE_FIELDS if keep_lineage else []
    return newest.select(*cleaned_columns("__id", "__name"),
                         F.lit(run_ts).cast("timestamp").alias("loaded_at"), *extra)


def lineage(raw: DataFrame) -> DataFrame:
    """Per silver id: the winning raw row's location and the candidates it beat."""
    cands = silver_candidates(raw).select(F.col("__id").alias("id"), *LINEAGE_FIELDS)
    newest = F.max(F.struct(*LINEAGE_FIELDS))
    return (cands.groupBy("id")
            .agg(newest.alias("w"), F.count(F.lit(1)).alias("candidate_rows"))
            .select("id", "w._batch_id", "w._source_file", "w._ingest_seq", "candidate_rows"))


def validation_summary(raw: DataFrame) -> DataFrame:
    """Counts of raw rows whose name, grade or measures the silver rules blank or reject."""
    name = F.col("product_name")
    cleaned_name = text.clean_name(name)
    grade = F.col("nutriscore_grade")
    e, s = F.col("energy_100g"), F.col("sugars_100g")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(text.is_blank(name)).alias("blank_names"),
        F.count_if(~text.is_blank(name) & (cleaned_name == "")).alias("emptied_names"),
        F.count_if(grade.isNotNull() & text.clean_grade(grade).isNull()).alias("invalid_grades"),
        F.count_if(e.isNotNull() & (e <= 0)).alias("energy_nulled"),
        F.count_if(s.isNotNull() & (s < 0)).alias("sugars_nulled"),
        F.count_if(e.isNull()).alias("missing_energy"),
        F.count_if(s.isNull()).alias("missing_sugars"),
    )


# Entry points over a catalog folder.

def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, "products_raw")


def clean_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the silver cleaning rules applied, repeats kept."""
    return clean_products(raw_products(spark, folder))


def build_silver_products(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The silver product table: one cleaned current row per product id."""
    return silver_products(raw_products(spark, folder), run_ts)


def silver_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver id with the raw row that won deduplication and its candidate count."""
    return lineage(raw_products(spark, folder))


def measure_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows lose their name, grade or measures to the silver rules."""
    return validation_summary(raw_products(spark, folder))
