"""Data-quality monitoring: repeated keys, layer counts, column checks, raw profiles."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.functions import text
from larder.operators.dedup import newest_per_key
from larder.operators.quality import key_checks, repeated_keys
from larder.plans.silver import raw_products
from larder.plans.warehouse import Warehouse, for_star, from_folder
from larder.schemas import LINEAGE_FIELDS, PRODUCT_FIELDS, PRODUCT_TRACKED, TEXT_FIELDS


def duplicate_report(raw: DataFrame, silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Repeated keys in raw, silver and gold, largest duplication first."""
    parts = [
        repeated_keys(raw, "id", "RAW - By ID"),
        repeated_keys(raw.where(F.col("code").isNotNull() & (F.col("code") != "")), "code",
                      "RAW - By Code"),
        repeated_keys(silver, "id", "SILVER - By ID"),
        repeated_keys(dim_product.where("is_current"), "product_sk", "GOLD - By Product SK"),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy(F.col("duplicate_count").desc())


def live_duplicate_report(spark: SparkSession, raw_path: str, history_path: str,
                          name: str = "duplicate_check_report") -> DataFrame:
    """Publish the report as a view over two Parquet tables; returns the view.

    The view is defined in SQL, which Spark resolves anew on each read: it lists the files again and
    so sees rows that were added since.  (A view of a DataFrame keeps the files it was made with.)
    The statement gives the rows of ``duplicate_report`` for the tables as they are then.
    """
    letters = "".join(text.VIETNAMESE_FOLD.values())
    plain = "".join(base * len(marked) for base, marked in text.VIETNAMESE_FOLD.items())
    grades = ", ".join(f"'{g}'" for g in text.GRADES)
    same = " AND ".join(f"h.{c} <=> s.{c}" for c in PRODUCT_TRACKED)

    def table(path: str) -> str:
        return "parquet.`" + path.replace("`", "``") + "`"

    def repeated(label: str, key: str, source: str) -> str:
        return (f"SELECT '{label}' AS check_type, {key} AS key_value, count(*) AS occurrence_count, "
                f"count(*) - 1 AS duplicate_count FROM {source} GROUP BY {key} HAVING count(*) > 1")

    spark.sql(rf"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH raw AS (SELECT * FROM {table(raw_path)}),
        open_versions AS (SELECT * FROM {table(history_path)} WHERE valid_to IS NULL),
        named AS (
            SELECT coalesce(trim(id), '') AS id, coalesce(trim(lower(code)), '') AS code,
                   trim(regexp_replace(regexp_replace(translate(product_name, '{letters}', '{plain}'),
                        r'[^a-zA-Z0-9\s\-]', ''), r'\s+', ' ')) AS product_name,
                   coalesce(trim(regexp_replace(translate(lower(ingredients_text), '{letters}', '{plain}'),
                        r'\s+', ' ')), '') AS ingredients_text,
                   CASE WHEN trim(upper(nutriscore_grade)) IN ({grades}) THEN trim(upper(nutriscore_grade)) END
                        AS nutriscore_grade,
                   row_number() OVER (PARTITION BY coalesce(trim(id), '')
                        ORDER BY _batch_id DESC, _source_file DESC, _ingest_seq DESC) AS place
            FROM raw WHERE trim(product_name) <> '' AND translate(product_name, '{letters}', '{plain}')
                 RLIKE r'[a-zA-Z0-9\-]'),
        silver AS (SELECT * FROM named WHERE place = 1),
        current_products AS (
            SELECT h.id FROM open_versions h LEFT JOIN silver s ON h.id = s.id WHERE s.id IS NULL OR ({same})
            UNION ALL
            SELECT s.id FROM silver s LEFT ANTI JOIN open_versions h ON h.id = s.id AND {same})
        {repeated('RAW - By ID', 'id', 'raw')}
        UNION ALL {repeated('RAW - By Code', 'code', "raw WHERE code <> ''")}
        UNION ALL {repeated('SILVER - By ID', 'id', 'silver')}
        UNION ALL {repeated('GOLD - By Product SK', 'md5(id)', 'current_products')}
        ORDER BY duplicate_count DESC""")
    return spark.table(name)


def row_counts(labelled: list[tuple[str, DataFrame]]) -> DataFrame:
    """``layer, row_count`` for each labelled table."""
    parts = [df.select(F.lit(label).alias("layer"), F.count(F.lit(1)).alias("row_count"))
             for label, df in labelled]
    return reduce(DataFrame.unionByName, parts)


def column_checks_of(tables: dict[str, DataFrame]) -> DataFrame:
    """The twelve declared column checks; one row per check with its failure count.

    ``product_sk`` uniqueness is checked over current versions only, since all
    versions of a product share the key.  Both checks of a column come from
    one grouped aggregation of that column.
    """
    checks = [
        ("silver_products", "id", "unique"), ("silver_products", "id", "not_null"),
        ("stg_brands", "brand_name", "not_null"),
        ("stg_categories", "category_name", "not_null"),
        ("stg_countries", "country_code", "not_null"),
        ("dim_product", "product_sk", "unique"), ("dim_product", "product_sk", "not_null"),
        ("dim_brand", "brand_sk", "unique"), ("dim_category", "category_sk", "unique"),
        ("dim_country", "country_sk", "unique"),
        ("fact_nutrition", "fact_id", "unique"), ("fact_nutrition", "fact_id", "not_null"),
    ]
    columns: dict[tuple[str, str], list[str]] = {}
    for table, column, check in checks:
        columns.setdefault((table, column), []).append(check)
    parts = []
    for (table, column), kinds in columns.items():
        where = F.col("is_current") if table == "dim_product" else None
        both = key_checks(tables[table], column, where)
        for check in kinds:
            failures = F.col("unique_failures" if check == "unique" else "null_failures").cast("long")
            parts.append(both.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                     F.lit(check).alias("check_name"), failures.alias("failures"),
                                     (failures == 0).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


def warehouse_tables(w: Warehouse) -> dict[str, DataFrame]:
    """The tables a refresh writes, by table name."""
    return {
        "silver_products": w.silver_products, "stg_brands": w.stg_brands,
        "stg_categories": w.stg_categories, "stg_countries": w.stg_countries,
        "snap_products": w.snap_products, "snap_members": w.snap_members,
        "dim_product": w.dim_product, "dim_brand": w.dim_brand, "dim_category": w.dim_category,
        "dim_country": w.dim_country, "bridge_product_brand": w.bridge_product_brand,
        "bridge_product_category": w.bridge_product_category,
        "bridge_product_country": w.bridge_product_country, "fact_nutrition": w.fact_nutrition,
    }


def profile_batches(raw: DataFrame) -> DataFrame:
    """Per load batch: rows, files, distinct and missing ids, sequence range."""
    return raw.groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_source_file").alias("files"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.min("_ingest_seq").alias("min_seq"), F.max("_ingest_seq").alias("max_seq"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows loaded more than once, with their number of copies.

    The load guarantees that rows equal in batch, file and position are
    copies of one record, so grouping by those three columns groups rows
    equal in all thirteen without shuffling the text columns.
    """
    return (raw.groupBy(*LINEAGE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per content column: total rows, NULLs, blanks and distinct values.

    The ten columns are unpivoted into ``(column_name, text, number)`` and
    counted per value first, so the shuffle carries one row per distinct value
    and map task, then per column.  Texts, some of them very long, are told
    apart by their SHA-256, so only digests are shuffled.
    """
    no_text, no_flag, no_number = (F.lit(None).cast(t) for t in ("binary", "boolean", "double"))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.unhex(F.sha2(c, 256)) if c in TEXT_FIELDS else no_text).alias("t"),
                 (F.trim(c) == "" if c in TEXT_FIELDS else no_flag).alias("blank"),
                 (F.col(c) if c not in TEXT_FIELDS else no_number).alias("d"))
        for c in PRODUCT_FIELDS
    ])
    per_value = (raw.select(F.inline(cells)).groupBy("column_name", "t", "blank", "d")
                 .agg(F.count(F.lit(1)).alias("n")))
    is_null = F.col("t").isNull() & F.col("d").isNull()
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count_if(~is_null).alias("distinct_values"))


def latest_per_product(raw: DataFrame) -> DataFrame:
    """Newest raw record per product key (trimmed id, NULL as '')."""
    keyed = raw.select(text.product_key("id").alias("product_key"), *raw.columns)
    return newest_per_key(keyed, ["product_key"], LINEAGE_FIELDS)


def spelling_collisions(raw: DataFrame) -> DataFrame:
    """Product keys reached from more than one raw id spelling."""
    return (raw.groupBy(text.product_key("id").alias("product_key")).agg(
        (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_rows"))
        .where(F.col("spellings") > 1))


# Entry points over a catalog folder.

def duplicate_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the raw, silver and gold layers, published as a view that is recomputed on each read."""
    return live_duplicate_report(spark, catalog.table_path(folder, "products_raw"),
                                 catalog.table_path(folder, "product_history"))


def layer_row_counts(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Row counts of raw, silver products, fact and every product-dimension version."""
    w = for_star(spark, folder, run_ts)
    return row_counts([("RAW", w.raw), ("SILVER - Products", w.silver_products),
                       ("GOLD - Fact", w.fact_nutrition), ("GOLD - Dim Product", w.dim_product)])


def column_checks(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The twelve column checks over the tables of one refresh."""
    return column_checks_of(warehouse_tables(for_star(spark, folder, run_ts)))


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and ids of each raw load batch."""
    return profile_batches(raw_products(spark, folder))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows loaded more than once."""
    return duplicate_rows(raw_products(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and distinct counts of each raw content column."""
    return column_profile(raw_products(spark, folder))


def latest_raw_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw record of each product key, before cleaning."""
    return latest_per_product(raw_products(spark, folder))


def id_spelling_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw id spellings that the silver rules merge into one product."""
    return spelling_collisions(raw_products(spark, folder))
