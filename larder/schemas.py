"""Schemas of the warehouse's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten content columns of a product record, in landing-file order.
PRODUCT_FIELDS = [
    "id", "code", "product_name", "brands", "countries", "categories",
    "ingredients_text", "nutriscore_grade", "energy_100g", "sugars_100g",
]
TEXT_FIELDS = PRODUCT_FIELDS[:8]
MEASURE_FIELDS = PRODUCT_FIELDS[8:]

# Columns that locate a raw row: load batch, landing file and position in it.
LINEAGE_FIELDS = ["_batch_id", "_source_file", "_ingest_seq"]

# Tracked columns of the product history: a change in any opens a new version.
PRODUCT_TRACKED = ["code", "product_name", "ingredients_text", "nutriscore_grade"]

RAW_PRODUCTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURE_FIELDS]
    + [T.StructField("_batch_id", T.LongType()),
       T.StructField("_source_file", T.StringType()),
       T.StructField("_ingest_seq", T.LongType())]
)

# Landing CSV read as text: every field a string, no inference.
LANDING_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_FIELDS])

NUTRIMENTS = T.StructType([
    T.StructField("energy_100g", T.StringType()),
    T.StructField("sugars_100g", T.StringType()),
])

# One product object of an API page; every leaf read as text so a quoted
# number and a bare number both survive.
API_PRODUCT = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    + [T.StructField("nutriments", NUTRIMENTS)]
)

PRODUCT_HISTORY = T.StructType(
    list(RAW_PRODUCTS.fields[:10])
    + [T.StructField("loaded_at", T.TimestampType()),
       T.StructField("valid_from", T.TimestampType()),
       T.StructField("valid_to", T.TimestampType())]
)

MEMBER_HISTORY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

MANIFEST = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

LOAD_LOG = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
])
