"""Dimensions and the nutrition fact, built from histories, silver and bridges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key
from larder.operators.numbering import hash_prefix_bucket, number_in_order

FACT_KEYS = ["product_sk", "brand_sk", "category_sk", "country_sk"]

# Per member kind: dimension key column and dimension name column.
MEMBER_DIMS = {
    "brand": ("brand_sk", "brand_name"),
    "category": ("category_sk", "category_name"),
    "country": ("country_sk", "country_code"),
}


def product_dimension(product_history: DataFrame) -> DataFrame:
    """Every product version with ``product_sk`` and ``is_current``.

    The key hashes the id only, so all versions of a product share it; it is
    unique among current versions.  Lists and measures stay out.
    """
    return product_history.select(
        surrogate_key("id").alias("product_sk"),
        F.col("id").alias("product_id"),
        "code", "product_name", "ingredients_text", "nutriscore_grade",
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def member_dimension(member_history: DataFrame, kind: str) -> DataFrame:
    """The brand, category or country dimension from the member history."""
    sk, name = MEMBER_DIMS[kind]
    return member_history.where(F.col("kind") == kind).select(
        surrogate_key("member").alias(sk), F.col("member").alias(name),
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def fact_nutrition(silver: DataFrame, dim_product: DataFrame,
                   bridges: dict[str, DataFrame], dims: dict[str, DataFrame],
                   bucket_digits: int = 4) -> DataFrame:
    """One row per product x brand x category x country with current keys.

    Each bridge is first joined to its current dimension (a small table that
    AQE broadcasts when its measured size allows), so the three fan-out joins
    all key on the product id and share one partitioning.  Only keys and the
    product's measures travel through the joins.  A product with b brands, c
    categories and k countries gives max(1,b)*max(1,c)*max(1,k) rows.

    ``fact_id`` numbers the rows from 1 in order of the four keys (NULLs last,
    ties by product id) without a single-partition window (see
    ``number_in_order``); then only the first row of each four-key
    combination is kept.
    """
    current = dim_product.where("is_current").select("product_id", "product_sk")
    rows = (silver.select("id", "energy_100g", "sugars_100g", "nutriscore_grade",
                          F.col("loaded_at").alias("load_time"))
            .join(current, F.col("id") == F.col("product_id"), "left").drop("product_id"))
    for kind, (sk, name) in MEMBER_DIMS.items():
        dim = dims[kind].where("is_current").select(name, sk)
        keyed = (bridges[kind].join(dim, name, "left")
                 .select(F.col("product_id").alias(f"__{kind}_pid"), sk))
        rows = rows.join(keyed, F.col("id") == F.col(f"__{kind}_pid"), "left").drop(f"__{kind}_pid")

    order = [F.col(k).asc_nulls_last() for k in FACT_KEYS] + [F.col("id").asc()]
    extra = {f"__prev_{k}": F.lag(k) for k in FACT_KEYS}
    extra["__has_prev"] = F.lag(F.lit(1))
    numbered = number_in_order(rows, hash_prefix_bucket(FACT_KEYS, bucket_digits), order,
                               out="fact_id", extra=extra)
    same_as_prev = reduce(lambda a, b: a & b,
                          [F.col(f"__prev_{k}").eqNullSafe(F.col(k)) for k in FACT_KEYS])
    first = F.col("__has_prev").isNull() | ~same_as_prev
    return numbered.where(first).select(
        "fact_id", *FACT_KEYS, "energy_100g", "sugars_100g", "nutriscore_grade", "load_time")


def denormalize_fact(fact: DataFrame, dim_product: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with product id, name and member names from the current dimensions."""
    cur_p = dim_product.where("is_current").select("product_sk", "product_id", "product_name")
    out = fact.join(cur_p, "product_sk", "left")
    for kind, (sk, name) in MEMBER_DIMS.items():
        out = out.join(dims[kind].where("is_current").select(sk, name), sk, "left")
    return out.select("fact_id", "product_id", "product_name", "brand_name", "category_name",
                      "country_code", "energy_100g", "sugars_100g", "nutriscore_grade")


def grain_check(silver: DataFrame, bridges: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Per silver product: bridge counts, expected and actual fact rows.

    Silver, bridge and fact rows are grouped together by the product key
    (the hashed id the fact carries): one aggregation, no joins.
    """
    names = {"brand": "brands", "category": "categories", "country": "countries"}
    counted = list(names.values()) + ["fact_rows"]

    def events(df: DataFrame, sk, product_id, hit: str | None) -> DataFrame:
        return df.select(sk.alias("__sk"), product_id.alias("product_id"),
                         F.lit(1 if hit is None else 0).alias("__product"),
                         *[F.lit(1 if c == hit else 0).alias(c) for c in counted])

    parts = [events(silver, surrogate_key("id"), F.col("id"), None)]
    parts += [events(bridges[kind], surrogate_key("product_id"), F.lit(None).cast("string"), col)
              for kind, col in names.items()]
    parts.append(events(fact, F.col("product_sk"), F.lit(None).cast("string"), "fact_rows"))
    per_product = (reduce(DataFrame.unionByName, parts).groupBy("__sk")
                   .agg(F.max("product_id").alias("product_id"), F.max("__product").alias("__product"),
                        *[F.sum(c).cast("long").alias(c) for c in counted])
                   .where(F.col("__product") == 1))
    expected = reduce(lambda a, b: a * b, [F.greatest(F.col(c), F.lit(1)) for c in names.values()])
    return per_product.select("product_id", *names.values(), expected.alias("expected_rows"), "fact_rows",
                              (expected == F.col("fact_rows")).alias("ok"))
