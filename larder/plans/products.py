"""Questions about the current products: outdated rows, ingredients, healthier choices."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.explode import split_elements
from larder.plans.silver import build_silver_products, raw_products, silver_candidates
from larder.schemas import LINEAGE_FIELDS
from larder.session import materialize

# The first folder of a path that is named by a day, as in bronze/2025-03-03/x.csv.
CRAWL_DAY = "(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"
MARKS = re.compile("[(),]")
ALTERNATIVES = 3


def stale_products(raw: DataFrame) -> DataFrame:
    """Products whose kept raw row was crawled before another of their rows.

    Rows are counted per product and crawl day before the products are
    grouped, so one with very many copies is no large group.  Rows without a
    crawl day can be kept, but are neither older nor newer than others.
    """
    day = F.regexp_extract("_source_file", CRAWL_DAY, 2)
    days = (silver_candidates(raw).select(F.col("__id").alias("id"), F.when(day != "", day).alias("day"),
                                          F.struct(*LINEAGE_FIELDS).alias("place"))
            .groupBy("id", "day").agg(F.max("place").alias("place"), F.count(F.lit(1)).alias("n")))
    found = days.groupBy("id").agg(F.max_by("day", "place").alias("kept_day"), F.max("day").alias("newest_day"),
                                   F.collect_list(F.struct("day", "n")).alias("days"))
    newer = F.aggregate("days", F.lit(0).cast("long"),
                        lambda total, d: total + F.when(d["day"] > F.col("kept_day"), d["n"]).otherwise(0))
    return found.where("newest_day > kept_day").select("id", "kept_day", "newest_day", newer.alias("newer_rows"))


def ingredient_names(text: str) -> list[str]:
    """The ingredients of a list, in order, without what their parentheses say.

    Commas inside parentheses don't separate.  A ``)`` without an open ``(`` is
    ordinary text, and a ``(`` that is never closed reaches to the end.
    """
    names, depth, start, end = [], 0, 0, None
    for mark in MARKS.finditer(text):
        at, sign = mark.start(), mark.group()
        if sign == "(":
            end = at if end is None else end
            depth += 1
        elif sign == ")":
            depth = max(0, depth - 1)
        elif not depth:
            names.append(text[start:at if end is None else end])
            start, end = at + 1, None
    names.append(text[start:end])
    return [name for name in (n.replace("_", "").strip(" ") for n in names) if name]


def usage_by_ingredient(silver: DataFrame) -> DataFrame:
    """Per ingredient: products with it, products that list it first, and their mean sugars."""

    @F.pandas_udf("array<string>")
    def names(texts: pd.Series) -> pd.Series:
        return texts.map(ingredient_names)

    listed = (silver.where("ingredients_text != ''")
              .select("sugars_100g", F.posexplode(F.array_distinct(names("ingredients_text"))).alias("at", "ingredient")))
    return listed.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("at") == 0).alias("listed_first"),
        F.avg("sugars_100g").alias("avg_sugars"))


def better_graded(silver: DataFrame, count: int = ALTERNATIVES) -> DataFrame:
    """For products graded C to E, the best products of a better grade in a shared category and country.

    Candidates are ordered by grade first, so the best ``count`` of each
    category and country hold every answer for all its products, whatever
    their grade.  Products meet only these, never each other.
    """
    place = F.struct(F.col("nutriscore_grade").alias("grade"), F.col("sugars_100g").isNull().alias("no_sugars"),
                     "sugars_100g", F.col("energy_100g").isNull().alias("no_energy"), "energy_100g", "id")
    shelf = ["category", "country"]
    placed = (silver.where("nutriscore_grade is not null")
              .select("id", "nutriscore_grade", place.alias("place"),
                      F.explode(F.array_distinct(split_elements(F.col("categories")))).alias("category"), "countries")
              .withColumn("country", F.explode(F.array_distinct(split_elements(F.col("countries"))))))
    best = (placed.select(*shelf, "place")
            .withColumn("n", F.row_number().over(Window.partitionBy(*shelf).orderBy("place")))
            .where(F.col("n") <= count).drop("n"))
    asked = placed.where("nutriscore_grade >= 'C'").select(F.col("id").alias("product_id"), "nutriscore_grade", *shelf)
    found = (asked.join(best, shelf).where(F.col("place.grade") < F.col("nutriscore_grade"))
             .select("product_id", "place").distinct())
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy("place")))
            .where(F.col("rank") <= count)
            .select("product_id", "rank", F.col("place.id").alias("alternative_id"),
                    F.col("place.grade").alias("alternative_grade")))


# Entry points over a catalog folder.

def stale_silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products with outdated values, as a file of an older crawl was loaded after a newer one."""
    return stale_products(raw_products(spark, folder))


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many products contain each ingredient, how many list it first, and their mean sugars."""
    return usage_by_ingredient(build_silver_products(spark, folder))


def healthier_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three better graded products for each product graded C to E."""
    return better_graded(materialize(build_silver_products(spark, folder), "silver"))
