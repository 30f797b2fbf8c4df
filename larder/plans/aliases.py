"""Spelling variants of brands, categories and countries: finding them and merging them.

A curator assigns spellings to members.  The mapping is applied once, to the staged names, before
anything is built from them, so the member history, the dimensions, the bridges and the fact agree.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.functions import text
from larder.operators.explode import split_elements
from larder.operators.scd2 import add_new_members
from larder.plans.silver import build_silver_products, raw_products
from larder.plans.staging import LISTS, cleaned_member, listed_members
from larder.session import materialize, new_work_dir
from larder.sources.tables import TableStore


def alias_map(curated: DataFrame) -> DataFrame:
    """``kind, spelling, member``, cleaned; one row per spelling.

    The latest decision on a spelling counts, of simultaneous ones that for the least member.  Rows
    of which nothing is left after cleaning are ignored.
    """
    cleaned = curated.select("kind", cleaned_member(F.trim("spelling")).alias("spelling"),
                             cleaned_member(F.trim("member")).alias("member"), "decided_at")
    return cleaned.where("spelling != '' and member != ''").groupBy("kind", "spelling").agg(
        F.min_by("member", F.struct((-F.unix_micros("decided_at")).alias("age"), "member")).alias("member"))


def apply_aliases(named: DataFrame, aliases: DataFrame, kind: str | None = None, member: str = "member") -> DataFrame:
    """Replace names in the column ``member`` by the member they are a spelling of; once, not in chains.

    The kind of the names is in a column ``kind``, or given.
    """
    variants = aliases.select(F.col("kind").alias("__kind"), F.col("spelling").alias("__spelling"),
                              F.col("member").alias("__member"))
    of_kind = F.col("kind") if kind is None else F.lit(kind)
    found = named.join(variants, (F.col("__kind") == of_kind) & (F.col("__spelling") == F.col(member)), "left")
    return found.withColumn(member, F.coalesce("__member", member)).drop("__kind", "__spelling", "__member")


def merged_bridge(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct ``kind, product_id, member`` with aliases replaced: two variants on one product count once."""
    pairs = silver.select(F.col("id").alias("product_id"), F.inline(listed_members()))
    return apply_aliases(pairs.distinct(), aliases).select("kind", "product_id", "member").distinct()


def replaced_members(raw: DataFrame) -> DataFrame:
    """Pairs of members that stand in for each other, and how many products say so.

    A product speaks for a pair if its rows name both members, but never in one row.  For each member
    the others that it shares a row with are gathered; its partners are all members of the product
    but these.  So pairs that do occur together are never made.  What is gathered are distinct
    members: a product with very many rows takes no more than one with every spelling once.
    """
    def members(kind: str, column: str) -> Column:
        cleaned = F.transform(split_elements(F.col(column)), partial(text.clean_member, kind))
        return F.array_sort(F.array_distinct(F.filter(cleaned, lambda e: e != "")))

    lists = F.array(*[F.struct(F.lit(kind).alias("kind"), members(kind, column).alias("members"))
                      for kind, (column, _) in LISTS.items()])
    key = ["product_key", "kind"]
    rows = (raw.select(text.product_key("id").alias("product_key"), F.inline(lists))
            .where("product_key != '' and size(members) > 0").distinct())
    # most products name the same members in all their rows
    changing = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("lists")).where("lists > 1").select(*key)
    rows = materialize(rows.join(changing, key), "changing-members")
    everyone = rows.select(*key, F.explode("members").alias("member")).groupBy(*key).agg(
        F.collect_set("member").alias("everyone"))
    together = (rows.select(*key, F.explode("members").alias("member_a"), "members")
                .select(*key, "member_a", F.explode("members").alias("other"))
                .groupBy(*key, "member_a").agg(F.collect_set("other").alias("together")))
    partners = F.filter(F.array_except("everyone", "together"), lambda m: m > F.col("member_a"))
    return (together.join(everyone, key).select("kind", "member_a", F.explode(partners).alias("member_b"))
            .groupBy("kind", "member_a", "member_b").agg(F.count(F.lit(1)).alias("products")))


# Entry points over a catalog folder.

def member_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of members that stand in for each other in different raw records of one product."""
    return replaced_members(raw_products(spark, folder))


def member_aliases(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                   store_root: str | None = None) -> DataFrame:
    """The member history with curated variants merged, and how many products list each member.

    Writes the history and the three bridges, with replaced names, as new versions that become
    visible together.  Members that the history already holds stay, variants included.
    """
    store = TableStore(spark, store_root or new_work_dir(spark, "aliases"))
    aliases = alias_map(catalog.read_table(spark, folder, "curated_aliases"))
    bridge = materialize(merged_bridge(build_silver_products(spark, folder, run_ts), aliases), "merged-bridge")
    counts = bridge.groupBy("kind", "member").agg(F.count(F.lit(1)).alias("products"))
    history = store.write("snap_members", add_new_members(
        catalog.read_table(spark, folder, "member_history"), counts, ["kind", "member"], run_ts), run_ts)
    for kind, (_, name) in LISTS.items():
        store.write(f"bridge_product_{kind}", bridge.where(F.col("kind") == kind)
                    .select("product_id", F.col("member").alias(name)), run_ts)
    store.commit()
    return history.join(counts, ["kind", "member"], "left").select(
        "kind", "member", "loaded_at", "valid_from", "valid_to", F.coalesce("products", F.lit(0)).alias("products"))
