"""The daily transform job: raw table to silver, histories, dimensions, bridges and fact.

Every table is written to a versioned store and read back before the next
layer is built from it, so each layer is computed once and later layers
start from files rather than from a long lineage.  Histories are snapshotted
before the dimensions and the fact are built.  All stamps use one run time;
a run earlier than the last one is refused.  The column checks run on the
written tables at the end and are stored with them.

Tables of one layer do not depend on each other, so they are written by
concurrent Spark jobs: the staged lists and both histories after silver, then
the dimensions and bridges, then the fact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.config import RUN_TS
from larder.operators.scd2 import add_new_members, require_unique_keys, scd2_merge
from larder.plans import dimensional, silver, staging
from larder.plans.aliases import apply_aliases
from larder.plans.monitoring import column_checks_of
from larder.schemas import PRODUCT_TRACKED
from larder.session import new_work_dir
from larder.sources.tables import TableStore

WRITTEN_TABLES = [
    "silver_products", "stg_brands", "stg_categories", "stg_countries",
    "snap_products", "snap_members", "dim_product", "dim_brand", "dim_category", "dim_country",
    "bridge_product_brand", "bridge_product_category", "bridge_product_country", "fact_nutrition",
]


class RunTimeError(ValueError):
    """The run time precedes the last run of the store."""


def refresh(spark: SparkSession, raw: DataFrame, store: TableStore, run_ts: datetime,
            product_history: DataFrame, member_history: DataFrame, concurrent: bool = True,
            aliases: DataFrame | None = None) -> DataFrame:
    """Run one refresh into ``store``; returns ``table_name, rows`` of the tables written.

    The histories merged into are the store's latest versions when it has
    them, else the given seed histories.  ``concurrent`` writes the tables
    of a layer from parallel threads.  ``aliases`` (see ``aliases.alias_map``)
    merges spelling variants in the staged lists, from which the histories,
    dimensions, bridges and the fact follow.
    """
    if store.has_later_run(run_ts):
        raise RunTimeError(f"run time {run_ts} precedes the last run of the store")
    product_history = store.read("snap_products") or product_history
    member_history = store.read("snap_members") or member_history
    ts = F.lit(run_ts).cast("timestamp")
    if product_history.where(F.col("valid_from") > ts).limit(1).count():
        raise RunTimeError(f"run time {run_ts} precedes the newest product version")

    def put(name: str, df: DataFrame) -> DataFrame:
        return store.write(name, df, run_ts)

    def layer(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        if not concurrent:
            return {name: put(name, df) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(put, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    kinds = ("brand", "category", "country")
    plural = {"brand": "brands", "category": "categories", "country": "countries"}
    silver_df = put("silver_products", silver.silver_products(raw, run_ts))
    require_unique_keys(silver_df, "id")
    lists = {k: staging.staged_list(silver_df, k) for k in kinds}
    members = staging.members_of(silver_df, run_ts)
    if aliases is not None:
        lists = {k: apply_aliases(names, aliases, k, staging.LISTS[k][1]) for k, names in lists.items()}
        members = apply_aliases(members, aliases).distinct()
    second = layer({
        **{f"stg_{plural[k]}": names for k, names in lists.items()},
        "snap_products": scd2_merge(product_history, silver_df, "id", PRODUCT_TRACKED, run_ts),
        "snap_members": add_new_members(member_history, members, ["kind", "member"], run_ts),
    })
    staged = {k: second[f"stg_{plural[k]}"] for k in kinds}
    third = layer({
        "dim_product": dimensional.product_dimension(second["snap_products"]),
        **{f"dim_{k}": dimensional.member_dimension(second["snap_members"], k) for k in kinds},
        **{f"bridge_product_{k}": staging.bridge(staged[k], staging.LISTS[k][1]) for k in kinds},
    })
    dim_product = third["dim_product"]
    dims = {k: third[f"dim_{k}"] for k in kinds}
    bridges = {k: third[f"bridge_product_{k}"] for k in kinds}
    fact = put("fact_nutrition", dimensional.fact_nutrition(silver_df, dim_product, bridges, dims))

    tables = {"silver_products": silver_df, "stg_brands": staged["brand"],
              "stg_categories": staged["category"], "stg_countries": staged["country"],
              "dim_product": dim_product, "dim_brand": dims["brand"], "dim_category": dims["category"],
              "dim_country": dims["country"], "fact_nutrition": fact}
    put("column_checks", column_checks_of(tables))
    entries = store.commit()
    return entries.where(F.col("table_name").isin(*WRITTEN_TABLES)).select("table_name", "rows")


def warehouse_refresh(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                      store_root: str | None = None) -> DataFrame:
    """Refresh a warehouse from a catalog folder's raw table and seed histories.

    With no ``store_root`` the warehouse is written to a new folder under
    the checkpoint root.
    """
    store = TableStore(spark, store_root or new_work_dir(spark, "warehouse"))
    return refresh(spark, catalog.read_table(spark, folder, "products_raw"), store, run_ts,
                   catalog.read_table(spark, folder, "product_history"),
                   catalog.read_table(spark, folder, "member_history"))
