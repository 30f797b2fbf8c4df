"""The whole daily run: crawl, load and refresh, each reading what the one before wrote.

One landing area holds the files that others deliver and, below ``crawl/``,
those of the crawl.  Delivered files are loaded first and crawled ones after
them, so that for equal products the crawled record is the newest.  Every step
is restartable; a run after a stop finishes what was left open.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.dimensional import denormalize_fact
from larder.plans.ingest import (CrawlState, LoadState, committed_runs, loaded_rows, next_batch_id, run_crawl, run_load,
                                 without_retracted)
from larder.plans.refresh import refresh
from larder.schemas import MEMBER_HISTORY, PRODUCT_HISTORY, RAW_PRODUCTS
from larder.sources import landing
from larder.sources.tables import TableStore


def loadable_files(spark: SparkSession, landing_root: str, crawl: CrawlState) -> DataFrame:
    """The landing area's files, without those of crawl runs that are not committed."""
    try:
        files = landing.list_files(spark, landing_root)
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], "path string, length long, modified_at timestamp")
    run = F.regexp_extract("path", "^crawl/run=([^/]*)/", 1)
    return (files.withColumn("run_id", run)
            .join(committed_runs(spark, crawl).select("run_id", F.lit(True).alias("committed")), "run_id", "left")
            .where("run_id = '' or committed").select("path", "length", "modified_at"))


def daily_run(spark: SparkSession, landing_root: str, state_root: str, pages: DataFrame,
              fetch: Callable[[DataFrame], DataFrame], run_ts: datetime | None = None,
              raw: DataFrame | None = None, load_log: DataFrame | None = None, manifest: DataFrame | None = None,
              product_history: DataFrame | None = None, member_history: DataFrame | None = None) -> DataFrame:
    """Crawl the pending ``pages``, load every new file and refresh all tables; returns the fact with names.

    ``state_root`` keeps the crawl's and the loader's progress, the loaded rows and the warehouse's
    tables.  ``raw``, ``load_log``, ``manifest`` and the histories are what an earlier warehouse
    hands over.  Everything is stamped with ``run_ts``, by default the current time.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    root = state_root.rstrip("/")
    crawl = CrawlState(f"{root}/crawl", f"{landing_root.rstrip('/')}/crawl")
    load = LoadState(f"{root}/load")
    raw = spark.createDataFrame([], RAW_PRODUCTS) if raw is None else raw.select(*RAW_PRODUCTS.fieldNames())
    least = (raw.agg(F.max("_batch_id")).first()[0] or 0) + 1

    def load_new_files() -> None:
        run_load(spark, landing_root, load, next_batch_id(spark, load, load_log, least),
                 listing=loadable_files(spark, landing_root, crawl), seed_log=load_log, loaded_at=run_ts)

    load_new_files()
    run_crawl(spark, pages, fetch, crawl, seed_manifest=manifest, committed_at=run_ts)
    load_new_files()

    store = TableStore(spark, f"{root}/warehouse")
    refresh(spark, without_retracted(spark, load, raw).unionByName(loaded_rows(spark, load)), store, run_ts,
            spark.createDataFrame([], PRODUCT_HISTORY) if product_history is None else product_history,
            spark.createDataFrame([], MEMBER_HISTORY) if member_history is None else member_history)
    dims = {kind: store.read(f"dim_{kind}") for kind in ("brand", "category", "country")}
    return denormalize_fact(store.read("fact_nutrition"), store.read("dim_product"), dims).drop(
        "fact_id", "product_name")
