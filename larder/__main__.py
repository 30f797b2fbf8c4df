"""Command line: run the warehouse jobs or any entry point.

    python -m larder refresh --catalog DIR --store DIR [--run-ts 2025-07-21T00:00:00+00:00]
    python -m larder load --landing DIR --state DIR --batch 18
    python -m larder crawl --api-url 'https://host/api?page={page}' --crawl-id ID --first 1 --last 1000 --state DIR
    python -m larder daily --api-url 'https://host/api?page={page}' --crawl-id ID --last 1000 --landing DIR --state DIR
    python -m larder run plans.reports.nutrition_by_brand --catalog DIR [--out DIR]

``run`` takes any ``larder.<module>.<function>`` of the form ``f(spark, folder)``
and writes its result as Parquet to ``--out`` (or shows it).
"""

from __future__ import annotations

import argparse
import importlib
from datetime import datetime, timezone

from larder.session import build_session


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="raw table to silver, histories, dimensions, bridges and fact")
    refresh.add_argument("--catalog", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--run-ts", type=_ts, default=None, help="the current time when omitted")

    load = sub.add_parser("load", help="append new landing files to the raw table")
    load.add_argument("--landing", required=True)
    load.add_argument("--state", required=True)
    load.add_argument("--batch", type=int, required=True)

    crawl = sub.add_parser("crawl", help="fetch pending pages of the product API into landing files")
    daily = sub.add_parser("daily", help="crawl, load every new landing file, then refresh all tables")
    daily.add_argument("--landing", required=True)
    daily.add_argument("--run-ts", type=_ts, default=None, help="the current time when omitted")
    for job in (crawl, daily):
        job.add_argument("--api-url", required=True, help="URL template with {page}")
        job.add_argument("--crawl-id", required=True)
        job.add_argument("--first", type=int, default=1)
        job.add_argument("--last", type=int, required=True)
        job.add_argument("--state", required=True)
        job.add_argument("--concurrency", type=int, default=10)

    run = sub.add_parser("run", help="run an entry point f(spark, folder) by module path")
    run.add_argument("function", help="for example plans.reports.nutrition_by_brand")
    run.add_argument("--catalog", required=True)
    run.add_argument("--out", default=None)

    args = parser.parse_args(argv)
    spark = build_session("larder", master=args.master)

    if args.command == "refresh":
        from larder.plans.refresh import warehouse_refresh
        warehouse_refresh(spark, args.catalog, run_ts=args.run_ts or datetime.now(timezone.utc), store_root=args.store).show(truncate=False)
    elif args.command == "load":
        from larder.plans.ingest import LoadState, run_load
        rows = run_load(spark, args.landing, LoadState(args.state), args.batch)
        print(f"appended {rows.count()} rows as batch {args.batch}")
    elif args.command in ("crawl", "daily"):
        from pyspark.sql import functions as F

        from larder.plans.daily import daily_run
        from larder.plans.ingest import CrawlState, run_crawl
        from larder.sources.fetch import fetch_pages, http_transport
        pages = spark.range(args.first, args.last + 1).select(
            F.lit(args.crawl_id).alias("crawl_id"), F.col("id").alias("page"))
        transport = http_transport(args.api_url)

        def fetch(pending):
            return fetch_pages(pending, transport, args.concurrency)

        if args.command == "crawl":
            print(f"landed {run_crawl(spark, pages, fetch, CrawlState(args.state)).count()} product rows")
        else:
            fact = daily_run(spark, args.landing, args.state, pages, fetch, args.run_ts)
            print(f"the fact has {fact.count()} rows")
    else:
        module_path, _, name = args.function.rpartition(".")
        fn = getattr(importlib.import_module(f"larder.{module_path}"), name)
        df = fn(spark, args.catalog)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
