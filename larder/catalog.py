"""Reading the warehouse's input tables from a folder of Parquet files.

A catalog folder holds one ``<table>.parquet`` per input table:
``products_raw``, ``api_pages``, ``fetch_attempts``, ``crawl_manifest``,
``landed_files``, ``load_log``, ``product_history`` and ``member_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
