"""The refresh job: versioned writes, reruns, refused run times and failed runs."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder.plans import refresh
from larder.sources.tables import TableStore

from .fixtures import GOLDEN_RAW, RUN, empty_member_history, empty_product_history, raw_frame


def run(spark, store, raw=None, ts=RUN):
    raw = raw if raw is not None else raw_frame(spark, GOLDEN_RAW)
    return dict(refresh.refresh(spark, raw, store, ts, empty_product_history(spark),
                                empty_member_history(spark)).collect())


def test_refresh_rerun_and_order(spark, work_dir):
    store = TableStore(spark, os.path.join(work_dir, "wh"))
    first = run(spark, store)
    assert first["fact_nutrition"] == 11 and first["silver_products"] == 4 and len(first) == 14
    assert store.read("column_checks").where(~F.col("passed")).count() == 0
    facts = sorted(map(repr, store.read("fact_nutrition").collect()))
    assert run(spark, store) == first
    assert sorted(map(repr, store.read("fact_nutrition").collect())) == facts
    with pytest.raises(refresh.RunTimeError):
        run(spark, store, ts=datetime(2025, 7, 1, tzinfo=timezone.utc))


def test_failed_run_leaves_previous_tables(spark, work_dir):
    store = TableStore(spark, os.path.join(work_dir, "wh"))
    run(spark, store)
    before = store.latest("fact_nutrition")["version"]
    broken = raw_frame(spark, GOLDEN_RAW).withColumn(
        "energy_100g", F.when(F.col("id") == "1", F.raise_error(F.lit("disk lost"))).otherwise(F.col("energy_100g")))
    with pytest.raises(Exception):
        run(spark, store, raw=broken)
    assert store.latest("fact_nutrition")["version"] == before
    assert store.read("silver_products").count() == 4


def test_refresh_with_aliases(spark, work_dir):
    """Variants are merged before the history, so bridges, dimensions and the fact agree."""
    store = TableStore(spark, os.path.join(work_dir, "wh"))
    aliases = spark.createDataFrame([("brand", "nestle", "acme"), ("country", "ESPAA", "FRANCE")],
                                    "kind string, spelling string, member string")
    refresh.refresh(spark, raw_frame(spark, GOLDEN_RAW), store, RUN, empty_product_history(spark),
                    empty_member_history(spark), aliases=aliases)
    bridged = {(r.product_id, r.brand_name) for r in store.read("bridge_product_brand").collect()}
    assert bridged == {("1", "acme"), ("2", "acme"), ("", "zed")}
    assert {r.brand_name for r in store.read("dim_brand").collect()} == {"acme", "zed"}
    assert store.read("fact_nutrition").where("brand_sk is null").count() == 1  # the product without brands
    assert store.read("bridge_product_country").where("product_id = '1'").count() == 1
