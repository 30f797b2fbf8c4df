"""The whole transform on a small invented raw table, checked against worked results."""

import pytest
from pyspark.sql import functions as F

from larder.plans import dimensional, monitoring, reports
from larder.plans.warehouse import Warehouse, checkpointed

from .fixtures import GOLDEN_RAW, GOLDEN_SILVER, RUN, empty_member_history, empty_product_history, raw_frame


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_frame(spark, GOLDEN_RAW), empty_product_history(spark),
                     empty_member_history(spark), RUN, stage=checkpointed)


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_silver(wh):
    got = rows(wh.silver_products.drop("loaded_at"))
    assert got == sorted(GOLDEN_SILVER)
    stamps = wh.silver_products.select((F.col("loaded_at") == F.lit(RUN)).alias("same")).distinct().collect()
    assert [r[0] for r in stamps] == [True]


def test_staged_bridges_and_dimensions(wh):
    assert wh.stg_brands.count() == 5 and wh.bridge_product_brand.count() == 4 and wh.dim_brand.count() == 3
    assert wh.stg_categories.count() == 3 and wh.bridge_product_category.count() == 3
    assert wh.stg_countries.count() == 4 and wh.bridge_product_country.count() == 4
    assert wh.dim_category.count() == 3 and wh.dim_country.count() == 4
    sk = wh.dim_product.where("product_id = '1'").select("product_sk").first()[0]
    assert sk == "c4ca4238a0b923820dcc509a6f75849b"


def test_fact_fan_out_and_ids(wh):
    fact = wh.fact_nutrition
    assert fact.count() == 11
    ids = [r[0] for r in fact.select("fact_id").orderBy("fact_id").collect()]
    assert ids == list(range(1, 12))
    per_product = dict(fact.groupBy("product_sk").count().collect())
    assert per_product["c4ca4238a0b923820dcc509a6f75849b"] == 8


def test_reports(wh):
    by_grade = [tuple(r) for r in reports.grade_report(wh.fact_nutrition, wh.dim_product).collect()]
    assert by_grade[:2] == [("Creme brlee", "A", 8), ("Pho Viet", "C", 1)]
    assert sorted(by_grade[2:]) == [("No id two", None, 1), ("clair", None, 1)]
    brand = (reports.member_nutrition(wh.fact_nutrition, wh.dim_brand, "brand_sk", "brand_name", False)
             .orderBy(F.col("avg_energy").desc_nulls_first()).collect())
    assert [(r[0], r[1], r[2]) for r in brand] == [("zed", None, 2.0), ("nestle", 400.0, 20.0), ("acme", 340.0, 16.0)]


def test_monitoring(wh):
    report = [tuple(r) for r in monitoring.duplicate_report(wh.raw, wh.silver_products, wh.dim_product).collect()]
    assert report[0] == ("RAW - By Code", "A1", 3, 2)
    assert sorted(report[1:], key=str) == sorted([("RAW - By ID", "1", 2, 1), ("RAW - By ID", None, 2, 1)], key=str)
    counts = dict(monitoring.row_counts([("RAW", wh.raw), ("SILVER - Products", wh.silver_products),
                                         ("GOLD - Fact", wh.fact_nutrition),
                                         ("GOLD - Dim Product", wh.dim_product)]).collect())
    assert counts == {"RAW": 8, "SILVER - Products": 4, "GOLD - Fact": 11, "GOLD - Dim Product": 4}


def test_grain_check(wh):
    checks = dimensional.grain_check(wh.silver_products, wh.bridges, wh.fact_nutrition)
    assert checks.where(~F.col("ok")).count() == 0


def test_column_checks_pass(wh):
    checks = monitoring.column_checks_of(monitoring.warehouse_tables(wh))
    assert checks.count() == 12
    assert checks.where(~F.col("passed")).count() == 0


def test_hot_key_keeps_results_whole(spark):
    # Invented rows: a third of the table shares the missing id, spread over many batches.
    hot = [(None, None, f"Name {i}", "Hot", None, None, None, "b", float(i + 1), 1.0) for i in range(300)]
    rest = [(str(i), None, f"P {i}", "Cold", None, None, None, "a", 1.0, 1.0) for i in range(600)]
    raw = raw_frame(spark, rest + hot)
    wh = Warehouse(raw, empty_product_history(spark), empty_member_history(spark), RUN)
    blank = wh.silver_products.where("id = ''").collect()
    assert len(blank) == 1 and blank[0].product_name == "Name 299"
    assert wh.silver_products.count() == 601
    assert wh.fact_nutrition.count() == 601


def test_column_checks_catch_planted_faults(spark, wh):
    tables = monitoring.warehouse_tables(wh)
    # Plant a repeated silver id, a NULL brand and a repeated fact id.
    tables["silver_products"] = tables["silver_products"].unionByName(tables["silver_products"].limit(1))
    tables["stg_brands"] = tables["stg_brands"].unionByName(
        tables["stg_brands"].limit(1).withColumn("brand_name", F.lit(None).cast("string")))
    tables["fact_nutrition"] = tables["fact_nutrition"].unionByName(tables["fact_nutrition"].limit(2))
    got = {(r.table_name, r.column_name, r.check_name): r.failures
           for r in monitoring.column_checks_of(tables).collect()}
    assert got[("silver_products", "id", "unique")] == 1
    assert got[("stg_brands", "brand_name", "not_null")] == 1
    assert got[("fact_nutrition", "fact_id", "unique")] == 2
    assert got[("fact_nutrition", "fact_id", "not_null")] == 0
    assert got[("dim_product", "product_sk", "unique")] == 0
