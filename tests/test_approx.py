"""The approximate queries stay within their error bounds on invented tables whose exact answers are known."""

from pyspark.sql import functions as F

from larder.plans import approx


def test_distinct_products(spark):
    sizes = {"A": 1, "B": 19, "C": 400, "D": 30_000}
    bridge = spark.createDataFrame(list(sizes.items()), "country_code string, n long").select(
        "country_code", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("product_id"))
    found = dict(approx.distinct_products_by_country(bridge.unionByName(bridge)).collect())
    assert found.keys() == sizes.keys()
    assert all(abs(found[c] - n) <= (1 if n < 20 else 0.05 * n) for c, n in sizes.items())


def test_energy_quantiles(spark):
    silver = spark.range(1, 40_001).select(
        F.when(F.col("id") % 2 == 0, "A").alias("nutriscore_grade"),
        F.when(F.col("id") % 5 != 0, F.col("id").cast("double")).alias("energy_100g"))
    empty = spark.createDataFrame([("E", None)], "nutriscore_grade string, energy_100g double")
    found = {r.nutriscore_grade: r for r in approx.energy_quantiles_by_grade(silver.unionByName(empty)).collect()}
    assert found.keys() == {"A", None}
    for row in found.values():
        assert row.n_values == 16_000
        assert abs(row.p50_energy - 20_000) <= 400 and abs(row.p90_energy - 36_000) <= 400


def test_heavy_hitters(spark):
    rows = spark.range(10_000).select(
        F.when(F.col("id") < 4_000, "big").when(F.col("id") < 4_100, "at the bound").when(F.col("id") < 4_140, "small")
        .otherwise(F.col("id").cast("string")).alias("brand_name"))
    assert dict(approx.heavy_hitters(rows, "brand_name").collect()) == {"big": 4000.0, "at the bound": 100.0}
