"""Facts of earlier loads against the dimension versions of their time."""

from datetime import timedelta

from larder.plans import archive

from .fixtures import T1

DAY = timedelta(days=1)
KEYS = "product_sk string, brand_sk string, category_sk string, country_sk string"


def made_facts(spark):
    """Made-up facts of product "1", of an unknown one and of none, on five days."""
    sk = "c4ca4238a0b923820dcc509a6f75849b"  # MD5 of "1"
    rows = [(T1 + day * DAY, i, key, "b", None, "k", 1.0, None)
            for i, key in enumerate([sk, "unknown", None]) for day in range(5)]
    return spark.createDataFrame(rows, f"load_time timestamp, fact_id long, {KEYS}, energy_100g double, sugars_100g double")


def test_valid_version(spark):
    """A load at a version's end takes the next one; the last start wins among overlapping versions."""
    history = spark.createDataFrame(
        [("1", "first", "A", T1 + DAY, T1 + 2 * DAY), ("1", "second", None, T1 + 2 * DAY, None),
         ("1", "short", "C", T1 + 3 * DAY, T1 + 4 * DAY), ("2", "other", "B", T1, None)],
        "id string, product_name string, nutriscore_grade string, valid_from timestamp, valid_to timestamp")
    found = archive.with_valid_version(made_facts(spark), history)
    rows = {(r.fact_id, i): r.product_name for r in found.collect() for i in range(5)
            if r.load_time.timestamp() == (T1 + i * DAY).timestamp()}
    assert found.count() == 15
    assert [rows[0, day] for day in range(5)] == [None, "first", "second", "short", "second"]
    assert {rows[i, day] for i in (1, 2) for day in range(5)} == {None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_reference_violations(spark):
    facts = made_facts(spark)
    intervals = "valid_from timestamp, valid_to timestamp"
    dims = {
        "product_sk": spark.createDataFrame(
            [("c4ca4238a0b923820dcc509a6f75849b", T1 + i * DAY, T1 + (i + 1) * DAY) for i in (1, 2)],
            f"product_sk string, {intervals}"),
        "brand_sk": spark.createDataFrame([("b", T1, None)], f"brand_sk string, {intervals}"),
        "category_sk": spark.createDataFrame([], f"category_sk string, {intervals}")}
    rows = {(r.key_column, r.load_time.timestamp()): tuple(r)[2:] for r in archive.reference_violations(facts, dims).collect()}
    assert len(rows) == 15
    for day in range(5):
        at = (T1 + day * DAY).timestamp()
        assert rows["product_sk", at] == (3, 1, 1, 0 if day in (1, 2) else 1, False)
        assert rows["brand_sk", at] == (3, 0, 0, 0, True)
        assert rows["category_sk", at] == (3, 3, 0, 0, True)
