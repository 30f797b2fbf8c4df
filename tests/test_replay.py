"""Rebuilt histories against snapshots taken batch by batch, and batches taken back out."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators.scd2 import scd2_merge
from larder.plans import replay
from larder.plans.silver import silver_products
from larder.schemas import PRODUCT_TRACKED, RAW_PRODUCTS
from larder.sources.tables import TableStore

from .fixtures import T1, empty_product_history


def random_raw(spark, batches=5, rows=120):
    """Made-up rows of a few products whose tracked values often change and return."""
    draw = random.Random(4)
    made = []
    for i in range(rows):
        key = draw.choice(["1", " 1 ", "2", "3", None, "", "7"])
        made.append((key, draw.choice(["A", None]), draw.choice(["Tea", "tea!", "Phở", None, "!!"]), "Acme", None, None,
                     draw.choice(["x", "x  y", None]), draw.choice(["a", "B", "?", None]), 1.0, None,
                     draw.randrange(1, batches + 1) * 3, draw.choice(["f1", "f2"]), i))
    return spark.createDataFrame(made + made[:9], RAW_PRODUCTS)


def test_rebuilt_history_equals_repeated_snapshots(spark):
    raw = random_raw(spark)
    history = empty_product_history(spark)
    for batch in range(3, 16, 3):
        seen = raw.where(F.col("_batch_id") <= batch)
        at = T1 + timedelta(days=batch)
        merged = scd2_merge(history, silver_products(seen, at), "id", PRODUCT_TRACKED, at).collect()
        history = spark.createDataFrame(merged, history.schema)
    day = {c: F.datediff(c, F.lit(T1.date())).cast("long") for c in ("valid_from", "valid_to")}
    expected = history.select("id", *PRODUCT_TRACKED, *day.values()).collect()
    got = replay.history_by_batch(raw).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, expected)))
    assert len(got) > 10


def test_retraction_switches_table_and_log_together(spark, work_dir, monkeypatch):
    raw = random_raw(spark)
    log = spark.createDataFrame([("f1", 3), ("f2", 3), ("f1", 6)], "path string, batch_id long")
    store = TableStore(spark, work_dir)
    store.write("products_raw", raw, T1)
    store.write("load_log", log, T1)
    store.commit()
    before = store.latest("products_raw")

    stopped = TableStore(spark, work_dir)
    monkeypatch.setattr(stopped, "commit", lambda: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        replay.retract_batch(stopped, raw, log, 3, T1)
    assert store.latest("products_raw") == before and store.read("load_log").count() == 3

    replay.retract_batch(store, raw, log, 99, T1)  # no such batch
    assert store.latest("products_raw") == before
    replay.retract_batch(store, raw, log, 3, T1)
    assert store.read("products_raw").count() == raw.where("_batch_id != 3").count() < raw.count()
    assert [tuple(r) for r in store.read("load_log").collect()] == [("f1", 6)]


@pytest.mark.parametrize("batch", [3, 9, 15, 99])
def test_effects_equal_silver_before_and_after(spark, batch):
    raw = random_raw(spark)
    kept = {r.id: r for r in silver_products(raw, T1, keep_lineage=True).collect()}
    left = {r.id: r for r in silver_products(raw.where(F.col("_batch_id") != batch), T1, keep_lineage=True).collect()}
    expected = {}
    for key, row in kept.items():
        if row._batch_id == batch:
            now = left.get(key)
            effect = "removed" if now is None else "unchanged" if now[:10] == row[:10] else "reverted"
            expected[key] = (effect, now and now._batch_id)
    got = {r.id: (r.effect, r.fallback_batch) for r in replay.retraction_effects(raw, batch).collect()}
    assert got == expected
