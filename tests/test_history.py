"""SCD Type 2 merges: worked two-run case, laws, and the history queries."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larder.operators.scd2 import add_new_members, classify_changes, scd2_merge
from larder.plans import history as hist
from larder.schemas import MEMBER_HISTORY, PRODUCT_HISTORY, PRODUCT_TRACKED

from .fixtures import T1, T2

SILVER = ("id string, code string, product_name string, brands string, countries string, categories string, "
          "ingredients_text string, nutriscore_grade string, energy_100g double, sugars_100g double, "
          "loaded_at timestamp")


def silver(spark, rows, ts):
    return spark.createDataFrame([(i, "c", "n", "", "", "", "", g, 1.0, s, ts) for i, g, s in rows], SILVER)


def run_two(spark):
    empty = spark.createDataFrame([], PRODUCT_HISTORY)
    first = silver(spark, [("1", "A", 1.0), ("2", "B", 1.0), ("3", None, 1.0), ("4", "A", 1.0), ("5", "A", 1.0)], T1)
    second = silver(spark, [("1", "A", 1.0), ("2", "C", 1.0), ("3", "A", 1.0), ("4", "A", 9.0), ("6", "B", 1.0)], T2)
    h1 = scd2_merge(empty, first, "id", PRODUCT_TRACKED, T1).checkpoint()
    h2 = scd2_merge(h1, second, "id", PRODUCT_TRACKED, T2).checkpoint()
    return h1, h2, second


def test_two_runs(spark):
    _, h2, _ = run_two(spark)
    assert h2.count() == 8 and h2.where("valid_to is null").count() == 6
    closed = {(r.id, r.nutriscore_grade) for r in h2.where("valid_to is not null").collect()}
    assert closed == {("2", "B"), ("3", None)}
    four = h2.where("id = '4'").collect()
    assert len(four) == 1 and four[0].sugars_100g == 1.0
    six = h2.where("id = '6'").select((F.col("valid_from") == F.lit(T2)).alias("from_t2")).collect()
    assert [r.from_t2 for r in six] == [True]


def test_rerun_changes_nothing(spark):
    _, h2, second = run_two(spark)
    again = scd2_merge(h2, second, "id", PRODUCT_TRACKED, T2)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, h2.collect()))


def test_laws_one_open_row_no_overlap(spark):
    _, h2, _ = run_two(spark)
    assert h2.groupBy("id").agg(F.count_if(F.col("valid_to").isNull()).alias("o")).where("o != 1").count() == 0
    assert hist.integrity_violations(h2).where("overlaps > 0 or empty_intervals > 0").count() == 0


def test_classify(spark):
    h1, _, second = run_two(spark)
    kinds = dict((r[0], r[1]) for r in classify_changes(h1, second, "id", PRODUCT_TRACKED).collect())
    assert kinds == {"1": "unchanged", "2": "changed", "3": "changed", "4": "unchanged",
                     "5": "absent", "6": "new"}


def test_members_only_added(spark):
    history = spark.createDataFrame([("brand", "acme", T1, T1, None)], MEMBER_HISTORY)
    members = spark.createDataFrame([("brand", "acme"), ("brand", "zed"), ("country", "FRANCE")], "kind string, member string")
    out = add_new_members(history, members, ["kind", "member"], T2)
    assert out.count() == 3 and out.where("valid_to is not null").count() == 0
    again = add_new_members(out, members, ["kind", "member"], T2)
    assert again.count() == 3


def test_integrity_sweep_matches_pairs(spark):
    # Invented versions: two overlapping, a copy, an empty interval, two open rows.
    rows = [("a", T1, T2), ("a", T1, None), ("b", T1, T2), ("b", T1, T2), ("c", T2, T1), ("c", T1, None),
            ("d", T1, T2), ("d", T2, None)]
    df = spark.createDataFrame([(i, "", "", "", "", "", "", None, None, None, T1, f, t) for i, f, t in rows],
                               PRODUCT_HISTORY)
    got = {r.id: (r.open_versions, r.overlaps, r.empty_intervals) for r in hist.integrity_violations(df).collect()}
    assert got == {"a": (1, 1, 0), "b": (0, 1, 0), "c": (1, 0, 1), "d": (1, 0, 0)}


def test_change_log_and_transitions(spark):
    _, h2, _ = run_two(spark)
    log = {(r.id, r.grade_changed, r.code_changed) for r in hist.change_log(h2).collect()}
    assert log == {("2", True, False), ("3", True, False)}
    moves = {(r.from_grade, r.to_grade): r.transitions for r in hist.transitions(h2).collect()}
    assert moves == {("B", "C"): 1, (None, "A"): 1}
    at = {r.id for r in hist.as_of(h2, T1).collect()}
    assert at == {"1", "2", "3", "4", "5"}


def test_merge_refuses_repeated_source_ids(spark):
    import pytest

    from larder.operators.scd2 import DuplicateKeyError, require_unique_keys
    twice = silver(spark, [("1", "A", 1.0), ("1", "B", 1.0), ("2", "A", 1.0)], T1)
    with pytest.raises(DuplicateKeyError):
        require_unique_keys(twice, "id")
    require_unique_keys(silver(spark, [("1", "A", 1.0), ("2", "A", 1.0)], T1), "id")


def test_merge_at_the_same_and_an_earlier_time(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    empty = spark.createDataFrame([], "id string, name string, valid_from timestamp, valid_to timestamp")
    first = scd2_merge(empty, spark.createDataFrame([("a", "x")], "id string, name string"), "id", ["name"], at)
    changed = spark.createDataFrame([("a", "y")], "id string, name string")
    same = scd2_merge(first, changed, "id", ["name"], at)
    assert [(r.id, r.name, r.valid_to) for r in same.collect()] == [("a", "y", None)]
    with pytest.raises(ValueError):
        scd2_merge(first, changed, "id", ["name"], at - timedelta(days=1))
