"""Laws that hold for any input: partitioning independence and SCD Type 2 invariants."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.scd2 import scd2_merge
from larder.plans import history as hist
from larder.plans.warehouse import Warehouse
from larder.schemas import PRODUCT_HISTORY, PRODUCT_TRACKED

from .fixtures import GOLDEN_RAW, RUN, empty_member_history, empty_product_history, raw_frame

SILVER = ("id string, code string, product_name string, brands string, countries string, categories string, "
          "ingredients_text string, nutriscore_grade string, energy_100g double, sugars_100g double, "
          "loaded_at timestamp")


def test_results_do_not_depend_on_partitioning(spark):
    rows = GOLDEN_RAW * 3 + [(str(i), f"c{i % 7}", f"N {i}", "a,b", "X,Y", "c", "i", "b", 1.0, 2.0)
                             for i in range(50)]
    outputs = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        wh = Warehouse(raw_frame(spark, rows), empty_product_history(spark), empty_member_history(spark), RUN)
        outputs.append(sorted(map(repr, wh.fact_nutrition.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outputs[0] == outputs[1]


snapshots = st.lists(
    st.dictionaries(st.sampled_from(["p1", "p2", "p3", "p4"]),
                    st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["x", "y"])), max_size=4),
    min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=snapshots)
def test_scd2_laws(spark, runs):
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    history = spark.createDataFrame([], PRODUCT_HISTORY)
    for day, snapshot in enumerate(runs):
        ts = base + timedelta(days=day)
        source = spark.createDataFrame(
            [(k, "c", name, "", "", "", "", grade, None, None, ts) for k, (grade, name) in snapshot.items()],
            SILVER)
        history = scd2_merge(history, source, "id", PRODUCT_TRACKED, ts).checkpoint()
        again = scd2_merge(history, source, "id", PRODUCT_TRACKED, ts)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, history.collect()))
    bad = hist.integrity_violations(history).where(
        (F.col("open_versions") != 1) | (F.col("overlaps") > 0) | (F.col("empty_intervals") > 0))
    assert bad.count() == 0
    seen = {k for snap in runs for k in snap}
    assert {r.id for r in history.select("id").distinct().collect()} == seen
