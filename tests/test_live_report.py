"""The duplicate report as a view: same rows as the report over the layers, and always up to date."""

import os

from larder.plans.monitoring import duplicate_report, live_duplicate_report
from larder.plans.warehouse import Warehouse
from larder.schemas import PRODUCT_HISTORY

from .fixtures import GOLDEN_RAW, RUN, T1, empty_member_history, raw_frame


def test_view_sees_added_rows(spark, work_dir):
    raw_path, history_path = (os.path.join(work_dir, n) for n in ("raw `1`", "history"))
    # made-up history with two open versions of one product, of which the present row equals one
    open_rows = [("2", code, "clair", "", "", "", "", None, None, None, T1, T1, None) for code in ("a1", "old")]
    open_rows += [("9", "x", name, "", "", "", "", None, None, None, T1, T1, None) for name in ("one", "two")]
    spark.createDataFrame(open_rows, PRODUCT_HISTORY).write.parquet(history_path)
    for times in (1, 2, 3):
        raw_frame(spark, GOLDEN_RAW, batch_id=times).write.mode("append").parquet(raw_path)
        if times == 1:
            live_duplicate_report(spark, raw_path, history_path, "repeats")
        rows = spark.sql("SELECT * FROM repeats").collect()
        w = Warehouse(spark.read.parquet(raw_path), spark.read.parquet(history_path), empty_member_history(spark), RUN)
        expected = duplicate_report(w.raw, w.silver_products, w.dim_product).collect()
        assert sorted(map(repr, rows)) == sorted(map(repr, expected))
        assert [r.duplicate_count for r in rows] == sorted((r.duplicate_count for r in rows), reverse=True)
        assert max(r.occurrence_count for r in rows if r.key_value == "1") == 2 * times
        assert any(r.check_type.startswith("GOLD") for r in rows)
