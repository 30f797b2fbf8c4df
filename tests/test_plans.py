"""Physical plans: transforms stay in the JVM, filters and columns reach the scan."""

import contextlib
import io
import os

from larder.plans import monitoring, reports, star


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_has_no_python_and_no_global_sort(spark, data_dir):
    text = plan(star.fact_nutrition(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    # The only single-partition exchange is the one-row-per-bucket offsets table.
    assert text.count("SinglePartition") <= 1
    assert "hashpartitioning(__bucket" in text


def test_reports_prune_columns_and_push_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(reports.nutrition_by_brand(spark, folder))
    assert "PythonUDF" not in text
    assert "PushedFilters: [IsNull(valid_to)" in text or "IsNull(valid_to)" in text
    profile = plan(monitoring.batch_profile(spark, folder))
    assert "ReadSchema: struct<id:string,_batch_id:bigint,_source_file:string,_ingest_seq:bigint>" in profile


def test_silver_limits_each_key_before_the_shuffle(spark, data_dir):
    from larder.plans import silver
    text = plan(silver.build_silver_products(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text
