"""Each query with a DuckDB statement of its result, compared on the sf0.01 tables."""

import os

import pytest

from larder.plans import (aliases, archive, history, identity, ingest, monitoring, oracle, products, refresh,
                          replay, reports, silver, staging, star)

from .compare import diff

QUERIES = {
    "clean_raw_products": silver.clean_raw_products,
    "build_silver_products": silver.build_silver_products,
    "explode_brands": staging.explode_brands,
    "explode_categories": staging.explode_categories,
    "explode_countries": staging.explode_countries,
    "bridge_product_brand": staging.bridge_product_brand,
    "bridge_product_category": staging.bridge_product_category,
    "bridge_product_country": staging.bridge_product_country,
    "distinct_members": staging.distinct_members,
    "snapshot_members": history.snapshot_members,
    "snapshot_products": history.snapshot_products,
    "dim_product": star.dim_product,
    "dim_brand": star.dim_brand,
    "dim_category": star.dim_category,
    "dim_country": star.dim_country,
    "fact_nutrition": star.fact_nutrition,
    "fact_grain_check": star.fact_grain_check,
    "products_by_grade": reports.products_by_grade,
    "nutrition_by_brand": reports.nutrition_by_brand,
    "nutrition_by_category": reports.nutrition_by_category,
    "nutrition_by_country": reports.nutrition_by_country,
    "nutrition_by_grade": reports.nutrition_by_grade,
    "brand_country_products": reports.brand_country_products,
    "layer_row_counts": monitoring.layer_row_counts,
    "duplicate_check_report": monitoring.duplicate_check_report,
    "batch_profile": monitoring.batch_profile,
    "id_spelling_collisions": monitoring.id_spelling_collisions,
    "product_as_of": history.product_as_of,
    "grade_transitions": history.grade_transitions,
    "crawl_pages_to_landing": ingest.crawl_pages_to_landing,
    "list_staged_files": ingest.list_staged_files,
    "energy_unit_suspects": reports.energy_unit_suspects,
    "silver_lineage": silver.silver_lineage,
    "measure_validation_summary": silver.measure_validation_summary,
    "raw_column_profile": monitoring.raw_column_profile,
    "latest_raw_per_product": monitoring.latest_raw_per_product,
    "raw_duplicate_rows": monitoring.raw_duplicate_rows,
    "product_change_log": history.product_change_log,
    "history_integrity_check": history.history_integrity_check,
    "member_spelling_variants": staging.member_spelling_variants,
    "load_reconciliation": ingest.load_reconciliation,
    "same_name_brand_groups": reports.same_name_brand_groups,
    "nutrition_completeness_by_country": reports.nutrition_completeness_by_country,
    "brand_portfolio": reports.brand_portfolio,
    "fact_denormalized": star.fact_denormalized,
    "snapshot_product_changes": history.snapshot_product_changes,
    "snapshot_change_summary": history.snapshot_change_summary,
    "fact_fanout_profile": reports.fact_fanout_profile,
    "warehouse_refresh": refresh.warehouse_refresh,
    "column_checks": monitoring.column_checks,
    "product_identity_clusters": identity.product_identity_clusters,
    "stale_silver_products": products.stale_silver_products,
    "healthier_alternatives": products.healthier_alternatives,
    "rebuild_product_history": replay.rebuild_product_history,
    "retract_load_batch": replay.retract_load_batch,
    "fact_by_product_version": archive.fact_by_product_version,
    "fact_reference_check": archive.fact_reference_check,
    "member_alias_candidates": aliases.member_alias_candidates,
    "member_aliases": aliases.member_aliases,
}


def test_every_statement_has_a_query():
    assert set(oracle.ORACLE) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    problems = diff(QUERIES[name](spark, folder), folder, oracle.ORACLE[name])
    assert not problems, "\n".join(problems)
