"""Cleaning rules, one column expression at a time, on invented values."""

import pytest
from pyspark.sql import functions as F

from larder.functions import text


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_is_spaces_only(spark):
    assert apply(spark, text.clean_id, ["  7  ", "\t7 ", None, "   "]) == ["7", "\t7", "", ""]


def test_name_folds_keeps_case_and_squeezes(spark):
    got = apply(spark, text.clean_name, ["Crème  brûlée!", "Phở\tViệt\n", "ĐẶC", "!!!", None, "a - b"])
    assert got == ["Creme brlee", "Pho Viet", "C", "", "", "a - b"]


def test_lists(spark):
    assert apply(spark, text.clean_label_list, [" Acme, Nestlé,,ACME ", "Bánh\tMì"]) == \
        ["acme, nestle,,acme", "banh\tmi"]
    assert apply(spark, text.clean_country_list, ["en:France, España", "Việt Nam"]) == \
        ["ENFRANCE, ESPAA", "VIT NAM"]


def test_ingredients_keep_punctuation(spark):
    assert apply(spark, text.clean_ingredients, ["Milk,  SUCRÉ (5%)\n"]) == ["milk, sucre (5%)"]


def test_grades(spark):
    got = apply(spark, text.clean_grade, ["a", " c ", "D ", "unknown", "not-applicable", "", None, "F"])
    assert got == ["A", "C", "D", None, None, None, None, None]


def test_measures(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-1.0, -1.0), (99999.0, 120.0), (None, None)], "e double, s double")
    got = [tuple(r) for r in df.select(text.valid_energy("e"), text.valid_sugars("s")).collect()]
    assert got == [(None, 0.0), (None, None), (99999.0, 120.0), (None, None)]


def test_fold_table_is_aligned():
    source = "".join(text.VIETNAMESE_FOLD.values())
    assert len(source) == 67 and len(set(source)) == 67
