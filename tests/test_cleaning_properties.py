"""Cleaning rules against a plain-Python statement of them, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import text

WS = "\t\n\x0b\x0c\r "
FOLD = str.maketrans("".join(text.VIETNAMESE_FOLD.values()),
                     "".join(k * len(v) for k, v in text.VIETNAMESE_FOLD.items()))


def trim(s):
    return s.strip(" ")


def py_name(s):
    s = re.sub(rf"[^a-zA-Z0-9{WS}\-]", "", s.translate(FOLD))
    return trim(re.sub(rf"[{WS}]+", " ", s))


def py_labels(s):
    return trim(re.sub(rf"[^a-z0-9,{WS}\-]", "", s.lower().translate(FOLD)))


def py_countries(s):
    return trim(re.sub(rf"[^A-Z0-9,{WS}\-]", "", s.upper()))


def py_ingredients(s):
    return trim(re.sub(rf"[{WS}]+", " ", s.lower().translate(FOLD)))


def py_grade(s):
    g = trim(s.upper())
    return g if g in ("A", "B", "C", "D", "E") else None


# Letters whose case mapping differs between engines (ß, dotted I) are left out.
ALPHABET = ("abcxyzABCXYZ019 ,-_!()%.'\"\\/:;" + WS + " "
            + "".join(text.VIETNAMESE_FOLD.values()) + "ÁÀẢĐỆƠƯ" + "éñûÉÑçü" + "Шоколад" + "漢字" + "ไทย")

texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)

RULES = {
    "name": (text.clean_name, py_name),
    "labels": (text.clean_label_list, py_labels),
    "countries": (text.clean_country_list, py_countries),
    "ingredients": (text.clean_ingredients, py_ingredients),
    "grade": (text.clean_grade, py_grade),
}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(*[fn(F.col("v")).alias(name) for name, (fn, _) in RULES.items()]).collect()
    for value, row in zip(values, got):
        for name, (_, py) in RULES.items():
            assert row[name] == py(value), (name, value)
