"""Spelling variants: candidates against a plain search, and the merge."""

import random
from collections import Counter
from itertools import combinations

from larder.plans import aliases
from larder.schemas import RAW_PRODUCTS

from .fixtures import T1, T2, raw_frame


def test_candidates_equal_plain_search(spark):
    """Made-up lists; one product has thousands of rows."""
    draw = random.Random(8)
    names = ["Acme", "acme ", "Zed", "zéd", "Yo", "Ox", "", "!!"]
    lists = [(draw.choice([" p1", "p2", "p3", "p4", None, " "]), ",".join(draw.sample(names, draw.randrange(4))) or None)
             for _ in range(60)]
    lists += [("big", ",".join(draw.sample([f"m{i}" for i in range(80)], 2))) for _ in range(3000)]
    raw = raw_frame(spark, [(key, None, "x", brands, brands, None, None, None, None, None) for key, brands in lists])
    expected = Counter()
    for kind, clean in (("brand", lambda m: {"zéd": "zed"}.get(m.strip(" ").lower(), m.strip(" ").lower())),
                        ("country", lambda m: {"zéd": "ZD"}.get(m.strip(" "), m.strip(" ").upper()))):
        products: dict = {}
        for key, brands in lists:
            if (key or "").strip(" "):
                members = {clean(m) for m in (brands or "").split(",")} - {"", "!!"}
                products.setdefault(key.strip(" "), []).append(members)
        for rows in products.values():
            for pair in combinations(sorted(set().union(*rows)), 2):
                if not any(set(pair) <= row for row in rows):
                    expected[kind, *pair] += 1
    got = {tuple(r)[:3]: r.products for r in aliases.replaced_members(raw).collect()}
    assert got == dict(expected) and len(got) > 100


def test_latest_decision_is_applied_once(spark):
    curated = spark.createDataFrame(
        [("brand", "Acmé", "Old", T1), ("brand", "ACME ", "Zed", T2), ("brand", "acme", "Yo", T2),
         ("brand", "Yo", "Ox", T1), ("brand", "!!", "Ox", T1), ("country", "acme", "x", T1)],
        "kind string, spelling string, member string, decided_at timestamp")
    found = aliases.alias_map(curated)
    assert {tuple(r) for r in found.collect()} == {
        ("brand", "acme", "yo"), ("brand", "yo", "ox"), ("country", "ACME", "X")}
    silver = spark.createDataFrame([("1", "acme,yo,acme", "", "ACME"), ("2", "yo", "acme", "")],
                                   "id string, brands string, categories string, countries string")
    assert {tuple(r) for r in aliases.merged_bridge(silver, found).collect()} == {
        ("brand", "1", "yo"), ("brand", "1", "ox"), ("brand", "2", "ox"), ("category", "2", "acme"), ("country", "1", "X")}


def test_no_rows(spark):
    assert aliases.replaced_members(spark.createDataFrame([], RAW_PRODUCTS)).count() == 0
