"""Exact and near duplicates against brute-force versions."""

import hashlib
import os
import random

import numpy as np

from larder.llm import exact_dup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, keep_id string, kept_id string, of int"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None, 1) for i, t in enumerate(texts)], DOCS)


def test_exact_groups(spark):
    texts = ["Same", "same", "SAME", None, "", "É", "é", "one", "x" * 100_000, "X" * 100_000] + ["hot"] * 300
    expected = {}
    for i, text in enumerate(texts):
        expected.setdefault((text or "").translate(LOWER), []).append(i)
    rows = {r.doc_id: r for r in exact_dup.exact_groups(docs(spark, texts)).collect()}
    for text, members in expected.items():
        for i in members:
            assert tuple(rows[i]) == (i, max(members), len(members), i == max(members),
                                      hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dup.drop_exact_copies(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(m) for m in expected.values())
    assert kept.columns == ["doc_id", "text", "keep_id", "kept_id", "of"]
    assert exact_dup.exact_groups(docs(spark, texts).where("false")).count() == 0


def test_index_grows_and_forgets():
    index = exact_dup.DigestIndex(buckets=2)
    digests = [os.urandom(32) for _ in range(5000)]
    for number, digest in enumerate(digests):
        index.insert(digest, number)
    assert all(index.find(d) == [d, n, 1] for n, d in enumerate(digests))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [n % 2 == 0 for n in range(5000)]


def test_removed_digest_counts_as_new(spark):
    first = exact_dup.text_digests(docs(spark, ["a", "b"]))
    index = exact_dup.live_digests(first)
    left = exact_dup.live_digests(first.where("false"), index, first.where("doc_id = 0"))
    assert [r.keep_id for r in left.collect()] == [1]


def edited(draw, words, share):
    return [draw.choice(["alpha", "beta"]) + str(draw.random()) if draw.random() < share else w for w in words]


def test_rows_loaded_twice_stay_once(spark):
    """Made-up rows that repeat id and text; other columns don't matter."""
    rows = [(1, "A text", "x"), (1, "A text", "y"), (2, "a text", "x"), (2, "a text", "x"), (3, None, "x"), (3, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    kept = exact_dup.drop_exact_copies(table)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(doc_id") <= 1
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "a text"), (3, None)]
