"""Learned operators: held-out accuracy and brute-force counts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from larder.catalog import read_table
from larder.llm import language, language_model, quality, recurrent


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return {name: read_table(spark, folder, name) for name in ("documents", "labels")}


def test_quality_on_held_out_documents(tables):
    scored = quality.score_quality(tables["documents"], tables["labels"]).join(tables["labels"], "doc_id")
    rows = scored.where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 50


def test_quality_without_labels_or_text(spark, tables):
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "word " * 50_000, None)],
                                "doc_id long, text string, statistics string")
    rows = quality.score_quality(odd, tables["labels"].where("false")).collect()
    assert {r.score for r in rows} == {0.5} and len(rows) == 3
    assert quality.keep_good(odd, tables["labels"].where("false")).columns == odd.columns


def test_language_on_held_out_documents(tables):
    found = language.identify_languages(tables["documents"]).join(tables["documents"], "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows) > 100


def test_undetermined_language(spark, tables):
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !! 3", "x"), (4, "½ ² ① Ⅳ", "x")],
                                "doc_id long, text string, language string")
    learned = language.learn_dictionaries(tables["documents"])
    rows = language.classify(odd, learned, ["doc_id"], "of").select("of.*").collect()
    assert {(r.lang, r.score, r.rejected) for r in rows} == {("und", 0.0, True)}
    assert language.learn_dictionaries(odd.selectExpr("doc_id", "text", "cast(null as string) lang")) == {}
    unlearned = spark.createDataFrame([(1, "Русский язык — один из восточнославянских языков. " * 20)],
                                      "doc_id long, text string")
    assert language.classify(unlearned, learned, ["doc_id"], "of").select("of.rejected").first()[0]


def test_word_frequencies_and_likelihood(spark):
    """Made-up texts of two kinds of words: base scores are exact, and the model does better."""
    draw = random.Random(1)
    kinds = [["ka", "ri", "to", "Mu."], ["Ben", "dol", "fip", "gur!"]]
    texts = [" ".join(draw.choices(kinds[i % 2], k=draw.randrange(5, 80))) for i in range(600)]
    texts += [None, "", " \t\n", "unseen words", "É é\x0bA\xa0b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    training = [zlib.crc32(str(i).encode()) % 10 != 0 for i in range(len(texts))]
    count = Counter(w for own, learn in zip(words, training, strict=True) if learn for w in own)
    total = sum(count.values())
    for i, own in enumerate(words):
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.held_out) == (
            len(own), sum(count[w] > 0 for w in own), total, not training[i])
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
    held = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert language_model.score_documents(docs.where("false")).count() == 0


def test_training_reads_every_token():
    """Each of the 32 word classes is learned, though most come late in their stream."""
    before = recurrent.new_weights(np.ones(1024), np.ones(32))
    after = recurrent.train(np.tile(np.repeat(np.arange(0, 1024, 32), 10), 64), 0, before, updates=1)
    assert (after["word_bias"] != before["word_bias"]).any(axis=1).all()


def test_model_learns_from_late_documents(spark):
    """Made-up texts: the orderly ones follow 60,000 tokens of random words."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["ka", "ri", "to", "mu"], k=59)) for _ in range(1000)]
    texts += [" ".join(["one", "two", "three", "four", "five", "six"] * 10) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    late = [r for r in language_model.score_documents(docs).collect() if r.held_out and r.doc_id >= 1000]
    assert sum(r.score for r in late) > 0.3 * sum(r.base_score for r in late)
