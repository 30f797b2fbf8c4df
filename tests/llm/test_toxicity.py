"""Toxicity: held-out accuracy, features against a plain count, and odd input."""

import random

import numpy as np
import pyarrow as pa

from larder.catalog import read_table
from larder.llm import toxicity


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hits = [r.predicted == 1 for r in rows if r.toxic == 1]
    alarms = [r.predicted == 1 for r in rows if r.toxic == 0]
    assert np.mean(hits) >= 0.9 and np.mean(alarms) <= 0.02 and len(hits) > 100


def test_levels_equal_plain_count():
    """Counts follow whole words and their beginnings, whatever the case and the marks around them."""
    def buckets(text):
        return [int(b[0]) for _, b in toxicity.word_buckets(*toxicity.text_buffer(pa.array([text])))]

    word, *beginnings = buckets("grumble")
    evidence = ((word, 3), (beginnings[0], 1), (beginnings[2], 2))  # whole, "grum", "grumbl"
    texts = pa.array(["Grumble, GRUMBLES! grumpy", None, "", "a*grumble*b grum", "Été 12"])
    assert toxicity.level_counts(texts, tuple(sorted(evidence))).tolist() == [
        [3, 2, 1, 0, 0, 0], [0] * 6, [0] * 6, [2, 1, 1, 0, 0, 0], [0] * 6]
    assert buckets("ÉTÉ") == buckets("été") != buckets("ete")


def test_learning_without_clean_labels(spark):
    """Made-up texts: a tenth holds a marked word, and only some of those are labelled."""
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["ba", "do", "ri", "lun", "mok"], k=30)) + (" Zurgel!" if i % 10 == 0 else "")
             for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "zurgeln " * 50_000), (None, "ba"), (902, "")],
                                 "doc_id long, text string").withColumn("score", toxicity.F.lit("x"))
    known = spark.createDataFrame([(i, 1) for i in range(0, 900, 20)] + [(0, 1), (None, 1), (3, None)],
                                  "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, known)
    found = {r.doc_id: r.toxicity.score for r in toxicity.toxicity(docs, model, ["doc_id", "score"]).collect()}
    assert len(found) == 904 and found[900] == found[902] < 0.3
    assert all((found[i] > 0.7) == (i % 10 == 0) for i in range(900)) and found[901] > 0.7


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for some in (labels, labels.where("false"), labels.selectExpr("doc_id", "1 toxic")):
        rows = toxicity.score_toxicity(docs, some).collect()
        assert len(rows) == 2 and all(r.predicted == 0 for r in rows)
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0
