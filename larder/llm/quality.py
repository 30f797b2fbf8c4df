"""Document quality from a sparse ensemble of rules.

Statistics of the whole text (how much of it is capitals, signs or repeats,
how long its words are, and so on) feed a small random forest.  Every path of
its trees is a conjunction of thresholds, that is, a readable rule.  A
logistic regression with an L1 penalty then weighs the rules and drops most of
them, and the surviving ones are compiled into one Spark column expression.

Statistics of a null or empty text are all zero; such texts get a score like
any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.catalog import read_table
from larder.llm.common import annotate, binary_array, documents, fold, text_buffer, unused_name
from larder.session import materialize

STATISTICS = ("log_words", "word_length", "capitals", "digits", "signs", "odd_signs", "bars", "lines",
              "distinct_words", "doubled_words", "repeated_windows", "accents")
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
# Upper bound on the labelled documents that the classifier is fitted on.
MAX_TRAINING_ROWS = 20_000

Condition = tuple[int, bool, float]  # statistic, whether it is at most the threshold, threshold


def _byte_kinds() -> np.ndarray:
    """One row per counted kind of byte, over the 256 byte values."""
    kinds = np.zeros((7, 256), np.int8)
    for b in range(128):
        c = chr(b)
        kinds[:, b] = (c.isupper(), c.isdigit(), b > 32 and not c.isalnum(), b > 32 and not c.isalnum() and c not in ".,",
                       c == "|", c == "\n", 0)
    kinds[6, 0xC0:] = 1  # lead bytes: characters beyond ASCII
    return kinds


KINDS = _byte_kinds()
SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text."""
    raw, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)
    counts = []
    for kind in KINDS:
        total = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        counts.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    capitals, digits, signs, odd, bars, lines, accents = counts

    # words: runs without white space, numbered by spelling
    blank = np.concatenate([[True], SPACE[raw], [True]])
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    inside = ~blank[1:]
    begins = np.flatnonzero(inside & (blank[:-1] | edge))
    ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | edge[1:])) + 1
    owner = np.searchsorted(offsets, begins, side="right") - 1
    bounds = np.stack([begins, ends], 1).ravel()
    spelled = binary_array(raw, np.concatenate([bounds, [len(raw)]])).take(pa.array(np.arange(0, len(bounds), 2)))
    code = spelled.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = len(texts)
    words = np.bincount(owner, minlength=rows)
    some = np.maximum(words, 1)
    distinct = np.bincount(np.unique((owner << 32) | code) >> 32, minlength=rows) / some
    same = (owner[1:] == owner[:-1]) & (code[1:] == code[:-1])
    doubled = np.bincount(owner[1:][same], minlength=rows) / some
    window = code.copy()  # three words in a row
    window[:-2] = (code[:-2] * 0x9E3779B1 + code[1:-1]) * 0x85EBCA77 + code[2:]
    keys = np.stack([owner, window], 1)[:-2] if len(code) > 2 else np.empty((0, 2), np.int64)
    keys = keys[owner[2:] == owner[:-2]] if len(code) > 2 else keys
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    again = (np.diff(keys[order], axis=0) == 0).all(axis=1)
    repeated = np.bincount(keys[order][1:, 0][again], minlength=rows) / some
    return dict(zip(STATISTICS, (
        np.log1p(words), np.bincount(owner, ends - begins, rows) / some, capitals, digits, signs, odd, bars, lines,
        distinct, doubled, repeated, accents), strict=True))


def text_statistics(docs: DataFrame, keep: list[str], name: str) -> DataFrame:
    """The ``keep`` columns and a struct ``name`` of the text's statistics."""
    return annotate(docs, keep, name, ", ".join(f"{s} double" for s in STATISTICS), measure)


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of thresholds on text statistics."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """Probability of good quality, from the struct column of that name."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(rule_column(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[Condition, ...], statistics: str) -> Column:
    met = F.lit(True)
    for feature, at_most, threshold in rule:
        value = F.col(statistics)[STATISTICS[feature]]
        met = met & ((value <= threshold) if at_most else (value > threshold))
    return met


def _paths(node, path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conditions that lead to each node of a fitted tree, but for its root."""
    found = {tuple(sorted(path))} if path else set()
    if node.subtreeDepth():
        split = node.split()
        feature, threshold = split.featureIndex(), split.threshold()
        found |= _paths(node.leftChild(), (*path, (feature, True, threshold)))
        found |= _paths(node.rightChild(), (*path, (feature, False, threshold)))
    return found


def fit_rules(training: DataFrame, statistics: str, trees: int = 12, depth: int = 3,
              penalty: float = 0.002) -> RuleModel:
    """Fit the ensemble on rows with the struct ``statistics`` and a numeric ``quality``.

    Rows without a label are ignored.  With labels of one kind only, or none, the score is
    constant: their share, or one half.
    """
    rows = training.where("quality is not null").select(
        F.col("quality").cast("double").alias("quality"), *[F.col(statistics)[s].alias(s) for s in STATISTICS])
    rows = materialize(rows, "quality-training")
    total, good = rows.agg(F.count("quality"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if not total or good in (0, total):
        share = (good + 1) / (total + 2)
        return RuleModel((), (), float(np.log(share / (1 - share))))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(labelCol="quality", featuresCol="statistics", numTrees=trees, maxDepth=depth,
                                    minInstancesPerNode=3, featureSubsetStrategy="0.5", seed=7).fit(vectors)
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))
    flags = rows.select("quality", F.struct(*STATISTICS).alias("of")).select(
        "quality", F.array(*[F.when(rule_column(r, "of"), 1.0).otherwise(0.0) for r in rules]).alias("met"))
    flags = materialize(flags, "quality-rules").withColumn("met", array_to_vector("met"))
    fitted = LogisticRegression(labelCol="quality", featuresCol="met", elasticNetParam=1.0, regParam=penalty,
                                standardization=False, maxIter=100).fit(flags)
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))


def learn_quality(measured: DataFrame, labels: DataFrame, statistics: str) -> RuleModel:
    """Fit on the labelled documents outside the held-out fold, at most about ``MAX_TRAINING_ROWS`` of them."""
    labels = labels.where("quality is not null and doc_id is not null").where(fold("doc_id", FOLDS) != HELD_OUT)
    share = MAX_TRAINING_ROWS / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, share) * (1 << 20))
    return fit_rules(measured.join(chosen.select("doc_id", "quality"), "doc_id"), statistics)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``: 1 where the score is at least 0.3."""
    measured = materialize(text_statistics(docs, ["doc_id"], "of"), "text-statistics")
    score = learn_quality(measured, labels, "of").score("of")
    return (measured.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of good quality, with all their columns."""
    name = unused_name(docs, "statistics")
    measured = materialize(text_statistics(docs, ["doc_id"], name), "text-statistics")
    model = learn_quality(measured, labels, name)
    return text_statistics(docs, docs.columns, name).where(model.score(name) >= THRESHOLD).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with rules learned from the labelled ones."""
    return score_quality(documents(spark, folder), read_table(spark, folder, "labels"))
