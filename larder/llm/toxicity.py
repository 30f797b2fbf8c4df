"""Toxic documents, learned from confirmed toxic examples and unlabelled text.

Labels name toxic documents, but text without such a label isn't therefore clean.  So the classifier
never sees a clean example: it learns from toxic and unlabelled documents by non-negative risk
estimation.  With the share of toxic documents (the prior) known, the risk on clean text is that on
unlabelled text less the toxic documents' part in it.  Once the classifier fits its examples so
closely that this difference turns negative, which no true risk does, it takes a step back instead.

A text is described by its words and their beginnings, in lower case, so inflected forms count.
Those that toxic examples hold clearly more often than unlabelled text are evidence.  Its level is
the logarithm of how much more often toxic documents have it than clean ones, whose share is
estimated in the same way.  The classifier weighs how often each level occurs in a text: there are
few levels, so it can learn from rare words too.

Texts are scored whole.  A null or empty text has no evidence and gets the score of such a text;
repeated rows get equal scores.  Without toxic examples all texts get the same low score.  Documents
without an id can't be learned from, but are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.catalog import read_table
from larder.llm.common import annotate, chunks, documents, fold, mix, run_hashes, text_buffer
from larder.session import materialize

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
# Upper bounds on the sampled documents that the classifier is fitted on, and on the evidence kept.
MAX_TOXIC, MAX_UNLABELLED, MAX_EVIDENCE = 5_000, 20_000, 1 << 14
# Used if only toxic documents are labelled, so that labels can't tell their share.
DEFAULT_PRIOR = 0.1

BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
BUCKET_BITS = 22
LEVELS = 6
MIN_TOXIC_DOCUMENTS, MIN_DEVIATIONS = 3, 4.0
STEPS, RATE, PENALTY = 400, 0.05, 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """The evidence as (bucket, level) pairs, a weight for each level, and the bias."""

    evidence: tuple[tuple[int, int], ...]
    weights: tuple[float, ...]
    bias: float


def _lowered(raw: np.ndarray) -> np.ndarray:
    """Letters in lower case and 0 for all else; of the letters beyond ASCII, Latin ones are lowered."""
    upper = (raw >= 65) & (raw <= 90)
    letter = upper | ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    accented = np.concatenate([[False], raw[:-1] == 0xC3]) & (raw >= 0x80) & (raw <= 0x9E) & (raw != 0x97)
    return np.where(letter, raw + 32 * (upper | accented).astype(np.uint8), 0).astype(np.uint8)


def word_buckets(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each length of beginnings: the text of every word, and its bucket."""
    letters = _lowered(raw)
    hashes, begins, ends = run_hashes(letters.astype(np.uint64), offsets)
    owner = np.searchsorted(offsets, begins, side="right") - 1
    shift = np.uint64(64 - BUCKET_BITS)
    yield owner, (hashes >> shift).astype(np.int64)
    padded = np.concatenate([letters, np.zeros(max(BEGINNINGS), np.uint8)])
    packed = np.zeros(len(begins), np.uint64)
    for i in range(max(BEGINNINGS)):
        packed |= np.where(begins + i < ends, padded[begins + i], 0).astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in BEGINNINGS:
            yield owner, (mix(packed * np.uint64(2 * i + 3) + np.uint64(i)) >> shift).astype(np.int64)


def document_counts(sample: DataFrame) -> DataFrame:
    """Per bucket: how many toxic and how many unlabelled documents have a word or beginning in it.

    ``sample`` has a text and the flags ``toxic`` and ``unlabelled``.
    """
    kinds = ("toxic", "unlabelled")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in chunks(batches):
            flags = [batch.column(kind).to_numpy(zero_copy_only=False) for kind in kinds]
            for owner, bucket in word_buckets(*text_buffer(batch.column("text"))):
                once = np.unique((owner << BUCKET_BITS) | bucket)
                for n, flag in zip(counts, flags, strict=True):
                    np.add.at(n, once[flag[once >> BUCKET_BITS]] & (len(n) - 1), 1)
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (found, *counts[:, found])],
                                         ["bucket", *kinds])

    return (sample.select("text", *kinds).mapInArrow(run, "bucket long, toxic long, unlabelled long")
            .groupBy("bucket").agg(*[F.sum(kind).alias(kind) for kind in kinds]))


def find_evidence(counts: DataFrame, toxic: int, unlabelled: int, prior: float) -> tuple[tuple[int, int], ...]:
    """The buckets that toxic documents hold clearly more often, with their levels."""
    a, b = F.col("toxic") / toxic, F.col("unlabelled") / unlabelled
    both = (F.col("toxic") + F.col("unlabelled") + 1) / (toxic + unlabelled + 2)
    deviations = (a - b) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / unlabelled))
    clean = (F.greatest(b - prior * a, F.lit(0.0)) + 1 / unlabelled) / (1 - prior)
    found = (counts.where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS)
             .select("bucket", deviations.alias("deviations"), F.floor(F.log(a / clean)).cast("int").alias("level"))
             .where((F.col("deviations") >= MIN_DEVIATIONS) & (F.col("level") >= 1))
             .orderBy(F.desc("deviations"), "bucket").limit(MAX_EVIDENCE))
    return tuple(sorted((r["bucket"], min(r["level"], LEVELS)) for r in found.collect()))


@lru_cache(maxsize=2)
def _levels(evidence: tuple[tuple[int, int], ...]) -> np.ndarray:
    """The level of every bucket; 0 for those that are no evidence."""
    levels = np.zeros(1 << BUCKET_BITS, np.int8)
    for bucket, level in evidence:
        levels[bucket] = level
    return levels


def level_counts(texts: pa.Array, evidence: tuple[tuple[int, int], ...]) -> np.ndarray:
    """How often each level occurs in each text."""
    levels, width = _levels(evidence), LEVELS + 1
    counts = np.zeros(len(texts) * width, np.int64)
    for owner, bucket in word_buckets(*text_buffer(texts)):
        level = levels[bucket]
        hit = np.flatnonzero(level)
        counts += np.bincount(owner[hit] * width + level[hit], minlength=len(counts))
    return counts.reshape(-1, width)[:, 1:]


def fit_classifier(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights, the last one the bias, of a linear classifier with the least non-negative risk.

    Both arguments hold one row of features per document.
    """
    toxic, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        zp, zu = toxic @ weights, unlabelled @ weights
        likely_p, likely_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = likely_u @ unlabelled / len(unlabelled) - prior * (likely_p @ toxic) / len(toxic)
        slope = -clean_slope if clean_risk < 0 else clean_slope - prior * ((1 - likely_p) @ toxic) / len(toxic)
        slope = slope + PENALTY * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights = weights - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on ``doc_id, text`` and ``doc_id, toxic``.

    ``prior`` is the share of toxic documents; by default, that among the labelled ones.  A document
    with several labels is toxic if one of them says so.
    """
    labels = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    total, positive = labels.agg(F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
    prior = prior or (positive / total if 0 < positive < total else DEFAULT_PRIOR)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    chosen = (labels.where("toxic = 1").where(draw < MAX_TOXIC / max(1, positive))
              .select("doc_id", F.lit(True).alias("known")))
    named = docs.where("doc_id is not null").select("doc_id", "text")
    # The chosen ids number about MAX_TOXIC: a bounded broadcast.
    sample = materialize(
        named.join(F.broadcast(chosen), "doc_id", "left")
        .select("text", F.coalesce("known", F.lit(False)).alias("toxic"),
                (draw < MAX_UNLABELLED / max(1, named.count())).alias("unlabelled"))
        .where("toxic or unlabelled"), "toxicity-sample")
    toxic, unlabelled = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    if not toxic or not unlabelled:
        return ToxicityModel((), (0.0,) * LEVELS, float(np.log(prior / (1 - prior))))

    evidence = find_evidence(document_counts(sample), toxic, unlabelled, prior)
    examples = annotate(sample, ["toxic", "unlabelled"], "of", "counts array<long>",
                        lambda texts: {"counts": level_counts(texts, evidence).tolist()})
    # A few numbers for each sampled document.
    rows = examples.select("toxic", "unlabelled", "of.counts").toArrow()
    features = np.log1p(np.array(rows["counts"].to_pylist(), float))
    weights = fit_classifier(*(features[rows[kind].to_numpy()] for kind in ("toxic", "unlabelled")), prior)
    return ToxicityModel(evidence, tuple(weights[:-1].tolist()), float(weights[-1]))


def toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and a struct ``toxicity`` with the ``score``: how likely a text is toxic."""
    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        total = np.log1p(level_counts(texts, model.evidence)) @ np.array(model.weights) + model.bias
        return {"score": 1 / (1 + np.exp(-total))}

    return annotate(docs, keep, "toxicity", "score double", measure)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``: 1 where the score is at least 0.7.

    Two of three folds of documents and labels teach the classifier.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    score = F.col("toxicity.score")
    return toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learned from the labelled toxic ones."""
    return score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))
