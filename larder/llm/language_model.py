"""Document log-likelihood under a recurrent language model, and under word frequencies.

Words are runs without white space, with A-Z in lower case, and each document
closes with an end token.  The corpus is turned into blocks of word numbers
once.  Word counts are then summed over all training documents: every block
deals its distinct words out by hash range, each range is added up, and the
totals return to the blocks.  No step handles single words as rows, and no
task needs the whole vocabulary.

The recurrent model reads the most frequent words as themselves and the rest
by shape (the last letters), and spreads a shape's probability over its words
by their corpus counts.  It is trained in parallel on all training documents:
each round takes a part of every block's, each task improves the current
weights on some blocks, and the results are averaged.

A null or empty text is just the end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm import recurrent
from larder.llm.common import chunks, documents, identified, mix, run_hashes, text_buffer
from larder.session import materialize

FOLDS, HELD_OUT = 10, 0
SHAPES = 32
FREQUENT_WORDS = 1024
# Text per block: larger blocks run more documents side by side.
BLOCK_BYTES = 4 << 20
SMOOTHING = 0.1
END = np.uint64(SHAPES)  # the key of the end token; word keys are spread over 64 bits
ROUNDS, UPDATES = 3, 80

BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, "
          "words binary, counts binary")
TOTALS = ("part long, block long, totals binary, tokens long, types long, top_words array<long>, "
          "top_counts array<long>, shape_counts array<long>, shape_types array<long>")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _letters() -> np.ndarray:
    """Value of each byte within a word, with A-Z in lower case; 0 for white space."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


LETTERS = _letters()


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key per token, end tokens included, and the offsets where each text's tokens begin.

    The low five bits of a word's key are its shape.
    """
    raw, offsets = text_buffer(texts)
    values = LETTERS[raw]
    keys, begins, ends = run_hashes(values, offsets)
    tail = np.zeros(len(keys), np.uint64)
    for back in (1, 2, 3):
        at = ends - back
        tail = tail * np.uint64(257) + np.where(at >= begins, values[np.maximum(at, 0)], np.uint64(0)) \
            if len(keys) else tail
    keys = keys & ~np.uint64(SHAPES - 1) | mix(tail + np.uint64(1)) >> np.uint64(59)
    bounds = np.searchsorted(begins, offsets) if len(keys) else np.zeros(len(offsets), np.int64)
    return np.insert(keys, bounds[1:], END), bounds + np.arange(len(offsets))


def tokenized_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers into the block's own sorted list of distinct words."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(chunks(batches, limit=BLOCK_BYTES)):
            keys, offsets = word_keys(batch.column("text"))
            lengths = np.diff(offsets)
            ids = batch.column("doc_id").to_pylist()
            held = np.array([zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids])
            training = ~np.repeat(held, lengths)
            words, tokens = np.unique(keys, return_inverse=True)
            counts = np.bincount(tokens[training], minlength=len(words)).astype(np.int32)
            yield pa.RecordBatch.from_pylist([{
                "block": TaskContext.get().partitionId() << 32 | number, "doc_ids": ids, "held_out": held.tolist(),
                "lengths": lengths.tolist(), "tokens": zstandard.compress(tokens.astype(np.int32).tobytes(), 1),
                "words": words.tobytes(), "counts": counts.tobytes(),
            }], pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                           *((n, pa.binary()) for n in ("tokens", "words", "counts"))]))

    return identified(docs).select("doc_id", "text").mapInArrow(tokenize, BLOCKS)


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Corpus counts of every block's words, by hash range ``part``.

    A range also has a row without block, with its number of tokens and distinct words, its most
    frequent words, and counts by shape.
    """
    step = (1 << 64) // parts + 1
    schema = to_arrow_schema(StructType.fromDDL(TOTALS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, counts = np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int32)
                edges = np.searchsorted(words, np.array([i * step for i in range(parts)], np.uint64)).tolist()
                rows = [(part, block, words[a:b].tobytes(), counts[a:b].tobytes())
                        for part, (a, b) in enumerate(zip(edges, [*edges[1:], len(words)], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["part", "block", "words", "counts"])

    def add_up(rows: pa.Table) -> pa.Table:
        own = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
        counts = [np.frombuffer(c, np.int32) for c in rows["counts"].to_pylist()]
        words, where = np.unique(np.concatenate(own), return_inverse=True)
        totals = np.bincount(where, np.concatenate(counts)).astype(np.int64)
        top = np.lexsort((words, -totals))[:FREQUENT_WORDS]
        top = top[(totals[top] > 0) & (words[top] != END)]
        shape = (words & np.uint64(SHAPES - 1)).astype(np.int64)
        part, ends = rows["part"][0].as_py(), np.cumsum([len(w) for w in own])
        found = [{"part": part, "block": block, "totals": totals[where[e - len(w):e]].tobytes()}
                 for block, w, e in zip(rows["block"].to_pylist(), own, ends, strict=True)]
        found.append({
            "part": part, "tokens": int(totals.sum()), "types": int((totals > 0).sum()),
            "top_words": words[top].astype(np.int64), "top_counts": totals[top],
            "shape_counts": np.bincount(shape, totals, SHAPES).astype(np.int64),
            "shape_types": np.bincount(shape, totals > 0, SHAPES).astype(np.int64)})
        return pa.Table.from_pylist(found, schema)

    return (blocks.select("block", "words", "counts")
            .mapInArrow(deal, "part long, block long, words binary, counts binary")
            .groupBy("part").applyInArrow(add_up, TOTALS))


class Vocabulary:
    """What the model needs of the corpus counts: totals, frequent words, and the rest by shape."""

    def __init__(self, counted: DataFrame):
        summary = counted.where("block is null")
        row = summary.agg(
            F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0)),
            *[F.coalesce(F.sum(F.col(c)[i]), F.lit(0)) for c in ("shape_counts", "shape_types")
              for i in range(SHAPES)]).first()
        self.tokens, self.types = row[0], row[1]
        self.shape_counts, self.shape_types = np.array(row[2:2 + SHAPES]), np.array(row[2 + SHAPES:])
        top = (summary.select(F.explode(F.arrays_zip("top_words", "top_counts")).alias("of")).select("of.*")
               .orderBy(F.desc("top_counts"), "top_words").limit(FREQUENT_WORDS - 1).collect())
        words = np.array([r["top_words"] for r in top], np.int64).astype(np.uint64)
        counts = np.array([r["top_counts"] for r in top], np.int64)
        shape = (words & np.uint64(SHAPES - 1)).astype(np.int64)
        self.shape_counts = self.shape_counts - np.bincount(shape, counts, SHAPES).astype(np.int64)
        self.shape_types = self.shape_types - np.bincount(shape, minlength=SHAPES)
        # the end token is number 0; its count is what is left of the tokens
        self.shape_counts[0] -= (ended := self._ends(counted))
        self.shape_types[0] -= ended > 0
        self.counts = np.zeros(FREQUENT_WORDS, np.int64)
        self.counts[:len(words) + 1] = [ended, *counts]
        self.words = np.concatenate([[END], words])
        self.order = np.argsort(self.words)

    @staticmethod
    def _ends(counted: DataFrame) -> int:
        """Training documents: the total of the end token, the least key, in any block."""
        row = counted.where("block is not null and part = 0").select("totals").first()
        return int(np.frombuffer(row["totals"], np.int64, 1)[0]) if row else 0

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The model's number of each word: its own if frequent, else that of its shape."""
        known = self.words[self.order]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, self.order[at],
                        FREQUENT_WORDS + (keys & np.uint64(SHAPES - 1)).astype(np.int64))


def _pack(weights: recurrent.Weights) -> bytes:
    return np.concatenate([w.ravel() for w in weights.values()]).astype(np.float32).tobytes()


def _unpack(data: np.ndarray, like: recurrent.Weights) -> recurrent.Weights:
    ends = np.cumsum([w.size for w in like.values()])
    return {name: data[end - w.size:end].reshape(w.shape).copy()
            for (name, w), end in zip(like.items(), ends, strict=True)}


def training_tokens(blocks: DataFrame, vocabulary: Vocabulary, rounds: int) -> DataFrame:
    """``round, tokens``: each block's training documents as the model's numbers, dealt out to the rounds in turn."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                held, lengths, tokens, words = (batch.column(name)[at] for name in ("held_out", "lengths", "tokens", "words"))
                number = vocabulary.number(np.frombuffer(words.as_py(), np.uint64)).astype(np.uint16)
                learned = ~held.values.to_numpy(zero_copy_only=False)
                turn = np.repeat(np.where(learned, np.cumsum(learned) % rounds, -1), lengths.values.to_numpy())
                number = number[np.frombuffer(zstandard.decompress(tokens.as_py()), np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(rounds), pa.int64()), pa.array([number[turn == i].tobytes() for i in range(rounds)])],
                    ["round", "tokens"])

    return (blocks.select("held_out", "lengths", "tokens", "words").mapInArrow(deal, "round long, tokens binary")
            .where("length(tokens) > 0"))


def train_model(blocks: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, updates: int = UPDATES) -> recurrent.Weights:
    """Train on all blocks in parallel and average the weights, by tokens read, after each round."""
    weights = recurrent.new_weights(vocabulary.counts, np.maximum(vocabulary.shape_counts, 0))
    tasks = -(-blocks.count() // 8)
    if not tasks:
        return weights
    texts = materialize(training_tokens(blocks, vocabulary, rounds), "training-tokens")
    groups = max(1, int(tasks ** 0.5))

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [np.frombuffer(x, np.uint16) for b in batches for x in b.column("tokens").to_pylist()]
        if tokens:
            tokens = np.concatenate(tokens)
            better = recurrent.train(tokens, 0, weights, updates)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() % groups]), pa.array([len(tokens)]), pa.array([_pack(better)])],
                ["team", "read", "weights"])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        mean = np.average([np.frombuffer(w, np.float32) for w in rows.weights], axis=0, weights=rows["read"])
        return pd.DataFrame({"read": [rows["read"].sum()], "weights": [mean.astype(np.float32).tobytes()]})

    for number in range(rounds):
        means = (texts.where(F.col("round") == number).select("tokens").repartition(tasks)
                 .mapInArrow(improve, "team long, read long, weights binary")
                 .groupBy("team").applyInPandas(average, "read long, weights binary").collect())
        if means:
            mean = np.average([np.frombuffer(r["weights"], np.float32) for r in means], axis=0,
                              weights=[r["read"] for r in means])
            weights = _unpack(mean.astype(np.float32), weights)
    return weights


def score_blocks(blocks: DataFrame, counted: DataFrame, vocabulary: Vocabulary, weights: recurrent.Weights) -> DataFrame:
    """Per document: both log10 likelihoods of its whole text, and how many of its tokens are known."""
    scale = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.types + 1))
    shape_scale = np.log10(np.maximum(vocabulary.shape_counts, 0)
                           + SMOOTHING * (np.maximum(vocabulary.shape_types, 0) + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                words = np.frombuffer(row["words"].as_py(), np.uint64)
                parts = sorted(row["parts"].as_py(), key=lambda p: p["part"])
                count = np.frombuffer(b"".join(p["totals"] for p in parts), np.int64)
                tokens = np.frombuffer(zstandard.decompress(row["tokens"].as_py()), np.int32)
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)

                def per_text(values: np.ndarray, ends: np.ndarray = ends, lengths: np.ndarray = lengths) -> np.ndarray:
                    return np.add.reduceat(values, ends - lengths)

                number = vocabulary.number(words)
                shape = number - FREQUENT_WORDS
                weight = np.log10(count + SMOOTHING)
                within = np.where(shape >= 0, weight - shape_scale[np.maximum(shape, 0)], 0)
                modelled = recurrent.score_texts(number[tokens], np.concatenate([[0], ends]), 0, weights) / np.log(10)
                rows = len(lengths)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, row["held_out"].values, pa.array(lengths),
                    pa.array(per_text((count > 0).astype(np.int64)[tokens])),
                    pa.array(np.full(rows, vocabulary.tokens, np.int64)),
                    pa.array(per_text((weight - scale)[tokens])), pa.array(modelled + per_text(within[tokens])),
                ], [c.split()[0] for c in SCORES.split(", ")])

    parts = (counted.where("block is not null").groupBy("block")
             .agg(F.collect_list(F.struct("part", "totals")).alias("parts")))
    return blocks.drop("counts").join(parts, "block").mapInArrow(score, SCORES)


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from nine of ten folds of the documents and score them all."""
    blocks = materialize(tokenized_blocks(docs), "token-blocks")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = materialize(count_words(blocks, parts), "word-counts")
    vocabulary = Vocabulary(counted)
    return score_blocks(blocks, counted, vocabulary, train_model(blocks, vocabulary))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the recurrent model and with word frequencies."""
    return score_documents(documents(spark, folder))
