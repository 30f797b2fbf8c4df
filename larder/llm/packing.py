"""Pack documents into fixed-length training sequences of related text.

Every document is encoded and ended with a separator id.  Whole windows of a
long document become sequences of their own.  What is left of each document
is dealt to a shard, and each shard builds a BM25 inverted index over the
token ids of its remainders.  A seed document opens a sequence, the index
returns its closest unused neighbours, and these fill the window greedily;
the last one is cut to fit, and its rest opens the next sequence.  So only the
last sequence of a shard needs padding.

Related documents must share a shard to find each other.  So remainders are
sorted by their topics, a few of their token ids drawn with a preference for
rare ones, and shards are ranges of that order.  A topic that many documents
have spreads over as many shards as it fills, next to each other.  Document
frequencies are those of all remainders; their number is bounded by the
vocabulary.

Shards hold about ``shard_docs`` documents whatever the corpus size, so the
work grows with the input and no task holds more than one shard at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe import codec, read_tokenizer
from larder.llm.common import ODD, chunks, documents, identified, mix
from larder.session import materialize

SEPARATOR_ID = 1
WINDOW = 2048
# Token ids that place a document: it lies beside those with the same first one, then the same second one.
TOPICS = 3
# Power of a token id's rarity by which it is drawn as a topic: a high one makes related documents agree more often.
RARITY_POWER = 8
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Bm25Index:
    """Inverted index over runs of token ids; the weights of a posting are fixed when it is built.

    ``rarity`` holds the inverse document frequency of every token id.
    """

    def __init__(self, runs: list[np.ndarray], rarity: np.ndarray, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(r) for r in runs])
        owner = np.repeat(np.arange(len(runs), dtype=np.int64), lengths)
        key, count = np.unique((owner << 32) | np.concatenate(runs), return_counts=True)
        doc, term = key >> 32, key & 0xFFFFFFFF
        order = np.argsort(term, kind="stable")
        self.terms, self.first, frequency = np.unique(term[order], return_index=True, return_counts=True)
        self.last = self.first + frequency
        norm = k1 * (1 - b + b * lengths[doc] / max(1.0, lengths.mean()))
        weight = rarity[term] * count * (k1 + 1) / (count + norm)
        self.docs, self.weights = doc[order], weight[order]
        self.own = np.searchsorted(doc, np.arange(len(runs) + 1))
        self.own_terms, self.own_weights, self.size = term, weight, len(runs)

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """BM25 score of every run for the seed's ``query_terms`` weightiest terms."""
        mine = slice(self.own[seed], self.own[seed + 1])
        best = self.own_terms[mine]
        if len(best) > query_terms:
            best = best[np.argpartition(-self.own_weights[mine], query_terms)[:query_terms]]
        at = np.searchsorted(self.terms, best)
        spans = [slice(self.first[i], self.last[i]) for i in at]
        return np.bincount(np.concatenate([self.docs[s] for s in spans]),
                           np.concatenate([self.weights[s] for s in spans]), self.size)


def inverse_frequency(holders: np.ndarray, total: int) -> np.ndarray:
    """Inverse document frequency of each token id, from how many of ``total`` documents hold it."""
    return np.log1p((total - holders + 0.5) / (holders + 0.5))


def holders_of(pieces: DataFrame) -> np.ndarray:
    """How many of the runs in column ``ids`` hold each token id, by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = place = np.zeros(0, np.int64)
        for batch in batches:
            for run in batch.column(0).to_pylist():
                ids = np.frombuffer(run, "<u4")
                if (size := int(ids.max()) + 1) > len(found):
                    found, place = (np.pad(x, (0, 2 * size - len(x))) for x in (found, place))
                at = np.arange(len(ids))
                place[ids] = at  # one place of each id stays, which tells repeated ones
                found[ids[place[ids] == at]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"id": held, "holders": found[held]})

    rows = (pieces.where("ids is not null").select("ids").mapInArrow(count, "id long, holders long")
            .groupBy("id").agg(F.sum("holders").alias("holders")).toPandas())
    holders = np.zeros(int(rows.id.max()) + 1 if len(rows) else 0, np.int64)
    holders[rows.id] = rows.holders
    return holders


def topic_ranks(holders: np.ndarray, total: int) -> np.ndarray:
    """A random rank of every token id for each topic; a run's topic is its id of least rank.

    Rare ids are likelier to be least, but those that only one run holds relate it to no other.
    """
    weight = np.where(holders > 1, inverse_frequency(holders, total) ** RARITY_POWER, 1e-200)
    ids = np.arange(len(holders), dtype=np.uint64)
    draws = [mix(mix(ids + np.uint64(1)) + np.uint64(topic + 1) * np.full(1, ODD)) for topic in range(TOPICS)]
    return np.stack([-np.log((draw >> np.uint64(11)).astype(float) / 2 ** 53 + 2 ** -54) / weight for draw in draws])


def pack_runs(runs: list[np.ndarray], rarity: np.ndarray, window: int = WINDOW,
              query_terms: int = 32) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``run, start, length, sequence, offset`` so that each id lies in exactly one piece."""
    if not runs:
        return
    index = Bm25Index(runs, rarity)
    taken = np.zeros(len(runs), np.int64)
    length = np.array([len(r) for r in runs])
    unused, sequence, seed = np.ones(len(runs), bool), 0, 0
    first = 0
    while True:
        while first < len(runs) and not unused[first]:
            first += 1
        if first == len(runs):
            return
        if not unused[seed]:
            seed = first
        scores = index.scores(seed, query_terms)
        scores[seed] = np.inf
        free = np.flatnonzero(unused)
        free = free[np.argsort(-scores[free], kind="stable")]
        offset = 0
        for run in free:
            piece = int(min(length[run] - taken[run], window - offset))
            yield int(run), int(taken[run]), piece, sequence, offset
            taken[run] += piece
            offset += piece
            if taken[run] == length[run]:
                unused[run] = False
            if offset == window:
                seed = run
                break
        sequence += 1


def shards(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all frames in their order, ``size`` at a time."""
    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame])
        while len(held) >= size:
            yield held[:size]
            held = held[size:]
    if held is not None and len(held):
        yield held


def pack_documents(docs: DataFrame, spec: str, window: int = WINDOW, shard_docs: int = 1024,
                   end_id: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece: its document and start there, its length, and its place in a sequence.

    A null or empty text is just the separator.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = identified(docs).select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, offsets = codec(spec).encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(batch.num_rows + 1)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(),
                                 strict=True):
                whole = (b - a) // window * window
                rows += [(doc, s, window, zlib.crc32(ids[a + s:a + s + window]), b - a, None)
                         for s in range(0, whole, window)]
                if a + whole < b:
                    rows.append((doc, whole, b - a - whole, None, b - a, ids[a + whole:b].tobytes()))
            yield pa.RecordBatch.from_pydict(
                dict(zip(("doc_id", "start", "length", "crc", "doc_tokens", "ids"), zip(*rows, strict=True),
                         strict=True)),
                pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("crc", pa.int64()),
                           ("doc_tokens", pa.int64()), ("ids", pa.binary())]))

    pieces = materialize(docs.mapInArrow(
        encode, "doc_id long, start long, length long, crc long, doc_tokens long, ids binary"), "token-runs")
    holders, total = holders_of(pieces), pieces.where("ids is not null").count()
    rarity = inverse_frequency(holders, total)

    @F.pandas_udf("array<int>")
    def topics(ids: pd.Series) -> pd.Series:
        ranks = topic_ranks(holders, total)
        return ids.map(lambda run: None if run is None else (
            own := np.frombuffer(run, "<u4"))[ranks[:, own].argmin(axis=1)].astype(np.int32))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        for rows in shards(frames, shard_docs):
            full, rest = rows[rows.ids.isna()], rows[rows.ids.notna()]
            packed = [(doc, start, window, crc, tokens, sequence + i, 0) for i, (doc, start, crc, tokens) in enumerate(
                zip(full.doc_id, full.start, full.crc, full.doc_tokens, strict=True))]
            sequence += len(full)
            runs = [np.frombuffer(x, "<u4") for x in rest.ids]
            doc, start, tokens = rest.doc_id.to_numpy(), rest.start.to_numpy(), rest.doc_tokens.to_numpy()
            packed += [(doc[run], start[run] + s, n, zlib.crc32(runs[run][s:s + n]), tokens[run], sequence + at, offset)
                       for run, s, n, at, offset in pack_runs(runs, rarity, window)]
            sequence = packed[-1][5] + 1
            yield pd.DataFrame(packed, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                "sequence_id", "offset"]).astype("int64")

    place = ["topics", "doc_id", "start"]
    return (pieces.withColumn("topics", topics("ids")).repartitionByRange(*place).sortWithinPartitions(*place)
            .drop("topics").mapInPandas(pack, PIECES))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 token ids beside its closest unused neighbours."""
    return pack_documents(documents(spark, folder), read_tokenizer("byte_bpe_50k.json"))
