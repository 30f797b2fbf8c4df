"""Exact duplicates through a cuckoo-filter index of live digests.

The index answers "has this text been seen?" from short fingerprints; a
fingerprint that matches is verified against the full digest kept in the same
bucket, so an answer is never wrong.  Unlike a Bloom filter it can forget a
digest again, and a bucket that overflows makes it grow by re-inserting its
stored keys.

On Spark every partition first builds an index of its own rows, which leaves
one entry per distinct text and partition.  Only these entries are shuffled by
digest and merged by the same index, so a text that fills a third of the
corpus adds one entry per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import annotate, documents, identified, text_buffer, unused_name
from larder.session import materialize

SLOTS = 4
MAX_KICKS = 200
LIVE = "digest binary, keep_id long, group_size long, live boolean"


class DigestIndex:
    """Cuckoo filter with the full digests beside its fingerprints."""

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[list]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> list | None:
        """The live entry ``[digest, keep_id, group_size]`` of this digest, if any."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if mark in self.marks[bucket]:
                for entry in self.content[bucket]:
                    if entry[0] == digest:
                        return entry
        return None

    def insert(self, digest: bytes, keep_id: int, group_size: int = 1) -> None:
        """Add a text, or join it to the live entry of equal texts; the largest id is kept."""
        entry = self.find(digest)
        if entry is not None:
            entry[1] = max(entry[1], keep_id)
            entry[2] += group_size
            return
        self._place([digest, keep_id, group_size])

    def _place(self, entry: list) -> None:
        mark, bucket, second = self._places(entry[0])
        if len(self.marks[bucket]) >= SLOTS:
            bucket = second
        for kick in range(MAX_KICKS):
            marks, content = self.marks[bucket], self.content[bucket]
            if len(marks) < SLOTS:
                marks.append(mark)
                content.append(entry)
                return
            out = kick % SLOTS
            marks[out], mark = mark, marks[out]
            content[out], entry = entry, content[out]
            bucket = self._other(bucket, mark)
        stored = [*self.entries(), entry]
        self._clear(2 * len(self.marks))
        for kept in stored:
            self._place(kept)

    def delete(self, digest: bytes) -> bool:
        """Forget a live digest; a later text with it counts as new."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for at, entry in enumerate(self.content[bucket]):
                if entry[0] == digest:
                    del self.marks[bucket][at], self.content[bucket][at]
                    return True
        return False

    def entries(self) -> Iterator[list]:
        for content in self.content:
            yield from content


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, gone = DigestIndex(), []
    for batch in batches:
        for digest, keep_id, size, live in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if live:
                index.insert(digest, keep_id, size)
            else:
                gone.append(digest)
    for digest in gone:
        index.delete(digest)
    rows = [[*entry, True] for entry in index.entries()] + [[digest, None, 0, False] for digest in set(gone)]
    for start in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows[start:start + 50_000], strict=True),
                (pa.binary(), pa.int64(), pa.int64(), pa.bool_()), strict=True)],
            ["digest", "keep_id", "group_size", "live"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of each whole text with A-Z in lower case; null counts as empty."""

    def digest(texts: pa.Array) -> dict[str, list]:
        raw, offsets = text_buffer(texts)
        text = raw.tobytes().lower()  # bytes.lower() folds A-Z only
        ends = offsets.tolist()
        return {"digest": [hashlib.sha256(text[a:b]).digest() for a, b in zip(ends, ends[1:], strict=False)]}

    return annotate(identified(docs), ["doc_id"], "of", "digest binary", digest).select("doc_id", "of.digest")


def live_digests(digests: DataFrame, index: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """``digest, keep_id, group_size``: one live entry per distinct text.

    ``index`` is an earlier result to add to; ``removed`` (``digest``) names digests to forget.
    """
    rows = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("live"))
    if index is not None:
        rows = rows.unionByName(index.withColumn("live", F.lit(True)))
    if removed is not None:
        rows = rows.unionByName(removed.select("digest", F.lit(None).cast("long").alias("keep_id"),
                                               F.lit(0).cast("long").alias("group_size"),
                                               F.lit(False).alias("live")))
        local = rows  # a deletion must meet every copy, so nothing is settled before the shuffle
    else:
        local = rows.mapInArrow(_merge, LIVE)
    merged = local.repartition("digest").mapInArrow(_merge, LIVE)
    return merged.where("live").drop("live")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per document: the copy that stays (largest id), the group's size, whether it is kept, and the digest."""
    digests = materialize(text_digests(docs), "digests")
    return (digests.join(live_digests(digests), "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts the one with the largest id stays.

    All columns are kept.  Of rows that repeat both id and text, as after loading a file twice, one
    stays.
    """
    key = unused_name(docs, "keep_id")
    # written first: digesting and indexing in one task would take two Python workers for it
    digests = materialize(text_digests(docs), "digests")
    # the list of ids grows with the corpus, so it is merged with the documents at any size, never broadcast
    kept = live_digests(digests).select(F.col("keep_id").alias(key)).hint("merge")
    # the join leaves the rows of an id together, so dropping repeated ones takes no further shuffle
    return docs.join(kept, docs["doc_id"] == kept[key], "left_semi").dropDuplicates(["doc_id", "text"])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find every group of equal documents and the copy that stays."""
    return exact_groups(documents(spark, folder))
