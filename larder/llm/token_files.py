"""Token ids in ORC files, in document order.

ORC suits token ids: each stripe stores them with integer run-length
encoding, keeps row indexes with the least and greatest document id, and can
hold a Bloom filter on the id.  Readers take stripes in parallel, and a
lookup of a few documents skips the stripes and row groups that cannot hold
them.

Documents are range-partitioned by id, so the files are in ascending id order
and each document's global start follows from the sizes of the files before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bpe import codec, read_tokenizer
from larder.llm.common import chunks, documents, identified
from larder.session import new_work_dir

END_ID = 2
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, spec: str, path: str, end_id: int = END_ID) -> None:
    """Encode each document, append ``end_id`` and write the ids to new ORC files in ``path``.

    Columns: ``part`` (number of the file's range), ``part_start`` (ids before the document
    within that range), ``doc_id``, ``ids``.  A null or empty text holds only the end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in chunks(batches):
            ids, offsets = codec(spec).encode(batch.column("text"))
            rows = batch.num_rows
            ids = np.insert(ids.astype(np.int32), offsets[1:], end_id)
            offsets = offsets + np.arange(rows + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, part, np.int32)), pa.array(offsets[:-1] + done), batch.column("doc_id"),
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            ], ["part", "part_start", "doc_id", "ids"])
            done += int(offsets[-1])

    (identified(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part int, part_start long, doc_id long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids``; a filter on ``doc_id`` prunes stripes and row groups."""
    return spark.read.orc(path).select("doc_id", "ids")


def token_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: where its ids start among all ids, how many there are, and their crc32."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            lengths = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            yield pa.RecordBatch.from_arrays([
                batch.column("part"), batch.column("part_start"), batch.column("doc_id"), pa.array(lengths),
                pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)], pa.int64()),
            ], ["part", "part_start", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.orc(path)
    # one row per file range, so this window sees as many rows as there were write tasks
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    rows = stored.mapInArrow(measure, "part int, part_start long, doc_id long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to ORC files, read the files back and describe each document."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, folder), read_tokenizer("word_bpe_49k.json"), path)
    return token_file_summary(spark, path)
