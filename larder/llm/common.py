"""Shared helpers: reading tables and walking Arrow text columns in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from larder.catalog import read_table

# Texts are worked on in runs of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 2 << 20

# Byte values of white space: tab to carriage return, and the space.
SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))

ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def identified(docs: DataFrame) -> DataFrame:
    """The documents that have an id; a row without one can't be named in a result."""
    return docs.where("doc_id is not null")


def fold(column: str, folds: int) -> Column:
    """Fold number of a row: crc32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets where each begins (one more than texts).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str | int = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # Python workers live on after the task


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Arrow binary values over ``data``; ``offsets`` are in bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words of texts laid end to end, and which text each belongs to.

    A word is a run of bytes other than the six ASCII characters of white space; texts begin at
    ``offsets``.
    """
    blank = np.concatenate([[True], SPACE[raw], [True]])
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(~blank[1:-1] & (blank[:-2] | edge[:-1]))
    ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | edge[1:])) + 1
    limits = np.stack([begins, ends], 1).ravel()
    pieces = binary_array(raw, np.concatenate([limits, [len(raw)]]))
    return pieces.take(pa.array(np.arange(0, len(limits), 2))), np.searchsorted(offsets, begins, side="right") - 1


def annotate(docs: DataFrame, keep: list[str], name: str, fields: str,
             measure: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """The ``keep`` columns and one struct ``name`` that ``measure`` computes from runs of whole texts.

    ``fields`` is the struct's DDL; ``measure`` takes an Arrow array of texts and returns a
    sequence for each field.  Texts are not shuffled, nor read by later steps unless kept.
    """
    struct = StructType.fromDDL(fields)
    schema = StructType([docs.schema[c] for c in keep] + [StructField(name, struct)])
    types = [to_arrow_type(f.dataType) for f in struct]
    names = struct.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, len(keep)):
            found = measure(batch.column(len(keep)))
            values = pa.StructArray.from_arrays(
                [pa.array(found[n], t) for n, t in zip(names, types, strict=True)], names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*keep, name])

    return docs.select(*keep, F.col("text").alias(unused_name(docs, "text"))).mapInArrow(run, schema)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return x ^ (x >> np.uint64(32))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of an odd number and of its inverse modulo 2**64."""
    return _powers(1 << max(0, count - 1).bit_length())


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(size, ODD), np.full(size, np.uint64(pow(int(ODD), -1, 1 << 64)))
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def run_hashes(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, begin and end of every run of non-zero values; runs also end at the ``offsets``.

    The hash depends on the run's values alone: it is the difference of two prefix sums of a
    polynomial, shifted back to the run's begin.
    """
    if not len(values):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    inside = values > 0
    edge = np.zeros(len(values) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]]) | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]]) | edge[1:])) + 1
    ups, downs = powers(len(values))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * ups[:len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[begins]) * downs[begins]), begins, ends
