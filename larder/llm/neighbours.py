"""Exact top-k inner-product search with a pivot table.

Distances from every vector to a few pivots are computed once.  By the
triangle inequality, the difference between a query's and a candidate's
distance to a pivot bounds their distance from below, and with the vectors'
norms this bounds their inner product from above.  Candidates that are close to
the same pivot lie together in cells; a query starts with its most promising
cell and then visits those that can still hold one of its top k, so the result
is exact however well the pivots separate the data.

Every candidate belongs to one block, and every query visits every block.  A
task holds one block and lets the queries stream past it, each block's best k
survive, and a last ranking per query merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.catalog import read_table

SCALE = 256
PIVOTS = 24
# Blocks have at least this many candidates until there are so many blocks; a task can hold this many components.
BLOCK_ROWS, BLOCKS, BLOCK_COMPONENTS = 4096, 64, 1 << 24
# Queries and candidates that are multiplied at once.
QUERIES, CELL = 1024, 1024


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, size, vector``: components as ``floor(scale * x)``.

    Vectors that are null or empty, or hold a null, NaN or infinite component, are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select("vec_id", F.size("embedding").alias("size"), whole.alias("vector")))


def choose_pivots(vectors: DataFrame, rows: int, count: int = PIVOTS, sample: int = 1024) -> dict[int, np.ndarray]:
    """Far-apart pivots per vector length, from about ``sample`` of the ``rows``; they affect the speed only."""
    # drawn where the vectors are: a sorted limit would send that many of every partition to the driver
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, rows // sample))) == 0)
    rows = drawn.select("size", "vector").limit(2 * sample).collect()
    pivots = {}
    for size in {r["size"] for r in rows}:
        points = np.array([r["vector"] for r in rows if r["size"] == size], np.float64)
        chosen = [0]
        nearest = np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < min(count, len(points)) and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
        pivots[size] = points[chosen]
    return pivots


def measured(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squared norm of each vector, and its distances to the pivots."""
    points = points.astype(np.float64)  # doubles hold these integers and their products exactly
    norms = (points ** 2).sum(1)
    squares = norms[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return norms, np.sqrt(np.maximum(squares, 0))


class Block:
    """Candidates in cells, with the range of each cell's distances to the pivots."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], pivots: np.ndarray) -> None:
        norms, table = (np.concatenate(c) for c in zip(*(measured(v, pivots) for _, v in parts), strict=True))
        order = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
        self.pivots = pivots
        self.ids = np.concatenate([i for i, _ in parts])[order]
        self.points = np.concatenate([v for _, v in parts])[order]
        self.starts = np.arange(0, len(order), CELL)
        self.norms = np.maximum.reduceat(norms[order], self.starts)
        self.low = np.minimum.reduceat(table[order], self.starts)
        self.high = np.maximum.reduceat(table[order], self.starts)

    def search(self, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``scores, ids`` of each query's best k candidates; ties go to the smaller id, missing ones score -inf."""
        norms, table = measured(points, self.pivots)
        gap = np.zeros((len(ids), len(self.starts)))
        for own, low, high in zip(table.T[:, :, None], self.low.T, self.high.T, strict=True):
            np.maximum(gap, np.maximum(low - own, own - high), out=gap)
        # the margins cover rounding
        bound = (norms[:, None] + self.norms - np.maximum(gap - 1e-3, 0) ** 2) / 2 + 1e-3
        # no sum of products exceeds the product of the norms, and floats hold integers up to 2**24 exactly
        exact = np.float32 if norms.max() * self.norms.max() < 2.0 ** 48 else np.float64
        points = points.astype(exact)
        scores, found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)

        def visit(rows: np.ndarray, cell: int) -> None:
            at = slice(self.starts[cell], self.starts[cell] + CELL)
            products = points[rows] @ self.points[at].astype(exact, copy=False).T
            shared = np.flatnonzero(np.isin(self.ids[at], ids[rows]))
            products[:, shared] = np.where(ids[rows, None] == self.ids[at][shared], -np.inf, products[:, shared])
            least = scores[rows, -1]
            if products.shape[1] > k and np.isinf(least).any():
                least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k])
            row, column = np.divmod(np.flatnonzero(products >= least.astype(exact)[:, None]), products.shape[1])
            score, number = products[row, column], self.ids[at][column]
            better = (score > scores[rows[row], -1]) | (np.isfinite(score) & (number < found[rows[row], -1]))
            row, score, number = row[better], score[better], number[better]
            if not len(row):
                return
            changed, row = np.unique(row, return_inverse=True)
            rows = rows[changed]
            row = np.concatenate([row, np.repeat(np.arange(len(rows)), k)])
            score = np.concatenate([score, scores[rows].ravel()])
            number = np.concatenate([number, found[rows].ravel()])
            order = np.lexsort((number, -score, row))
            best = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]
            scores[rows], found[rows] = score[best].reshape(-1, k), number[best].reshape(-1, k)

        home = bound.argmax(axis=1)
        for cell in np.unique(home):
            visit(np.flatnonzero(home == cell), cell)
        bound[np.arange(len(ids)), home] = np.nan  # visited: no comparison holds
        for cell in range(len(self.starts)):
            rows = np.flatnonzero(bound[:, cell] >= scores[:, -1])
            if len(rows):
                visit(rows, cell)
        return scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query, but for its own id.

    Both inputs have the columns of ``integer_vectors``.  Only vectors of equal length are compared.
    Repeated ids are separate candidates.
    """
    count, components = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    pivots = choose_pivots(vectors, count)
    blocks = max(1, min(BLOCKS, -(-count // BLOCK_ROWS)), -(-components // BLOCK_COMPONENTS))

    def placed(rows: DataFrame, block: Column, asks: bool) -> DataFrame:
        return rows.select("size", block.alias("block"), F.lit(asks).alias("asks"), "vec_id", "vector")

    # in a task, the candidates of a block come before the queries
    rows = (placed(vectors, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), False)
            .union(placed(queries, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), True))
            .repartition(4 * blocks, "size", "block").sortWithinPartitions("size", "block", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, block = None, [], None
        for at, asks, ids, points in pieces(batches):
            if at != held:
                held, parts, block = at, [], None
            if not asks:
                parts.append((ids, points))
            elif parts or block:
                if block is None:
                    block, parts = Block(parts, pivots.get(at[0], np.zeros((1, at[0])))), []
                scores, found = block.search(ids, points, k)
                row, place = np.nonzero(np.isfinite(scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[row], found[row, place], scores[row, place].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """``(size, block), asks, ids, vectors`` of up to ``QUERIES`` rows that agree in the first three."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in ("size", "block", "asks")])
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        cuts = np.union1d(change, np.arange(0, batch.num_rows + QUERIES, QUERIES).clip(max=batch.num_rows)).tolist()
        for start, stop in zip(cuts, cuts[1:], strict=False):
            size, block, asks = keys[:, start].tolist()
            part = batch.slice(start, stop - start)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            small = np.float32 if np.abs(values).max() < 1 << 24 else np.float64
            yield ((size, block), bool(asks), part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64),
                   values.astype(small).reshape(-1, size))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors to every fiftieth vector of the table."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
