"""Web archives as an exact round trip, and vector search against a full ranking."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from larder.llm import neighbours, warc
from larder.session import new_work_dir


def test_archive_round_trip(spark):
    same, pages = "<p>copy</p>" * 20, []
    pages = [(i, f"http://x/{i}", same) for i in (9, 4, 7)] + [
        (1, None, None), (2, "a\r\nb", ""), (3, "u", "short"), (5, "u", "short"), (6, "u", "é" * 200_000),
        (8, "u", "WARC/1.0\r\n\r\nContent-Length: 3\r\n\r\n" * 9)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, archive string")
    folder = new_work_dir(spark, "archives")
    index = warc.write_archives(table, folder)
    found = {r.page_id: tuple(r)[1:] for r in warc.read_records(index, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = 4 if html == same and page_id != 4 else None
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(),
                                  "revisit" if first else "response", first)
    assert warc.read_records(index.where("page_id = 6"), folder).count() == 1
    assert warc.read_records(warc.write_archives(table.where("false"), new_work_dir(spark, "none")), folder).count() == 0


def test_neighbouring_ranges_are_read_at_once():
    ranges = [(0, 10), (10, 5), (warc.MAX_GAP + 16, 4)]
    assert list(warc.joined_ranges(ranges)) == [(0, 15, [0, 1]), (warc.MAX_GAP + 16, warc.MAX_GAP + 20, [2])]


def test_top_k_equals_full_ranking(spark):
    draw = random.Random(6)
    vectors = {i: [draw.gauss(0, 1) for _ in range(8)] for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 480)}  # ties
    odd = {900: None, 901: [1.0, None] * 4, 902: [math.nan] * 8, 903: [math.inf] * 8, 904: [], 905: [1.0, 2.0]}
    table = spark.createDataFrame([(i, v, 0) for i, v in {**vectors, **odd}.items()],
                                  "vec_id long, embedding array<float>, score int")
    usable = neighbours.integer_vectors(table)
    whole = {r.vec_id: r.vector for r in usable.collect()}
    assert set(whole) == {*vectors, 905}
    found = {}
    for r in neighbours.top_k(usable, usable.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for query in range(0, 480, 50):
        ranked = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
                        for i, v in whole.items() if i not in (query, 905))
        assert found[query] == ranked[:5]
    assert neighbours.top_k(usable.where("false"), usable.where("false")).count() == 0


def test_top_k_sends_a_bounded_sample_to_the_driver(spark):
    """Made-up vectors in many partitions and several blocks, whose pivots fit into 2 MB."""
    wide = F.transform(F.sequence(F.lit(1), F.lit(32)),
                       lambda x: F.pmod(F.xxhash64(F.col("vec_id") % 5000, x), F.lit(401)) - 200)
    vectors = spark.range(20_000, numPartitions=40).select(F.col("id").alias("vec_id")).select(
        "vec_id", F.lit(32).alias("size"), wide.alias("vector"))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "2m")
    try:
        found = neighbours.top_k(vectors, vectors.where("vec_id % 1000 = 0")).orderBy("query_id", "rank").collect()
    finally:
        conf.set("spark.driver.maxResultSize", before)
    rows = vectors.orderBy("vec_id").toPandas()
    whole = np.stack(rows["vector"].to_numpy())
    for query in range(0, 20_000, 1000):
        scores = whole @ whole[query]
        ranked = [i for i in np.lexsort((np.arange(len(scores)), -scores)).tolist() if i != query][:5]
        assert [(r.vec_id, r.score) for r in found if r.query_id == query] == [(i, scores[i]) for i in ranked]
