"""Custom operators against brute-force versions on generated inputs."""

import random

import pytest
from pyspark.sql import functions as F

from larder.operators import graph
from larder.operators.dedup import newest_per_key
from larder.operators.graph import connected_components
from larder.operators.numbering import hash_prefix_bucket, number_in_order


def test_number_in_order_matches_sort(spark):
    rng = random.Random(3)
    hexes = "0123456789abcdef"
    def keys():
        return None if rng.random() < 0.2 else "".join(rng.choice(hexes) for _ in range(6))
    rows = [(keys(), keys(), f"id{rng.randrange(50):02d}") for _ in range(400)]
    df = spark.createDataFrame(rows, "a string, b string, id string")
    out = number_in_order(df, hash_prefix_bucket(["a", "b"], 2),
                          [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("id")], out="n")
    got = sorted((r.n, r.a, r.b, r.id) for r in out.collect())
    inf = "\U0010ffff"
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or inf, r[1] is None, r[1] or inf, r[2]))
    assert [g[0] for g in got] == list(range(1, 401))
    assert [(g[1], g[2]) for g in got] == [(w[0], w[1]) for w in want]


def test_newest_per_key(spark):
    rows = [("k", 1, "a", 1), ("k", 2, "a", 0), ("k", 2, "a", 0), ("j", 1, "b", 5), ("j", 1, "c", 0)]
    df = spark.createDataFrame(rows, "key string, b long, f string, s long")
    got = sorted(tuple(r) for r in newest_per_key(df, ["key"], ["b", "f", "s"]).collect())
    assert got == [("j", 1, "c", 0), ("k", 2, "a", 0)]


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_hub = {}
    for n, h in edges:
        by_hub.setdefault(h, []).append(n)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_random_graph(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), f"h{rng.randrange(120)}") for _ in range(180)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, hub string"))
    assert dict((r.node, r.component) for r in got.collect()) == union_find(nodes, edges)


def test_components_long_chain_and_hot_hub(spark):
    # A chain of 300 nodes linked pairwise, plus one hub shared by 100 nodes.
    nodes = [f"c{i:04d}" for i in range(300)] + [f"s{i:03d}" for i in range(100)]
    edges = [(f"c{i:04d}", f"link{i}") for i in range(300)] + [(f"c{i + 1:04d}", f"link{i}") for i in range(299)]
    edges += [(f"s{i:03d}", "hot") for i in range(100)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, hub string"))
    assert dict((r.node, r.component) for r in got.collect()) == union_find(nodes, edges)


@pytest.mark.parametrize("kind", ["ascending", "descending", "shuffled", "least_last"])
def test_long_chain_is_one_component(spark, monkeypatch, kind):
    """Rounds grow with the logarithm of a chain's length, whatever its order."""
    chain = list(range(1000))
    if kind == "descending":
        chain.reverse()
    elif kind == "shuffled":
        random.Random(5).shuffle(chain)
    elif kind == "least_last":
        chain = [*range(1, 1000), 0]
    rounds, hook = [], graph._hook
    monkeypatch.setattr(graph, "_hook", lambda *a: rounds.append(1) or hook(*a))
    edges = spark.createDataFrame([(node, hub) for hub in range(999) for node in chain[hub:hub + 2]],
                                  "node long, hub long")
    found = graph.connected_components(edges.select("node"), edges)
    assert [tuple(r) for r in found.select("component").distinct().collect()] == [(0,)]
    assert len(rounds) <= 14
