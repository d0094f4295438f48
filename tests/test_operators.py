"""Operators checked against brute-force versions on rows built here."""

import random
import tempfile
from shopmetrics.operators.graph import connected_components
from shopmetrics.plans import quality_suite
from shopmetrics.session import prepare_session


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_resolve_a_long_chain(spark):
    links = [(n, f"key {n}") for n in range(700)] + [(n + 1, f"key {n}") for n in range(700)]
    df = spark.createDataFrame(links + [(9000, None), (9001, "own")], "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "key").collect()}
    assert got == {**dict.fromkeys(range(701), 0), 9000: 9000, 9001: 9001}


def test_connected_components_match_union_find(spark):
    prepare_session(spark)
    rng = random.Random(7)
    edges = [(rng.randrange(200), f"k{rng.randrange(150)}") for _ in range(300)]
    edges += [(i, f"chain{i}") for i in range(300, 320)] + [(i + 1, f"chain{i}") for i in range(300, 320)]
    edges += [(999, "lonely")]
    df = spark.createDataFrame(edges, "node int, key string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "key").collect()}
    assert got == union_find(edges)


def test_suite_has_45_checks():
    assert len(quality_suite.DEFAULT_SUITE) == 45
    assert sum(c.severity == "warn" for c in quality_suite.DEFAULT_SUITE) == 1
