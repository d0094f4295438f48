import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm.curve_search import hilbert_keys, nearest_neighbours
from shopmetrics.llm.exact_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_vectors(rows=600, width=16):
    """Random unit vectors with ties, odd rows and an extra column named like a result."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(rows, width))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    x[50:70] = x[49]
    table = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(None, [0.1] * width, None), (10000, None, None), (10020, [None] * width, None), (10040, [math.nan] * width, None)]
    return table + odd + table[:3] + [(10060, [math.inf] * width, None)]


def expected(rows, every, k, weigh, usable=lambda v: True):
    kept = {i: [weigh(x) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and usable(v)}
    ids = np.array(sorted(kept))
    x = np.array([kept[i] for i in ids])
    out = []
    for at, query in enumerate(ids):
        if query % every == 0:
            scores = x @ x[at]
            best = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
            out += [(query, rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)]
    return out


def test_exact_search_equals_brute_force(spark):
    rows = made_vectors()
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0, k=10).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 20, 10, lambda x: math.floor(1024 * x)))


def test_exact_search_returns_all_candidates_if_fewer(spark):
    rows = [(0, [1.0, 0.0], None), (1, [0.5], None), (2, [0.0, 1.0], None)]
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0, k=10).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 512 * 1024), (0, 2, 2, 0)]


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_no_rows_give_no_results(spark, search):
    assert search(spark.createDataFrame([], SCHEMA), F.col("id") % 2 == 0).count() == 0


def test_hilbert_curve_visits_each_cell_once_in_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_found_are_exact_and_mostly_complete(spark):
    rows = made_vectors(1500)
    rows.append((10080, [0.0] * 16, None))
    got = {(r.query_id, r.vec_id): r.score for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0).collect()}
    true = {(q, v): s for q, _, v, s in expected(rows, 20, 20, float, any)}
    found = got.keys() & true.keys()
    assert len(got) == len(true)
    assert len(found) / len(true) >= 0.9
    assert all(abs(got[pair] - true[pair]) < 1e-12 for pair in found)
    assert not {10080, 10040, 10020} & {v for _, v in got}


def test_rows_on_both_sides_of_many_equal_vectors_find_them(spark):
    angles = [0.0] * 100 + [side * 0.01 * step for step in range(1, 101) for side in (-1, 1)]
    docs = spark.createDataFrame([(i, [math.cos(a), math.sin(a)], None) for i, a in enumerate(angles)], SCHEMA)
    got = nearest_neighbours(docs, F.col("id").isin(100, 101), curves=1, dims=1, bits=20).where("vec_id < 100")
    assert {r.query_id for r in got.collect()} == {100, 101}
