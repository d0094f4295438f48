import numpy as np
import pytest

from shopmetrics.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<long>, whitened string"


def symmetric(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


def test_inertia_counts_equal_the_spectrum():
    a = symmetric([5.0, 3.0, 3.0, 0.5, 0.0, -2.0])
    assert [eigenvalues_above(a, s) for s in (-3, -1, 0.1, 1, 3.1, 6)] == [6, 5, 4, 3, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[9, 8.999999, 5, 1, 0.1], [4, 4, 4, 1, 0], [1e9, 1, 1e-2, 0, 0], list(np.linspace(60, 66, 40))])
def test_leading_eigenpairs_are_exact(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    found, vectors = leading_eigenpairs(a, 3)
    assert np.allclose(found, sorted(values)[:-4:-1], rtol=1e-13, atol=1e-13 * max(values))
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-9)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(500, 8)) * np.arange(1, 9) * 20).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [1, None] * 4, "x"), (902, [], "x"), (None, x[0].tolist(), None)]
    got = whiten(spark.createDataFrame(rows + odd + rows[:3] + [(1000 + i, x[7].tolist(), "x") for i in range(200)], SCHEMA), 3).collect()
    assert len(got) == 704
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = centred @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    by_id = {row.vec_id: row for row in got}
    found = np.array([by_id[i].whitened for i in range(500)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(by_id[1003].whitened, by_id[7].whitened) and np.allclose(by_id[None].whitened, by_id[0].whitened)
    assert np.allclose(by_id[0].explained, values[:-4:-1] / values.sum())
    sums = x.sum(axis=0)
    assert [int(by_id[i].deviation) for i in range(500)] == ((500 * x - sums) ** 2).sum(axis=1).tolist()
    assert {row.fitted_rows for row in got} == {500} and max(row.identity_error for row in got) < 1e-9


def test_equal_rows_have_no_components_and_no_rows_give_none(spark):
    got = whiten(spark.createDataFrame([(1, [3, 4], None), (2, [3, 4], None)], SCHEMA)).collect()
    assert [(row.vec_id, row.whitened, row.deviation) for row in sorted(got)] == [(1, [], 0), (2, [], 0)]
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
