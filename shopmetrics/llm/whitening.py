"""Whiten vectors along their leading principal components, found by spectrum slicing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored

# Rows of a batch that are multiplied at once.
ROWS = 4096


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    The matrix less the shift is factored as LDLᵀ with symmetric pivoting, with
    pivots of one or two rows; by Sylvester's law of inertia, D has as many
    positive eigenvalues as the shifted matrix.
    """
    a = matrix - shift * np.eye(len(matrix))
    positive, alpha = 0, (1 + 17**0.5) / 8
    while len(a):
        diagonal = np.abs(np.diag(a))
        k = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        r, s = np.unravel_index(off.argmax(), off.shape)
        if diagonal[k] == off[r, s] == 0:
            break
        pivot = [k] if diagonal[k] >= alpha * off[r, s] else [int(r), int(s)]
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        block, side = a[np.ix_(pivot, pivot)], a[np.ix_(rest, pivot)]
        # A pivot of two rows is chosen only where its determinant is negative: one eigenvalue of each sign.
        positive += int(block[0, 0] > 0) if len(pivot) == 1 else 1
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return positive


def _rayleigh(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The eigenpair in an interval, by Rayleigh quotient iteration from its middle; None if it leaves the interval."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    vector, value = np.random.default_rng(size).normal(size=size), (low + high) / 2
    previous = np.inf
    for step in range(60):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the middle, which favours the eigenvector of this interval
            value = vector @ matrix @ vector
            residual = np.linalg.norm(matrix @ vector - value * vector)
            if residual <= 1e-15 * scale or (residual >= previous / 2 and residual <= 1e-12 * scale):
                return (value, vector) if low <= value <= high else None
            previous = residual
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(size), vector)
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Inertia counts narrow an interval around one eigenvalue at a time until it
    holds no other; Rayleigh quotient iteration then converges cubically, and
    two more counts certify the eigenvalue's number. Eigenvalues that double
    precision can't tell apart are one interval, for which orthogonal vectors
    are found. Values of less than a 10^-12th of the greatest count as zero.
    """
    size = len(matrix)
    values, vectors = np.empty(0), np.empty((0, size))
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if top == 0:
        return values, vectors
    counts = {0.0: eigenvalues_above(matrix, 1e-12 * top), top * 1.01: 0}
    count = min(count, counts[0.0])
    while len(values) < count:
        number = len(values) + 1
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        alone = counts[low] == number and counts[high] == number - 1
        tied = high - low <= 1e-13 * top
        pair = _rayleigh(matrix, low, high, vectors) if alone or tied else None
        if pair:
            slack = 1e-12 * top
            above, below = eigenvalues_above(matrix, pair[0] + slack), eigenvalues_above(matrix, pair[0] - slack)
            if above < number <= below:
                values, vectors = np.append(values, pair[0]), np.vstack([vectors, pair[1]])
                continue
        if tied:
            raise ArithmeticError(f"eigenvalue {number} was not found to double precision")
        middle = (low + high) / 2
        counts[middle] = eigenvalues_above(matrix, middle)
    return values, vectors


@dataclass
class Whitening:
    """What a whitening was fitted to: exact sums, and the leading components."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean. The mean's whole part goes first, in whole numbers, so nothing is rounded away."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (x - whole) - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)


def _matrices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            values = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(len(part), -1)


def _summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> list:
    """Sums of ``terms(x)``, numbers of the given kind, over blocks of vectors ``x``: added up in each task, then by place."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            found = terms(x)
            total = found if total is None else total + found
        if total is not None:
            total = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    # Sums of whole numbers stay exact beyond the range of long.
    total = F.sum(F.col("total").cast("decimal(38,0)")) if kind == "long" else F.sum("total")
    rows = vectors.mapInArrow(convert, f"place long, total {kind}").groupBy("place").agg(total).orderBy("place")
    return [value for _, value in rows.collect()]  # as many rows as a covariance matrix has entries


def _exact_products(y: np.ndarray) -> np.ndarray:
    """yᵀy of whole numbers: in floating point where all sums are exact there, else slower in whole numbers."""
    if np.abs(y).max(initial=0).astype(float) ** 2 * len(y) < 2**53:
        y = y.astype(float)
        return (y.T @ y).astype(np.int64)
    return y.T @ y


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to all rows of the one column of ``vectors``, arrays of whole numbers; None without rows.

    Sums and products are whole numbers and exact, whatever the partitions;
    only the finished covariances (divisor: number of rows) are rounded.
    """
    rows = vectors.count()
    if not rows:
        return None
    sums = [int(s) for s in _summed(vectors, lambda x: x.sum(axis=0))]
    middle = np.array([round(s / rows) for s in sums], np.int64)
    products = _summed(vectors, lambda x: _exact_products(x - middle))
    rest = [s - rows * int(m) for s, m in zip(sums, middle)]
    size = len(sums)
    covariance = np.array(
        [[(rows * int(products[i * size + j]) - rest[i] * rest[j]) / rows**2 for j in range(size)] for i in range(size)]
    )
    values, found = leading_eigenpairs(covariance, components)
    return Whitening(rows, sums, values, found, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The greatest entry by which the covariance of the whitened vectors differs from the identity."""
    count = len(fitted.values)
    if not count:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.project(x)
        return np.vstack([w.sum(axis=0), w.T @ w])

    total = np.array(_summed(vectors, moments, "double")).reshape(count + 1, count) / fitted.rows
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(count)).max())


def whiten(df: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Give the leading components of vectors of whole numbers unit variance and no correlation.

    The fit counts equal vectors once, so a vector that very many rows repeat
    has no more weight than others. Rows whose vector is null, empty or holds a
    null are left out; the others must have equal lengths. Components without
    variance are not returned, so equal rows alone give empty lists. Rows that
    repeat an id are all kept. No usable rows give no rows.

    Returns (vec_id, whitened, explained, fitted_rows, deviation,
    identity_error): a list of values and one of variance shares, greatest
    first; the squared distance from the mean times the squared number of
    fitted rows, exact; and how far the fit is from white, the same in all rows.
    """
    usable = F.coalesce((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull()), F.lit(False))
    rows = df.where(usable).select(df[vector_col].cast("array<long>").alias("vector"), df[id_col].alias("vec_id"))
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, whitened array<double>, explained array<double>, fitted_rows long, deviation decimal(38,0), identity_error double"
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fitted)
    shares = (fitted.values / fitted.variance).tolist() if fitted.variance else []

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fitted.sums, object)
        for part, x in _matrices(batches):
            apart = x.astype(object) * fitted.rows - sums
            if max(apart.max(), -apart.min()) ** 2 * x.shape[1] < 2**63:
                apart = apart.astype(np.int64)
            deviation = [int(d) for d in (apart * apart).sum(axis=1)]
            white = pa.array(list(fitted.project(x)), pa.list_(pa.float64()))
            columns = [part.column(1), white, pa.array([shares] * len(part), pa.list_(pa.float64()))]
            columns += [pa.array([fitted.rows] * len(part)), pa.array(deviation, pa.decimal128(38, 0)), pa.array([error] * len(part))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "whitened", "explained", "fitted_rows", "deviation", "identity_error"])

    return rows.mapInArrow(convert, schema)
