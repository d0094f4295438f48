"""Approximate nearest neighbours from several shifted space-filling curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored
from shopmetrics.llm.vectors import best_rows, meet, top_lists, usable_vectors


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of a grid of ``2**bits`` cells a side on the Hilbert curve.

    Works down from the highest bit: each bit of a coordinate says whether the
    lower bits of the first coordinate are mirrored or swapped with its own,
    and a Gray code of the bits then gives the place.
    """
    grid = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(grid)):
            mirrored = (grid[axis] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (grid[0] ^ grid[axis]) & low)
            grid[0] ^= np.where(mirrored, low, swap)
            grid[axis] ^= swap
    key, parity = np.zeros(grid.shape[1], np.int64), np.zeros(grid.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(grid)):
            parity ^= (grid[axis] >> bit) & 1
            key = key << 1 | parity
    return key


def curve_keys(curves: int, dims: int, bits: int, seed: int):
    """A column function: a vector's key on each of ``curves`` Hilbert curves.

    Every curve has its own random projection to ``dims`` directions and its
    own random shift of the grid, so that neighbours which one curve parts lie
    close on another. Keys depend on nothing but the vector and the seed.
    """

    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = np.empty((len(vectors), curves), np.int64)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = np.stack(vectors.iloc[rows].to_list())
            x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
            rng = np.random.default_rng([seed, size])
            for curve in range(curves):
                axes = rng.normal(size=(size, dims))
                # Projections of unit vectors spread by about 1 / sqrt(size); four times that fills the grid.
                place = x @ (axes / np.linalg.norm(axes, axis=0)) * np.sqrt(size) / 8 + 0.5 + rng.uniform(-0.1, 0.1, dims)
                out[rows, curve] = hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << bits)), bits)
        return pd.Series(list(out))

    return keys


def _rerank(k: int):
    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
        x, q = candidates["vector"].to_pylist(), queries["vector"].to_pylist()
        width = max(map(len, [*x, *q]), default=0)
        x, q = (np.array([v + [0.0] * (width - len(v)) for v in side]).reshape(-1, width) for side in (x, q))
        found = [[], [], []]
        for first in range(0, len(q), 64):
            for query, scores in zip(query_ids[first : first + 64], q[first : first + 64] @ x.T):
                others = np.flatnonzero(ids != query)
                best = others[best_rows(scores[others], k)]
                for column, values in zip(found, (np.full(len(best), query), ids[best], scores[best])):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table(
            {n: np.concatenate([np.empty(0, t), *c]) for n, t, c in zip(("query_id", "vec_id", "score"), kinds, found)}
        )

    return cell


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    curves: int = 10,
    windows: int = 16,
    dims: int = 3,
    bits: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Each query's ``k`` nearest rows found, by largest inner product.

    All rows are ordered along ``curves`` Hilbert curves. Each order is cut by
    key range into ``windows`` windows of equal size, or fewer where many rows
    share a key, and a query meets the rows of its own window and of the two
    beside it. What the curves find is
    merged and ranked by the inner product of the original vectors.

    The work is ``3 * curves / windows`` of an exhaustive search. The defaults
    find over nine tenths of the true neighbours even where vectors spread
    evenly in all directions, the worst case for any such search; embeddings
    with structure do as well with more ``windows`` and less work.

    ``is_query`` is a condition on the column ``id``. Zero vectors take no part
    either; other odd rows are treated as in ``usable_vectors``. Empty tables
    give no rows. Returns (query_id, rank, vec_id, score).
    """
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    keyed = stored(usable.withColumn("keys", curve_keys(curves, dims, bits, seed)("vector")), "curve-keys")
    shares = [i / windows for i in range(1, windows)]
    cuts = keyed.agg(*[F.percentile_approx(F.get("keys", F.lit(c)), shares, 10_000) for c in range(curves)]).first()
    places = F.array(
        *[
            F.struct(
                F.lit(c).alias("curve"),
                sum((F.get("keys", F.lit(c)) >= cut).cast("int") for cut in set(cuts[c] or [0])).alias("window"),
            )
            for c in range(curves)
        ]
    )
    placed = keyed.select("id", "vector", F.explode(places).alias("place")).select("id", "vector", "place.*")
    near = F.explode(F.sequence(F.col("window") - 1, F.col("window") + 1))
    queries = placed.where(is_query).withColumn("window", near)
    found = meet(queries, placed, ["curve", "window"], _rerank(k), "query_id long, vec_id long, score double")
    return top_lists(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
