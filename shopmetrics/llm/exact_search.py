"""Exact top-k search by inner product over integer-weighted sparse vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.vectors import best_rows, meet, top_lists, usable_vectors


def integer_weights(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Turn each component x into floor(scale * x)."""
    return vectors.select("id", F.transform("vector", lambda x: F.floor(x * float(scale))).alias("weights"))


def _postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of every non-zero weight; a term is a place in the vector."""
    lists = rows["weights"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = lists.flatten().to_numpy()
    used = weight != 0
    return row[used], term[used], weight[used]


def search_cell(k: int):
    """A function that finds each query's ``k`` best candidates of one cell.

    Candidates are held as postings: for each term, the rows that have it and
    their weights. A query adds its weight times the posting's, term by term,
    into one dense array of scores, from which its best rows are selected.
    """

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        row, term, weight = _postings(candidates)
        order = np.argsort(term, kind="stable")
        row, weight = row[order], weight[order]
        ends = np.cumsum(np.bincount(term, minlength=1))
        q_row, q_term, q_weight = _postings(queries)
        q_ends = np.searchsorted(q_row, np.arange(len(queries) + 1))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i, query in enumerate(queries["id"].to_numpy()):
            scores = np.zeros(len(ids), np.int64)
            for t, w in zip(q_term[q_ends[i] : q_ends[i + 1]], q_weight[q_ends[i] : q_ends[i + 1]]):
                if t < len(ends):
                    part = slice(ends[t - 1] if t else 0, ends[t])
                    scores[row[part]] += w * weight[part]
            others = np.flatnonzero(ids != query)
            best = others[best_rows(scores[others], k)]
            found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(x) if found else np.empty(0, np.int64) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return cell


def exact_top_k(
    vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Each query's ``k`` candidates with the highest integer inner product.

    ``is_query`` is a condition on the column ``id``. Every usable row is a
    candidate for every query but itself; the search is exhaustive. Vectors of
    unequal lengths score over the places they share. Empty tables and tables
    without queries give no rows. Returns (query_id, rank, vec_id, score).
    """
    weights = integer_weights(usable_vectors(vectors, id_col, vector_col), scale).withColumn("all", F.lit(0))
    found = meet(weights.where(is_query), weights, ["all"], search_cell(k), "query_id long, vec_id long, score long")
    return top_lists(found, k)
