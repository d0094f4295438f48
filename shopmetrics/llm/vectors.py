"""What the vector searches share: usable rows, bounded cells and top lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with vectors as doubles, without rows that no search can use.

    Left out are rows without an id, without a vector, and with a null, NaN or
    infinite component. Of rows that repeat an id, the greatest vector counts.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.max(F.col(vector_col).cast("array<double>")).alias("vector"))
    )


def _parts(df: DataFrame, by: Sequence[str], rows: int) -> int:
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-largest // rows))


def meet(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    cell: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    query_rows: int = 1024,
    candidate_rows: int = 16384,
) -> DataFrame:
    """Apply ``cell`` to all queries and candidates with equal ``by`` columns.

    Both sides are cut into parts of about ``query_rows`` and
    ``candidate_rows`` rows, and each pair of parts is one cell, so that no
    task holds more than that, however many rows share a value. Both frames
    need an ``id`` column and are read twice.
    """
    q_parts, c_parts = _parts(queries, by, query_rows), _parts(candidates, by, candidate_rows)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    keys = [*by, "q_part", "c_part"]
    left = dealt(queries, "q_part", q_parts, "c_part", c_parts)
    right = dealt(candidates, "c_part", c_parts, "q_part", q_parts)
    right = right.withColumn("q_part", F.col("q_part").cast("long"))
    left = left.withColumn("c_part", F.col("c_part").cast("long"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(cell, schema)


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones, the first positions."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def top_lists(scored: DataFrame, k: int) -> DataFrame:
    """Merge partial lists into (query_id, rank, vec_id, score): ``k`` rows per
    query, highest score first, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
