"""Relational building blocks: first row per key, lookups, first activity,
milestone pivots, per-column counts and windows over small aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import safe_ratio


def with_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst pushes filters below projections by inlining their expressions,
    so a filter on a column derived from an expensive parse (JSON, regexes)
    would repeat that parse for every reference. Producing the column from a
    one-element ``explode`` stops that: nothing above it can be pushed beneath.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def union_all(parts: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name of many DataFrames, joined as a balanced tree.

    With ``allow_missing``, a column that a part lacks is NULL in its rows.

    Chaining ``unionByName`` re-analyzes the growing plan at every step, which
    costs quadratic planning time for a long list; pairing halves keeps the
    plan shallow. The optimizer flattens the tree into one Union.
    """
    if not parts:
        raise ValueError("union_all needs at least one DataFrame")
    level = list(parts)
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1], allow_missing) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``:
    each task keeps only its best row per key before the shuffle, so even a key
    holding a third of all rows reaches the final sort as one row per task.
    ``order_by`` should be a total order so the kept row does not depend on
    partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def lookup_required(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Inner join: swap a natural key for dimension columns; orphans and NULL keys drop.

    No broadcast is forced: Spark broadcasts the dimension only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise sort-merges, with adaptive skew splitting for hot keys.
    """
    return fact.join(dim.select(key, *cols), key, "inner")


def lookup_optional(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join: keep fact rows whose key is NULL or unknown, with NULL columns."""
    return fact.join(dim.select(key, *cols), key, "left")


def first_occurrence(
    df: DataFrame, keys: Sequence[str], ts: str, alias: str, where: Column | None = None
) -> DataFrame:
    """Earliest qualifying time per key (partial aggregation before the shuffle)."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.min(ts).alias(alias))


def enrich_first_activity(
    entities: DataFrame,
    activity: DataFrame,
    key: str,
    ts: str,
    alias: str,
    flag: str,
    where: Column | None = None,
) -> DataFrame:
    """Attach each entity's first activity time and flag entities with none."""
    first = first_occurrence(activity, [key], ts, alias, where)
    joined = entities.join(first, key, "left")
    return joined.withColumn(flag, F.col(alias).isNull())


def milestone_pivot(
    events: DataFrame, keys: Sequence[str], stage: str, ts: str, stages: Mapping[str, str]
) -> DataFrame:
    """One column per stage with its first time, NULL when never reached.

    ``stages`` maps a stage value to its output column. One aggregation, so
    each task pre-aggregates before the shuffle.
    """
    aggs = [F.min(F.when(F.col(stage) == value, F.col(ts))).alias(out) for value, out in stages.items()]
    return events.groupBy(*keys).agg(*aggs)


def non_null_counts(df: DataFrame, cols: Sequence[str], total: str = "total_rows") -> DataFrame:
    """Row count and non-NULL count per column; one row even for empty input."""
    return df.agg(F.count(F.lit(1)).alias(total), *[F.count(F.col(c)).alias(c) for c in cols])


def change_from_previous(
    df: DataFrame, value: str, order_by: str, alias: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Value minus the previous row's value; NULL on the first row.

    Only for small aggregates (days, weeks) or with ``partition_by``: an
    unpartitioned window runs in one task. A NULL ``order_by`` sorts last.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn(alias, (F.col(value) - F.lag(value).over(w)).cast("decimal(20,2)"))


def step_conversion(
    df: DataFrame,
    count: str,
    order_by: str,
    prev_alias: str,
    rate_alias: str,
    partition_by: Sequence[str] = (),
    scale: int = 4,
) -> DataFrame:
    """The previous row's count and this count's ratio to it, rounded."""
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    out = df.withColumn(prev_alias, F.lag(count).over(w))
    return out.withColumn(rate_alias, safe_ratio(F.col(count), F.col(prev_alias), scale, "decimal(20,0)"))


def share_of_max(
    df: DataFrame, count: str, alias: str, partition_by: Sequence[str] = (), scale: int = 4
) -> DataFrame:
    """Ratio of each count to the largest count of its partition, rounded."""
    w = Window.partitionBy(*partition_by)
    return df.withColumn(alias, safe_ratio(F.col(count), F.max(count).over(w), scale, "decimal(20,0)"))


def unpivot_stages(counts: DataFrame, stages: Sequence[tuple[int, str, str]], ids: Sequence[str] = ()) -> DataFrame:
    """Turn one wide row of stage counts into (stage_order, stage_name, stage_count) rows.

    ``stages`` lists (order, name, column). One scan of the input, via ``stack``.
    """
    args = ", ".join(f"{order}, '{name}', `{col}`" for order, name, col in stages)
    stacked = f"stack({len(stages)}, {args}) as (stage_order, stage_name, stage_count)"
    return counts.selectExpr(*ids, stacked).withColumn("stage_order", F.col("stage_order").cast("int")).withColumn(
        "stage_count", F.col("stage_count").cast("bigint")
    )
