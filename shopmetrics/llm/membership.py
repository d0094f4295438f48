"""Tell rows without a partner from the others before a join has to move them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flags in a filter: 2 MB, whatever the number of keys.
FLAGS = 1 << 24


def _flag(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FLAGS))


def with_likely_members(df: DataFrame, key: str, lists: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a column for each of ``lists``: may ``key`` be in its one column?

    Every key on a list sets one of ``FLAGS`` flags by its hash, and rows whose
    flag is not set are surely not on it. Of the others a share is not either,
    which grows with the number of keys. NULL is a key like any other. The
    flags, 64 to a row, have a fixed size and so can be sent to every executor.
    """
    key_type = next(iter(lists.values())).schema[0].dataType
    marks = None
    for name, keys in lists.items():
        one = keys.select(F.lit(name).alias("_list"), _flag(F.col(keys.columns[0])).alias("_flag"))
        marks = one if marks is None else marks.union(one)
    bit = F.expr("shiftleft(1L, cast(_flag % 64 as int))")
    flags = marks.groupBy(F.shiftright("_flag", 6).alias("_block")).agg(
        *[F.bit_or(F.when(F.col("_list") == name, bit)).alias(f"_{name}") for name in lists]
    )
    # Whole numbers of another width would have other hashes.
    own = _flag(df[key].cast(key_type))
    joined = df.join(F.broadcast(flags), F.shiftright(own, 6) == F.col("_block"), "left")
    is_set = [F.coalesce(F.getbit(f"_{name}", (own % 64).cast("int")) == 1, F.lit(False)).alias(name) for name in lists]
    return joined.select(*[df[c] for c in df.columns], *is_set)


def likely_members(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the one column of ``keys``; none that is gets lost."""
    return with_likely_members(df, key, {"_likely": keys}).where("_likely").select(*df.columns)


def sure_outsiders(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows that :func:`likely_members` leaves out."""
    return with_likely_members(df, key, {"_likely": keys}).where("NOT _likely").select(*df.columns)


def without_members(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the one column of ``keys``. Only likely members are moved."""
    members = keys.toDF("_member")
    likely = likely_members(df, key, keys)
    return sure_outsiders(df, key, keys).union(likely.join(members, likely[key] == F.col("_member"), "left_anti"))
