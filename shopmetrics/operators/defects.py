"""Defect injection: make a clean table look like a messy feed, at any scale.

Every operator picks its rows with a selector column supplied by the caller,
by default a function of the row's key (``pmod(xxhash64(key, seed), n) = 0``),
so which rows are dirtied never depends on partitioning or reruns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import title_case

# The four kinds of broken clickstream line: truncated JSON, plain garbage,
# an empty line, and valid JSON with wrongly typed values.
BROKEN_LINES = (
    '{"event_id": "evt_broken", "customer_id": ',
    "not json at all {{{",
    "",
    '{"event_id": 123, "customer_id": "oops"}',
)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_selector(key: Column | str, every: int, seed: int = 42) -> Column:
    """TRUE for about one row in ``every``, chosen by a hash of the key."""
    return F.pmod(F.xxhash64(_as_column(key), F.lit(seed)), F.lit(every)) == 0


def inject_missing(df: DataFrame, picks: Mapping[str, Column]) -> DataFrame:
    """NULL out each column where its selector is TRUE; other rows unchanged."""
    out = df
    for col, picked in picks.items():
        out = out.withColumn(col, F.when(~F.coalesce(picked, F.lit(False)), F.col(col)))
    return out


def render_mixed_time(ts: Column | str, shape: Column) -> Column:
    """Render a timestamp as ISO (shape 0), day-first without seconds (1) or epoch seconds (2).

    A ``timestamp_ntz`` is taken as UTC. NULL stays NULL.
    """
    t = _as_column(ts)
    utc = t.cast("timestamp")
    return (
        F.when(shape == 0, F.date_format(t, ISO_FORMAT))
        .when(shape == 1, F.date_format(t, DAY_FIRST_FORMAT))
        .when(shape == 2, F.unix_seconds(utc).cast("string"))
    )


def inject_spelling_noise(col: Column | str, variant: Column) -> Column:
    """Misspell an enum value: 0 unchanged, 1 underscores removed, 2 each word
    capitalised (``Page_View``), 3 padded upper case (``'  PAGE_VIEW '``)."""
    c = _as_column(col)
    return (
        F.when(variant == 1, F.regexp_replace(c, "_", ""))
        .when(variant == 2, title_case(c, trim=False))
        .when(variant == 3, F.concat(F.lit("  "), F.upper(c), F.lit(" ")))
        .otherwise(c)
    )


def inject_duplicates(df: DataFrame, picked: Column) -> DataFrame:
    """Append one exact copy of every picked row (an at-least-once source)."""
    return df.unionByName(df.where(F.coalesce(picked, F.lit(False))))


def inject_key_collisions(key: Column | str, picked: Column, other: Column) -> Column:
    """Replace picked keys with another id, creating conflicting duplicates and gaps."""
    return F.when(F.coalesce(picked, F.lit(False)), other).otherwise(_as_column(key))


def inject_bad_values(col: Column | str, picked: Column, replacement: Column) -> Column:
    """Put a data-entry error (zero price, negated quantity, test status) in picked rows."""
    return F.when(F.coalesce(picked, F.lit(False)), replacement).otherwise(_as_column(col))


def inject_malformed_lines(line: Column | str, picked: Column, kind: Column) -> Column:
    """Overwrite picked lines with a broken line of the given kind (0-3)."""
    broken = F.array(*[F.lit(x) for x in BROKEN_LINES])
    return F.when(F.coalesce(picked, F.lit(False)), F.element_at(broken, kind + 1)).otherwise(_as_column(line))


def render_json_lines(df: DataFrame, cols: Sequence[str]) -> Column:
    """One JSON object per row with every column, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def nest_order_items(
    orders: DataFrame,
    lines: DataFrame,
    order_key: str,
    line_key: str,
    position: str,
    fields: Mapping[str, Column],
    quantity: str = "quantity",
    price: str = "unit_price",
) -> DataFrame:
    """Pack lines into one JSON items array per order, with a total floored at 0.

    Lines are grouped per order before the join, so each order meets its
    array once. Elements are sorted by ``position`` then by their values;
    repeated lines each give an element; an order with none gets ``[]``.
    """
    names = list(fields)
    per_line = lines.select(
        F.col(line_key).alias("_order"),
        F.struct(F.col(position).alias("_pos"), *[fields[n].alias(n) for n in names]).alias("_item"),
    )
    grouped = per_line.groupBy("_order").agg(
        F.sort_array(F.collect_list("_item")).alias("_items"),
        F.sum(F.col(f"_item.{quantity}") * F.col(f"_item.{price}")).alias("_total"),
    )
    joined = orders.join(grouped, orders[order_key] == grouped["_order"], "left")
    items = F.transform("_items", lambda x: F.struct(*[x[n].alias(n) for n in names]))
    return joined.select(
        F.col(order_key).alias("order_id"),
        F.coalesce(F.to_json(items, {"ignoreNullFields": "false"}), F.lit("[]")).alias("items"),
        F.round(F.greatest(F.coalesce(F.col("_total"), F.lit(0)), F.lit(0)), 2).cast("decimal(20,2)").alias(
            "total_amount"
        ),
    )
