"""Messy shop feeds derived from clean order, line-item, customer and event tables.

These jobs exercise the cleaning rules at any scale: rows are chosen by
integer arithmetic on their keys, so the same rows are dirtied on every run
and an independent engine can repeat the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators import defects

ORDER_STATUS_BY_CODE = {"F": "completed", "O": "cancelled", "P": "returned"}

# Clean event types renamed to the funnel's stage names.
EVENT_TYPE_TO_STAGE = {"view": "page_view", "click": "add_to_cart", "signup": "checkout", "purchase": "purchase"}


def missing_customer_values(customer: DataFrame) -> DataFrame:
    """Market segment NULL where c_custkey % 33 = 0, balance NULL where it is 1."""
    key = F.col("c_custkey")
    base = customer.select("c_custkey", "c_name", "c_mktsegment", "c_acctbal")
    return defects.inject_missing(base, {"c_mktsegment": key % 33 == 0, "c_acctbal": key % 33 == 1})


def order_time_texts(orders: DataFrame) -> DataFrame:
    """Order times as text in the shape chosen by o_orderkey % 3."""
    return orders.select(
        F.col("o_orderkey").alias("order_id"),
        defects.render_mixed_time("o_orderdate", F.col("o_orderkey") % 3).alias("created_at"),
    )


def _stage_name(col: str):
    lookup = F.create_map(*[F.lit(x) for kv in EVENT_TYPE_TO_STAGE.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col))


def misspelled_event_types(events: DataFrame) -> DataFrame:
    """Event types renamed to stages, then misspelled by event_id % 20.

    0-10 unchanged; 11-14 underscores removed; 15-17 each word capitalised;
    18-19 padded upper case.
    """
    r = F.col("event_id") % 20
    variant = F.when(r.between(11, 14), 1).when(r.between(15, 17), 2).when(r.between(18, 19), 3).otherwise(0)
    return events.select(
        "event_id", defects.inject_spelling_noise(_stage_name("event_type"), variant).alias("event_type_text")
    )


def duplicated_orders(orders: DataFrame) -> DataFrame:
    """Every order, plus one exact copy of those with o_orderkey % 100 = 0."""
    cols = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]
    return defects.inject_duplicates(orders.select(*cols), F.col("o_orderkey") % 100 == 0)


def colliding_customer_ids(customer: DataFrame) -> DataFrame:
    """Customer ids moved onto the previous id where c_custkey % 50 = 0 (and > 0)."""
    key = F.col("c_custkey")
    picked = (key % 50 == 0) & (key > 0)
    return customer.select(defects.inject_key_collisions(key, picked, key - 1).alias("customer_id"), "c_name")


def order_lines_with_bad_values(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Line items with negated quantities, zero prices and test orders chosen by key.

    Quantity is negated where (l_orderkey + l_linenumber) % 200 = 0; the price
    is zeroed where it is % 100 = 1; the status is 'test' for orders with
    o_orderkey % 200 = 0, otherwise mapped from the order status code, and
    NULL for a line with no order.
    """
    pick = F.col("l_orderkey") + F.col("l_linenumber")
    quantity = F.col("l_quantity").cast("int")
    price = F.col("l_extendedprice").cast("decimal(18,2)")
    code = F.create_map(*[F.lit(x) for kv in ORDER_STATUS_BY_CODE.items() for x in kv])
    status = F.when(F.col("o_orderkey") % 200 == 0, F.lit("test")).otherwise(
        F.try_element_at(code, F.col("o_orderstatus"))
    )
    heads = orders.select("o_orderkey", "o_orderstatus")
    joined = lineitem.select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice").join(
        heads, F.col("l_orderkey") == F.col("o_orderkey"), "left"
    )
    return joined.select(
        "l_orderkey",
        "l_linenumber",
        defects.inject_bad_values(quantity, pick % 200 == 0, -quantity).alias("quantity"),
        defects.inject_bad_values(price, pick % 100 == 1, F.lit(0).cast("decimal(18,2)")).alias("unit_price"),
        status.alias("status"),
    )


def malformed_event_lines(events: DataFrame) -> DataFrame:
    """Events as JSON lines, every 500th event id overwritten with a broken line.

    The kind of break is (event_id % 2000) / 500: truncated, garbage, empty,
    or wrongly typed JSON.
    """
    cols = [c for c in events.columns]
    rendered = events.withColumn("ts", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    line = defects.render_json_lines(rendered, cols)
    eid = F.col("event_id")
    kind = F.floor((eid % 2000) / 500).cast("int")
    return rendered.select("event_id", defects.inject_malformed_lines(line, eid % 500 == 0, kind).alias("line"))


def order_feed_from_lines(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One order-feed record per order with its line items as a JSON array."""
    fields = {
        "product_id": F.col("l_partkey"),
        "quantity": F.col("l_quantity").cast("int"),
        "unit_price": F.col("l_extendedprice").cast("decimal(18,2)"),
    }
    return defects.nest_order_items(orders, lineitem, "o_orderkey", "l_orderkey", "l_linenumber", fields)
