"""Staging: typed, cleaned, deduplicated feed records.

Each ``stg_*`` function takes feed records (text fields plus ``source_file``
and arrival time) and returns one row per business key. Records with a value
that cannot be typed are not silently coerced: they are dropped here and listed
with a reason by :func:`staging_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import (
    PRICE,
    canonicalize_enum,
    fill_blank,
    is_bad_integer,
    is_impossible_timestamp,
    json_text,
    line_total,
    normalize_text,
    null_sentinel,
    parse_decimal,
    parse_integer,
    parse_json_strict,
    parse_mixed_timestamp,
    title_case,
)
from shopmetrics.operators.relational import deduplicate, with_evaluated_once

STG_CUSTOMERS_COLUMNS = ("customer_id", "full_name", "email", "phone", "city", "country", "signup_at")
STG_PRODUCTS_COLUMNS = ("product_id", "product_name", "category", "unit_price", "supplier")
STG_ORDERS_COLUMNS = (
    "order_id",
    "line_no",
    "customer_id",
    "ordered_at",
    "product_id",
    "quantity",
    "unit_price",
    "line_total",
    "status",
    "is_real_order",
    "is_valid_line",
)
STG_EVENTS_COLUMNS = (
    "event_id",
    "customer_id",
    "session_id",
    "event_type",
    "is_canonical",
    "product_id",
    "page_url",
    "event_at",
)

REJECT_COLUMNS = ("feed", "source_file", "record_no", "key_text", "reason")


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


# ---------------------------------------------------------------- customers


def clean_customers(records: DataFrame) -> DataFrame:
    """Typed and cleaned customer records, before any filtering or dedup."""
    return records.select(
        parse_integer("customer_id").alias("customer_id"),
        normalize_text("full_name").alias("full_name"),
        normalize_text("email", "lower").alias("email"),
        fill_blank("phone").alias("phone"),
        title_case("city").alias("city"),
        normalize_text("country", "upper").alias("country"),
        parse_mixed_timestamp("signup_date").alias("signup_at"),
        "source_file",
        "delivered_at",
    )


def usable_customers(records: DataFrame) -> DataFrame:
    """Cleaned customer records with an integer id and a parsed signup time."""
    return clean_customers(records).where(F.col("customer_id").isNotNull() & F.col("signup_at").isNotNull())


def stg_customers(records: DataFrame) -> DataFrame:
    """One row per customer id.

    Requires an integer id and a parsed signup time, then keeps per id the row
    with the greatest trimmed full_name in byte order (a NULL name sorts as
    ''), ties going to the latest delivery.
    """
    order = [
        F.coalesce(F.col("full_name"), F.lit("")).desc(),
        F.col("delivered_at").desc_nulls_last(),
        *[_asc(c) for c in ("email", "phone", "city", "country", "signup_at", "source_file")],
    ]
    return deduplicate(usable_customers(records), ["customer_id"], order).select(*STG_CUSTOMERS_COLUMNS)


# ----------------------------------------------------------------- products


def usable_products(records: DataFrame) -> DataFrame:
    """Typed and cleaned product records with an integer id."""
    return records.select(
        parse_integer("product_id").alias("product_id"),
        normalize_text("product_name").alias("product_name"),
        fill_blank("category", "Unknown").alias("category"),
        null_sentinel(parse_decimal("price", PRICE), 0).cast(PRICE).alias("unit_price"),
        normalize_text("supplier").alias("supplier"),
        "source_file",
        "delivered_at",
    ).where(F.col("product_id").isNotNull())


def stg_products(records: DataFrame) -> DataFrame:
    """One row per product id.

    Names and suppliers are trimmed, a blank category becomes ``Unknown``, a
    price of exactly 0 becomes NULL (negative prices stay). Keeps per id the
    smallest product_name in byte order (NULL last), ties to the latest delivery.
    """
    order = [
        F.col("product_name").asc_nulls_last(),
        F.col("delivered_at").desc_nulls_last(),
        *[_asc(c) for c in ("category", "unit_price", "supplier", "source_file")],
    ]
    return deduplicate(usable_products(records), ["product_id"], order).select(*STG_PRODUCTS_COLUMNS)


# ------------------------------------------------------------------- orders


ITEM_FIELDS = ("product_id", "quantity", "unit_price")


def _item_texts(items: Column) -> Column:
    """Items text as an array of each item's fields as text, NULL unless a JSON array of objects."""

    def fields(arr: Column) -> Column:
        all_objects = F.forall(arr, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
        return F.when(all_objects, F.transform(arr, lambda x: F.struct(*[json_text(x, f"$.{f}").alias(f) for f in ITEM_FIELDS])))

    # The parsed array is used twice; as a lambda's variable it is parsed once.
    return F.transform(F.array(parse_json_strict(items).try_cast("array<variant>")), fields)[0]


def parse_order_headers(records: DataFrame) -> DataFrame:
    """Order records with typed header fields, the items array and a reject reason.

    ``reason`` is NULL for a usable record, else the first of 'missing key',
    'bad integer', 'impossible date', 'invalid items'. Text is parsed once per
    field; the reason is derived from the parsed columns.
    """
    texts = records.select(
        F.col("order_id").alias("order_id_text"),
        F.col("customer_id").alias("customer_text"),
        F.col("created_at").alias("created_text"),
        F.col("items").alias("items_text"),
        F.coalesce(normalize_text("status", "lower"), F.lit("")).alias("status"),
        "source_file",
        "delivered_at",
    )
    parsed = with_evaluated_once(texts, "items", _item_texts(F.col("items_text"))).select(
        "*",
        parse_integer("order_id_text", "bigint").alias("order_id"),
        parse_integer("customer_text").alias("customer_id"),
        parse_mixed_timestamp("created_text").alias("ordered_at"),
        F.coalesce(
            F.exists(
                "items",
                lambda x: is_bad_integer(x["product_id"]) | is_bad_integer(x["quantity"]),
            ),
            F.lit(False),
        ).alias("bad_item_integer"),
    )
    reason = (
        F.when(F.col("order_id_text").isNull(), "missing key")
        .when(
            is_bad_integer("order_id_text", "bigint", "order_id")
            | is_bad_integer("customer_text", "int", "customer_id")
            | F.col("bad_item_integer"),
            "bad integer",
        )
        .when(is_impossible_timestamp("created_text", "ordered_at"), "impossible date")
        .when(F.col("items_text").isNotNull() & F.col("items").isNull(), "invalid items")
    )
    return parsed.select(
        "order_id",
        "customer_id",
        "ordered_at",
        "status",
        "items",
        reason.alias("reason"),
        "order_id_text",
        "source_file",
        "delivered_at",
    )


def order_lines(headers: DataFrame) -> DataFrame:
    """Explode usable order headers into typed, flagged lines (no dedup).

    ``line_no`` is the 1-based position in the items array; an empty or NULL
    array gives no line.
    """
    # A rejected header explodes a NULL array, so it gives no lines without a
    # separate filter (a filter would be pushed below the parse and repeat it).
    exploded = headers.select(
        "order_id",
        "customer_id",
        "ordered_at",
        "status",
        "source_file",
        "delivered_at",
        F.posexplode(F.when(F.col("reason").isNull(), F.col("items"))).alias("pos", "item"),
    )
    typed = exploded.select(
        "order_id",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "customer_id",
        "ordered_at",
        parse_integer("item.product_id").alias("product_id"),
        parse_integer("item.quantity").alias("quantity"),
        parse_decimal("item.unit_price", PRICE).alias("unit_price"),
        "status",
        "source_file",
        "delivered_at",
    )
    return typed.select(
        "order_id",
        "line_no",
        "customer_id",
        "ordered_at",
        "product_id",
        "quantity",
        "unit_price",
        line_total("quantity", "unit_price").alias("line_total"),
        "status",
        (F.col("status") != "test").alias("is_real_order"),
        ((F.col("quantity") > 0) & (F.col("unit_price") > 0)).alias("is_valid_line"),
        "source_file",
        "delivered_at",
    )


def dedup_order_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Keep per (order, line), and ``keys`` if given, the latest ordered_at (NULL first), then latest delivery."""
    order = [
        F.col("ordered_at").desc_nulls_first(),
        F.col("delivered_at").desc_nulls_last(),
        *[_asc(c) for c in ("status", "customer_id", "product_id", "quantity", "unit_price", "source_file")],
    ]
    return deduplicate(lines, [*keys, "order_id", "line_no"], order).select(*keys, *STG_ORDERS_COLUMNS)


def stg_orders(records: DataFrame) -> DataFrame:
    """One typed, flagged row per (order_id, line_no).

    Test orders, invalid lines and unparsed times all stay, flagged; the marts
    decide what to filter. Deduplication runs after the explode, per line.
    """
    return dedup_order_lines(order_lines(parse_order_headers(records)))


# ------------------------------------------------------------------- events


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Click lines with a strict ``payload`` variant; NULL for a dead line."""
    return with_evaluated_once(lines, "payload", parse_json_strict("line"))


def type_events(good: DataFrame) -> DataFrame:
    """Typed, canonicalized events from good lines, with a reject reason.

    Not deduplicated. ``reason`` is 'missing key', 'bad integer' or
    'impossible date' for a record staging drops for a bad value. Each field
    is extracted from the payload once, then typed.
    """
    p = F.col("payload")
    texts = good.select(
        json_text(p, "$.event_id").alias("event_id"),
        F.nullif(json_text(p, "$.customer_id"), F.lit("")).alias("customer_text"),
        F.nullif(json_text(p, "$.product_id"), F.lit("")).alias("product_text"),
        json_text(p, "$.session_id").alias("session_id"),
        normalize_text(json_text(p, "$.event_type"), "lower").alias("event_type_text"),
        json_text(p, "$.page_url").alias("page_url"),
        json_text(p, "$.created_at").alias("created_text"),
        "source_file",
        "line_no",
        "received_at",
    )
    event_type, is_canonical = canonicalize_enum("event_type_text")
    fields = F.struct(
        parse_integer("customer_text").alias("customer_id"),
        parse_integer("product_text").alias("product_id"),
        parse_mixed_timestamp("created_text").alias("event_at"),
        event_type.alias("event_type"),
        is_canonical.alias("is_canonical"),
    )
    # Staging filters on the reason and the time; they must not be typed again for that.
    typed = with_evaluated_once(texts, "fields", fields).select("*", "fields.*")
    reason = (
        F.when(F.col("event_id").isNull(), "missing key")
        .when(
            is_bad_integer("customer_text", "int", "customer_id") | is_bad_integer("product_text", "int", "product_id"),
            "bad integer",
        )
        .when(is_impossible_timestamp("created_text", "event_at"), "impossible date")
    )
    return typed.select(
        "event_id",
        "customer_id",
        "session_id",
        "event_type",
        "is_canonical",
        "product_id",
        "page_url",
        "event_at",
        reason.alias("reason"),
        "source_file",
        "line_no",
        "received_at",
    )


def usable_events(typed: DataFrame) -> DataFrame:
    """Typed events with an id, a parsed time and castable ids."""
    return typed.where(F.col("reason").isNull() & F.col("event_at").isNotNull())


def stg_events(good: DataFrame) -> DataFrame:
    """One row per event id from good click lines: the earliest event_at wins.

    Unknown event types are kept with ``is_canonical`` FALSE; ``user_agent`` is
    not output.
    """
    events = usable_events(type_events(good))
    order = [
        F.col("event_at").asc(),
        *[
            _asc(c)
            for c in ("customer_id", "session_id", "event_type", "product_id", "page_url", "source_file", "line_no")
        ],
    ]
    return deduplicate(events, ["event_id"], order).select(*STG_EVENTS_COLUMNS)


# ------------------------------------------------------------------ rejects


def staging_rejects(customers: DataFrame, products: DataFrame, orders: DataFrame, good_lines: DataFrame) -> DataFrame:
    """Feed records staging drops for a bad value, with the first reason.

    Customers: missing key, bad integer, impossible date (signup). Products:
    missing key, bad integer. Orders: as :func:`parse_order_headers`. Events
    (good lines only): as :func:`type_events`. Unrecognised time shapes are
    not rejects. Repeated input rows repeat.
    """
    null_no = F.lit(None).cast("bigint")
    cust = customers.select(
        "customer_id",
        "signup_date",
        "source_file",
        parse_integer("customer_id").alias("id"),
        parse_mixed_timestamp("signup_date").alias("signup_at"),
    ).select(
        F.lit("customers").alias("feed"),
        "source_file",
        null_no.alias("record_no"),
        F.col("customer_id").alias("key_text"),
        F.when(F.col("customer_id").isNull(), "missing key")
        .when(is_bad_integer("customer_id", "int", "id"), "bad integer")
        .when(is_impossible_timestamp("signup_date", "signup_at"), "impossible date")
        .alias("reason"),
    )
    prod = products.select(
        F.lit("products").alias("feed"),
        "source_file",
        null_no.alias("record_no"),
        F.col("product_id").alias("key_text"),
        F.when(F.col("product_id").isNull(), "missing key")
        .when(is_bad_integer("product_id"), "bad integer")
        .alias("reason"),
    )
    ords = parse_order_headers(orders).select(
        F.lit("orders").alias("feed"),
        "source_file",
        null_no.alias("record_no"),
        F.col("order_id_text").alias("key_text"),
        "reason",
    )
    evts = type_events(good_lines).select(
        F.lit("events").alias("feed"),
        "source_file",
        F.col("line_no").alias("record_no"),
        F.col("event_id").alias("key_text"),
        "reason",
    )
    return cust.unionByName(prod).unionByName(ords).unionByName(evts).where(F.col("reason").isNotNull())
