"""Star schema: dimensions with surrogate keys and the order-line and event facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import AMOUNT, recognized_revenue, surrogate_key
from shopmetrics.operators.relational import enrich_first_activity, lookup_optional, lookup_required

DIM_CUSTOMERS_COLUMNS = (
    "customer_sk",
    "customer_id",
    "full_name",
    "email",
    "city",
    "country",
    "signup_at",
    "first_order_at",
    "is_registered_only",
)
DIM_PRODUCTS_COLUMNS = ("product_sk", "product_id", "product_name", "category", "unit_price", "supplier")
FCT_ORDERS_COLUMNS = (
    "customer_sk",
    "product_sk",
    "order_id",
    "line_no",
    "ordered_at",
    "status",
    "quantity",
    "unit_price",
    "line_total",
    "revenue",
)
FCT_EVENTS_COLUMNS = (
    "event_sk",
    "customer_sk",
    "product_sk",
    "event_id",
    "session_id",
    "event_type",
    "page_url",
    "event_at",
)


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per staged customer with its key and first real, valid order line.

    The first order counts lines of any status (cancelled and returned too) and
    lines whose product is unknown. Customers without one are registered-only.
    Order lines are reduced to one row per customer before the join.
    """
    real_valid = F.col("is_real_order") & F.col("is_valid_line")
    enriched = enrich_first_activity(
        stg_customers,
        stg_orders.select("customer_id", "ordered_at", "is_real_order", "is_valid_line"),
        key="customer_id",
        ts="ordered_at",
        alias="first_order_at",
        flag="is_registered_only",
        where=real_valid,
    )
    return enriched.withColumn("customer_sk", surrogate_key("customer_id")).select(*DIM_CUSTOMERS_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staged products with a surrogate key."""
    return stg_products.withColumn("product_sk", surrogate_key("product_id")).select(*DIM_PRODUCTS_COLUMNS)


def customer_keys(dim: DataFrame) -> DataFrame:
    return dim.select("customer_id", "customer_sk")


def product_keys(dim: DataFrame) -> DataFrame:
    return dim.select("product_id", "product_sk")


def fct_orders(stg_orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Real, valid order lines of known customers and products.

    Revenue is the line total for completed orders and 0.00 otherwise, so
    cancelled and returned lines stay with no revenue. The price is the line's.
    """
    lines = stg_orders.where(F.col("is_real_order") & F.col("is_valid_line"))
    with_customer = lookup_required(lines, customer_keys(dim_customers), "customer_id", ["customer_sk"])
    with_product = lookup_required(with_customer, product_keys(dim_products), "product_id", ["product_sk"])
    return with_product.withColumn(
        "revenue", recognized_revenue("status", F.col("line_total")).cast(AMOUNT)
    ).select(*FCT_ORDERS_COLUMNS)


def fct_events(stg_events: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Canonical events of known customers; the product is optional."""
    canonical = stg_events.where(F.col("is_canonical"))
    with_customer = lookup_required(canonical, customer_keys(dim_customers), "customer_id", ["customer_sk"])
    with_product = lookup_optional(with_customer, product_keys(dim_products), "product_id", ["product_sk"])
    return with_product.withColumn("event_sk", surrogate_key("event_id")).select(*FCT_EVENTS_COLUMNS)
