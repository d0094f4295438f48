"""Business marts over the facts: daily KPIs, cohorts, the funnel and their variants.

Every mart reduces the fact to a small grain (days, weeks, cohorts, stages,
products per month) with partial aggregation before its first shuffle; windows
only ever run over those small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions import (
    AMOUNT,
    FUNNEL_STAGES,
    calendar_bucket,
    minutes_between,
    month_offset,
    normalize_text,
    parse_integer,
    safe_ratio,
    surrogate_key,
)
from shopmetrics.operators.relational import (
    change_from_previous,
    milestone_pivot,
    non_null_counts,
    share_of_max,
    step_conversion,
    unpivot_stages,
)

MART_KPI_DAILY_COLUMNS = (
    "order_date",
    "orders",
    "buying_customers",
    "units_sold",
    "revenue",
    "aov",
    "revenue_wow_change",
)
MART_COHORT_COLUMNS = ("cohort_month", "months_since_first", "active_customers", "cohort_size", "retention_rate")
MART_FUNNEL_COLUMNS = (
    "stage_order",
    "stage_name",
    "stage_count",
    "prev_stage_count",
    "step_conversion_rate",
    "overall_conversion_rate",
)
FCT_FUNNEL_COLUMNS = (
    "session_sk",
    "session_id",
    "customer_sk",
    "first_viewed_at",
    "first_added_at",
    "first_checkout_at",
    "first_purchased_at",
    "mins_view_to_cart",
    "mins_cart_to_checkout",
    "mins_checkout_to_purchase",
)

# Funnel milestone columns, in stage order.
MILESTONES = ("first_viewed_at", "first_added_at", "first_checkout_at", "first_purchased_at")
FUNNEL_GAPS = (
    ("view_to_cart", "mins_view_to_cart", "first_viewed_at", "first_added_at"),
    ("cart_to_checkout", "mins_cart_to_checkout", "first_added_at", "first_checkout_at"),
    ("checkout_to_purchase", "mins_checkout_to_purchase", "first_checkout_at", "first_purchased_at"),
)


def revenue_lines(fct_orders: DataFrame) -> DataFrame:
    """Fact lines that carry revenue (revenue > 0)."""
    return fct_orders.where(F.col("revenue") > 0)


# ------------------------------------------------------------------- KPIs


def period_totals(lines: DataFrame, period: Column, alias: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per period: distinct orders, distinct buyers, units and revenue.

    Lines are first reduced to one row per (period, order, buyer), which each
    task pre-aggregates before the shuffle; the two distinct counts then run
    over orders, not lines.
    """
    per_order = lines.groupBy(period.alias(alias), *keys, "order_id", "customer_sk").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy(alias, *keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_sk").alias("buying_customers"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
    )


def kpi_from_totals(totals: DataFrame) -> DataFrame:
    """Average order value and change from the previous present day."""
    with_aov = totals.withColumn("aov", safe_ratio("revenue", "orders", 2))
    return change_from_previous(with_aov, "revenue", "order_date", "revenue_wow_change").select(
        *MART_KPI_DAILY_COLUMNS
    )


def mart_kpi_daily(fct_orders: DataFrame) -> DataFrame:
    """Daily orders, buyers, units, revenue, AOV and change from the previous row.

    Only lines with revenue count, so days without revenue are absent.
    ``revenue_wow_change`` compares with the previous present day, not the
    previous week; see :func:`kpi_weekly` for a calendar comparison.
    """
    totals = period_totals(revenue_lines(fct_orders), calendar_bucket("ordered_at"), "order_date")
    return kpi_from_totals(totals)


# The discount code reported for orders placed without one.
NO_DISCOUNT = "none"
KPI_DAILY_BY_DISCOUNT_COLUMNS = (
    "order_date",
    "discount_code",
    "orders",
    "buying_customers",
    "units_sold",
    "revenue",
    "aov",
    "revenue_share",
)


def order_discount_codes(order_records: DataFrame) -> DataFrame:
    """Per order id, the discount code of its most recently delivered record.

    Codes are trimmed and upper-cased; a blank or missing code is
    :data:`NO_DISCOUNT`. Records delivered at the same instant are decided by
    the greater code, so the choice does not depend on file order. Each task
    reduces its records per order before the shuffle.
    """
    codes = order_records.select(
        parse_integer("order_id", "bigint").alias("order_id"),
        F.coalesce(F.nullif(normalize_text("discount_code", "upper"), F.lit("")), F.lit(NO_DISCOUNT)).alias("code"),
        "delivered_at",
    ).where(F.col("order_id").isNotNull())
    latest = F.max(F.struct(F.col("delivered_at"), F.col("code")))
    return codes.groupBy("order_id").agg(latest["code"].alias("discount_code"))


def kpi_daily_by_discount(fct_orders: DataFrame, order_records: DataFrame) -> DataFrame:
    """Daily KPIs per discount code, to measure what each promotion brings in.

    Per order date and code: orders, buyers, units, revenue, average order
    value and the code's share of the day's revenue (4 places). As in the
    daily KPI mart only lines with revenue count. Lines are reduced to one row
    per (day, order, buyer) before they meet the per-order codes, so the join
    runs at order grain; no side is forced into a broadcast, since both grow
    with the number of orders.
    """
    day = calendar_bucket("ordered_at")
    per_order = revenue_lines(fct_orders).groupBy(day.alias("order_date"), "order_id", "customer_sk").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    coded = per_order.join(order_discount_codes(order_records), "order_id", "left").withColumn(
        "discount_code", F.coalesce("discount_code", F.lit(NO_DISCOUNT))
    )
    totals = period_totals(coded, F.col("order_date"), "order_date", keys=["discount_code"])
    day_revenue = F.sum("revenue").over(Window.partitionBy("order_date"))
    return totals.select(
        "*",
        safe_ratio("revenue", "orders", 2).alias("aov"),
        safe_ratio("revenue", day_revenue, 4, den_type="decimal(20,2)").alias("revenue_share"),
    ).select(*KPI_DAILY_BY_DISCOUNT_COLUMNS)


def latest_n(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the greatest ``key``, newest first (a top-k, not a sample)."""
    return df.orderBy(F.col(key).desc()).limit(n)


def kpi_weekly(fct_orders: DataFrame) -> DataFrame:
    """ISO-week revenue, orders and buyers with the change from the calendar week before.

    A week absent from the data counts as 0.00 revenue; only the first week has
    a NULL change.
    """
    totals = period_totals(revenue_lines(fct_orders), calendar_bucket("ordered_at", "week"), "week_start")
    w = Window.orderBy(F.col("week_start").asc_nulls_last())
    prev_week = F.lag("week_start").over(w)
    prev_revenue = F.lag("revenue").over(w)
    change = (
        F.when(prev_week.isNull(), F.lit(None))
        .when(prev_week == F.date_sub("week_start", 7), F.col("revenue") - prev_revenue)
        .otherwise(F.col("revenue"))
    )
    return totals.select(
        "week_start",
        "orders",
        "buying_customers",
        "revenue",
        change.cast(AMOUNT).alias("revenue_change_prev_week"),
    )


def category_daily_revenue(fct_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, units and revenue per day and product category (zero-revenue lines count).

    The fact is reduced to (day, product) before joining the catalog, so the
    join sees one row per product per day rather than every line.
    """
    per_product = fct_orders.groupBy(calendar_bucket("ordered_at").alias("order_date"), "product_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    joined = per_product.join(dim_products.select("product_sk", "category"), "product_sk")
    return joined.groupBy("order_date", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
    )


def top_products_monthly(fct_orders: DataFrame, dim_products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue per month; ties to the smaller id."""
    per_product = fct_orders.groupBy(calendar_bucket("ordered_at", "month").alias("month_start"), "product_sk").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    named = per_product.join(dim_products.select("product_sk", "product_id", "product_name"), "product_sk")
    w = Window.partitionBy("month_start").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "month_start",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("revenue").cast(AMOUNT).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
    )


def customer_order_summary(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Lifetime orders, revenue and first/last purchase for every customer."""
    is_rev = F.col("revenue") > 0
    per_order = fct_orders.groupBy("customer_sk", "order_id").agg(
        F.sum("revenue").alias("revenue"),
        F.min(F.when(is_rev, F.col("ordered_at"))).alias("first_at"),
        F.max(F.when(is_rev, F.col("ordered_at"))).alias("last_at"),
    )
    per_customer = per_order.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("first_at").alias("first_purchase_at"),
        F.max("last_at").alias("last_purchase_at"),
    )
    joined = dim_customers.select("customer_sk", "customer_id").join(per_customer, "customer_sk", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
        "first_purchase_at",
        "last_purchase_at",
    )


# ---------------------------------------------------------------- cohorts


def customer_active_months(fct_orders: DataFrame) -> DataFrame:
    """Per customer: cohort month (month of first revenue line) and active months.

    One aggregation keyed by customer. The month set is bounded by the
    calendar span of the data, not by the number of lines, and is built with
    partial aggregation, so a very active customer costs one small row.
    """
    month = calendar_bucket("ordered_at", "month")
    per_customer = revenue_lines(fct_orders).groupBy("customer_sk").agg(
        F.min(month).alias("cohort_month"),
        F.collect_set(month).alias("known_months"),
        F.max(month.isNull()).alias("has_unknown_month"),
    )
    # A line with no time is activity in an unknown month: it keeps a NULL offset.
    unknown = F.when(F.col("has_unknown_month"), F.array(F.lit(None).cast("date"))).otherwise(
        F.array().cast("array<date>")
    )
    return per_customer.select("customer_sk", "cohort_month", F.concat("known_months", unknown).alias("months"))


def cohort_activity(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Active customers, cohort size and retention per cohort and month offset."""
    exploded = customers.select(*keys, "cohort_month", F.explode("months").alias("month"))
    active = exploded.groupBy(*keys, "cohort_month", month_offset("cohort_month", "month").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    w = Window.partitionBy(*keys, "cohort_month")
    sized = active.withColumn(
        "cohort_size", F.sum(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(w)
    )
    return sized.select(
        *keys,
        "cohort_month",
        "months_since_first",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        safe_ratio("active_customers", "cohort_size", 4, "decimal(20,0)").alias("retention_rate"),
    )


def mart_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later month.

    Offset 0 is always 1.0000; inactive months are absent; customers may
    return after gaps. The fact is scanned once.
    """
    return cohort_activity(customer_active_months(fct_orders))


def cohort_retention_by_country(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Monthly cohort retention with cohorts split by customer country."""
    customers = customer_active_months(fct_orders).join(
        dim_customers.select("customer_sk", "country"), "customer_sk"
    )
    return cohort_activity(customers, ["country"])


# ----------------------------------------------------------------- funnel


def fct_funnel(fct_events: DataFrame) -> DataFrame:
    """Per (session, customer) with a page view: first time of each stage and the gaps.

    A session shared by two customers gives two rows. Gaps are signed minutes
    rounded to one place and may be negative. One aggregation, pre-aggregated
    per task, so a session with many events costs one row per task.
    """
    stages = dict(zip(FUNNEL_STAGES, MILESTONES))
    pivot = milestone_pivot(fct_events, ["session_id", "customer_sk"], "event_type", "event_at", stages)
    viewed = pivot.where(F.col("first_viewed_at").isNotNull())
    gaps = [minutes_between(start, end).alias(name) for _, name, start, end in FUNNEL_GAPS]
    return viewed.select(
        surrogate_key("session_id").alias("session_sk"), "session_id", "customer_sk", *MILESTONES, *gaps
    )


def _funnel_stages() -> list[tuple[int, str, str]]:
    return [(i + 1, name, col) for i, (name, col) in enumerate(zip(FUNNEL_STAGES, MILESTONES))]


def mart_funnel_conversion(fct_funnel: DataFrame) -> DataFrame:
    """Four rows: sessions reaching each stage, step and overall conversion.

    Stages are counted independently, so a later stage may exceed an earlier
    one. Empty input gives zero counts and NULL rates.
    """
    counts = non_null_counts(fct_funnel, list(MILESTONES))
    rows = unpivot_stages(counts, _funnel_stages())
    stepped = step_conversion(rows, "stage_count", "stage_order", "prev_stage_count", "step_conversion_rate")
    return share_of_max(stepped, "stage_count", "overall_conversion_rate").select(*MART_FUNNEL_COLUMNS)


def funnel_conversion_daily(fct_funnel: DataFrame) -> DataFrame:
    """Funnel stage counts and rates per UTC day of the session's first page view."""
    daily = fct_funnel.groupBy(calendar_bucket("first_viewed_at").alias("view_date")).agg(
        *[F.count(F.col(c)).alias(c) for c in MILESTONES]
    )
    rows = unpivot_stages(daily, _funnel_stages(), ids=["view_date"])
    stepped = step_conversion(
        rows, "stage_count", "stage_order", "prev_stage_count", "step_conversion_rate", partition_by=["view_date"]
    )
    rated = share_of_max(stepped, "stage_count", "overall_conversion_rate", partition_by=["view_date"])
    return rated.select(
        "view_date", "stage_order", "stage_name", "stage_count", "step_conversion_rate", "overall_conversion_rate"
    )


def approx_stage_time_quantiles(fct_funnel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes between stages.

    Three rows, one per gap, over non-NULL values. ``percentile_approx`` keeps
    a mergeable sketch per task; with ``accuracy`` 10,000 the rank error is at
    most 0.01% of n.
    """
    args = ", ".join(f"'{gap}', `{col}`" for gap, col, _, _ in FUNNEL_GAPS)
    long = fct_funnel.selectExpr(f"stack({len(FUNNEL_GAPS)}, {args}) as (gap, minutes)")
    value = F.col("minutes").cast("double")
    agg = long.groupBy("gap").agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("q"),
    )
    gaps = long.sparkSession.createDataFrame([(g,) for g, _, _, _ in FUNNEL_GAPS], "gap string")
    full = gaps.join(agg, "gap", "left")
    return full.select(
        "gap",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )
