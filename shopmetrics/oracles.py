"""Reference SQL by job name, for comparing jobs with an independent engine."""

from __future__ import annotations

from shopmetrics.plans import reference_sql as r


def oracle_queries() -> dict[str, str]:
    return {
        "stg_customers": r.STG_CUSTOMERS_SQL,
        "stg_products": r.STG_PRODUCTS_SQL,
        "stg_orders": r.STG_ORDERS_SQL,
        "stg_events": r.STG_EVENTS_SQL,
        "dim_customers": r.DIM_CUSTOMERS_SQL,
        "dim_products": r.DIM_PRODUCTS_SQL,
        "fct_orders": r.FCT_ORDERS_SQL,
        "fct_events": r.FCT_EVENTS_SQL,
        "fct_funnel": r.FCT_FUNNEL_SQL,
        "mart_kpi_daily": r.MART_KPI_DAILY_SQL,
        "latest_kpi_days": r.LATEST_KPI_DAYS_SQL,
        "mart_cohort_retention": r.MART_COHORT_RETENTION_SQL,
        "mart_funnel_conversion": r.MART_FUNNEL_CONVERSION_SQL,
        "category_daily_revenue": r.CATEGORY_DAILY_REVENUE_SQL,
        "customer_order_summary": r.CUSTOMER_ORDER_SUMMARY_SQL,
        "top_products_monthly": r.TOP_PRODUCTS_MONTHLY_SQL,
        "kpi_weekly": r.KPI_WEEKLY_SQL,
        "kpi_daily_by_discount": r.KPI_DAILY_BY_DISCOUNT_SQL,
        "inject_missing_values": r.INJECT_MISSING_VALUES_SQL,
        "inject_date_formats": r.INJECT_DATE_FORMATS_SQL,
        "inject_duplicates": r.INJECT_DUPLICATES_SQL,
        "inject_key_collisions": r.INJECT_KEY_COLLISIONS_SQL,
        "inject_bad_values": r.INJECT_BAD_VALUES_SQL,
        "inject_spelling_noise": r.INJECT_SPELLING_NOISE_SQL,
        "nest_order_items": r.NEST_ORDER_ITEMS_SQL,
    }
