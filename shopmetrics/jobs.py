"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is a folder of Parquet tables (``<root>/<table>.parquet``): the four
shop feeds and, for the defect-injection jobs, the generic order, line-item,
customer and event tables. Each function returns the job's result as a lazy
DataFrame; jobs that write files write under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import daily_run
from shopmetrics.plans import (
    baskets,
    customers,
    erasure,
    feed_profile,
    incremental,
    loading,
    marts,
    messy_feeds,
    pipeline,
    predictive,
    publishing,
    quality_suite,
    revenue,
    segments,
    traffic,
)
from shopmetrics.session import new_work_dir, prepare_session
from shopmetrics.sources import raw
from shopmetrics.sources.feeds import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, Feed, read_feed
from shopmetrics.warehouse import Warehouse

# The moment freshness is measured at when a job is run without one.
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


# staging
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_customers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_products


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_orders


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_events


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staging_rejects


# star
def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_products


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_orders


def fct_events(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_events


def fct_funnel(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_funnel


# marts
def mart_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).mart_kpi_daily


def mart_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).mart_cohort_retention


def mart_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).mart_funnel_conversion


def latest_kpi_days(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_n(Warehouse(spark, root).mart_kpi_daily, "order_date", 10)


def kpi_weekly(spark: SparkSession, root: str) -> DataFrame:
    return marts.kpi_weekly(Warehouse(spark, root).fct_orders)


def kpi_daily_by_discount(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.kpi_daily_by_discount(w.fct_orders, w.order_records)


def category_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.category_daily_revenue(w.fct_orders, w.dim_products)


def top_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.top_products_monthly(w.fct_orders, w.dim_products, 20)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.customer_order_summary(w.dim_customers, w.fct_orders)


def cohort_retention_by_country(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.cohort_retention_by_country(w.fct_orders, w.dim_customers)


def funnel_conversion_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.funnel_conversion_daily(Warehouse(spark, root).fct_funnel)


def approx_stage_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_stage_time_quantiles(Warehouse(spark, root).fct_funnel)


# loading
def _load_raw(spark: SparkSession, root: str, feed: Feed, warehouse: str | None) -> DataFrame:
    """Replace a feed's raw table (and add its dead letters) in a warehouse folder, a new one by default; return the table."""
    warehouse = warehouse or new_work_dir(spark, f"load-{feed.name}")
    records = read_feed(prepare_session(spark), root, feed)
    loading.load_feed(spark, feed, records, f"{warehouse}/raw", f"{warehouse}/dead_letters")
    return spark.read.parquet(loading.raw_path(f"{warehouse}/raw", feed))


def load_customer_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_raw(spark, root, CUSTOMERS, warehouse).select(*raw.RAW_COLUMNS)


def load_product_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_raw(spark, root, PRODUCTS, warehouse).select(*raw.RAW_COLUMNS)


def load_order_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_raw(spark, root, ORDERS, warehouse).select(*raw.RAW_COLUMNS)


def load_click_lines(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_raw(spark, root, EVENTS, warehouse).select(*raw.RAW_EVENT_COLUMNS)


def dead_letter_click_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw.dead_letters(Warehouse(spark, root).parsed_lines)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return raw.load_audit(w.feed_records(), w.parsed_lines)


def load_snapshot(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the four feeds into a warehouse folder, a new one by default; report per feed."""
    warehouse = warehouse or new_work_dir(spark, "load-snapshot")
    prepare_session(spark)
    return loading.load_snapshot(spark, root, f"{warehouse}/raw", f"{warehouse}/dead_letters")


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    arrivals = {name: df.select(F.col("delivered_at").alias("arrival")) for name, df in w.feed_records().items()}
    arrivals[EVENTS.name] = w.click_lines.select(F.col("received_at").alias("arrival"))
    return raw.source_freshness(arrivals, DEFAULT_AS_OF)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return loading.late_arrival_report(w.order_records, w.good_lines)


# checks
def _landed_models(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """All models, with staging, dimensions and facts written once as Parquet
    under a fresh work folder, for jobs that scan many models in one plan."""
    warehouse = Warehouse(spark, root, land_dir=new_work_dir(spark, "models"))
    warehouse.land_models()
    return warehouse.models()


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.unique_key_report(_landed_models(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.relationship_report(_landed_models(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.accepted_values_report(_landed_models(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.row_rules_report(_landed_models(spark, root))


def check_order_line_grain(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.order_line_grain_report(Warehouse(spark, root).stg_orders)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality_suite.run_suite(_landed_models(spark, root))


def mart_health_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys of each mart; fails when a mart is empty or has no keys."""
    report = quality_suite.health_report(_landed_models(spark, root))
    rows = report.collect()  # one row per mart
    if unhealthy := [row["table_name"] for row in rows if not row["healthy"]]:
        raise RuntimeError(f"unhealthy marts: {', '.join(unhealthy)}")
    return spark.createDataFrame(rows, report.schema)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The gated daily build into a fresh warehouse folder."""
    return pipeline.daily_refresh(spark, root, new_work_dir(spark, "daily-refresh"))


def publish_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish all models in the namespaces ``staging`` and ``marts``; report the filled rows of each column."""
    return pipeline.publish_warehouse_tables(spark, root, new_work_dir(spark, "published"))


def daily_run_program(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Start the daily run as a program of its own; report its steps."""
    return daily_run.start_program(spark, root, warehouse or new_work_dir(spark, "daily-run"))


# traffic
def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_daily_visitors(Warehouse(spark, root).stg_events)


def heavy_hitter_visitors(spark: SparkSession, root: str) -> DataFrame:
    return traffic.heavy_hitter_visitors(Warehouse(spark, root).stg_events)


def session_paths(spark: SparkSession, root: str) -> DataFrame:
    return traffic.session_paths(Warehouse(spark, root).fct_events)


# baskets
def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return baskets.products_bought_together(w.fct_orders, w.dim_products)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return baskets.abandoned_carts(w.fct_events, w.dim_customers, w.dim_products)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return baskets.product_demand_forecast(w.fct_orders, w.dim_products)


# messy feeds from clean tables
def inject_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.missing_customer_values(Warehouse(spark, root).table("customer"))


def inject_date_formats(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.order_time_texts(Warehouse(spark, root).table("orders"))


def inject_spelling_noise(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.misspelled_event_types(Warehouse(spark, root).table("events"))


def inject_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.duplicated_orders(Warehouse(spark, root).table("orders"))


def inject_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.colliding_customer_ids(Warehouse(spark, root).table("customer"))


def inject_bad_values(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return messy_feeds.order_lines_with_bad_values(w.table("lineitem"), w.table("orders"))


def inject_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return messy_feeds.malformed_event_lines(Warehouse(spark, root).table("events"))


def nest_order_items(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return messy_feeds.order_feed_from_lines(w.table("orders"), w.table("lineitem"))


# publishing
def export_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the daily KPI mart as a ``;`` file and return the file's lines."""
    w = Warehouse(spark, root)
    folder = f"{new_work_dir(spark, 'export')}/mart_kpi_daily_csv"
    return publishing.export_mart_csv(spark, w.mart_kpi_daily, folder)


REBUILD_FROM = dt.date(2025, 11, 1)
REBUILD_TO = dt.date(2025, 11, 30)


def rebuild_kpi_days(spark: SparkSession, root: str) -> DataFrame:
    """Store the KPI mart, then rebuild November 2025 in place."""
    w = Warehouse(spark, root)
    path = f"{new_work_dir(spark, 'kpi')}/mart_kpi_daily"
    publishing.write_partitioned_mart(w.mart_kpi_daily, path)
    return publishing.rebuild_kpi_days(spark, w.fct_orders, path, REBUILD_FROM, REBUILD_TO)


# incremental maintenance
def merge_customer_deliveries(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the deliveries that a stored customer table (a new one by default) lacks."""
    records = Warehouse(spark, root).customer_records
    return incremental.merge_customer_deliveries(spark, records, table or new_work_dir(spark, "customers-current"))


def merge_order_status_updates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the deliveries that a stored order status table (a new one by default) lacks."""
    records = Warehouse(spark, root).order_records
    return incremental.merge_order_status_updates(spark, records, table or new_work_dir(spark, "order-status"))


def incremental_fct_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the deliveries that a stored order-line fact (a new one by default) lacks."""
    w, table = Warehouse(spark, root), table or new_work_dir(spark, "fct-orders-incremental")
    return incremental.incremental_fct_orders(spark, w.customer_records, w.product_records, w.order_records, table)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each order date's revenue changed with later deliveries."""
    w = Warehouse(spark, root)
    return incremental.revenue_restatements(w.order_records, w.stg_customers, w.stg_products)


# revenue by cause, page and place
def _landing_warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    """A warehouse that stores each model once, for jobs that read one several times."""
    return Warehouse(spark, root, land_dir=new_work_dir(spark, purpose))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    w = _landing_warehouse(spark, root, "revenue-bridge")
    return revenue.revenue_bridge(w.order_records, w.stg_orders, w.dim_customers, w.dim_products)


def revenue_by_landing_page(spark: SparkSession, root: str) -> DataFrame:
    w = _landing_warehouse(spark, root, "landing-pages")
    return revenue.revenue_by_landing_page(w.fct_orders, revenue.visits(w.fct_events))


def revenue_by_city_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    w = _landing_warehouse(spark, root, "city-revenue")
    history = customers.customer_history(w.customer_records)
    return revenue.revenue_by_city_at_purchase(w.fct_orders, w.dim_customers, history)


# feed quality and privacy
def profile_feeds(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feed_profile.profile_feeds(w.feed_records(), w.good_lines)


def conflicting_ids(spark: SparkSession, root: str) -> DataFrame:
    w = _landing_warehouse(spark, root, "conflicting-ids")
    return feed_profile.conflicting_ids(w.customer_records, w.product_records, w.stg_customers, w.stg_products, w.fct_orders)


def erase_customers(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    to_erase: Callable[[Column], Column] = lambda customer_id: customer_id % 100 == 42,
) -> DataFrame:
    """Write the feeds without the personal data of the customers chosen to a folder, a new one by default."""
    prepare_session(spark)
    return erasure.erase_customers(spark, root, target or new_work_dir(spark, "erased"), to_erase)


# customers and models
def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    w = _landing_warehouse(spark, root, "segments")
    return segments.customer_segments(segments.buyer_totals(w.fct_orders, w.dim_customers))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return customers.identity_clusters(Warehouse(spark, root).customer_records)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_history(Warehouse(spark, root).customer_records)


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return predictive.churn_risk_model(w.fct_orders, w.dim_customers)


def session_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    return predictive.session_purchase_model(Warehouse(spark, root).fct_events)
