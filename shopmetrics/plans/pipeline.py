"""The daily run: load, build, check, and publish only what passes.

Raw snapshots are written first. Staging models, dimensions, facts and marts
are then written to a folder of their run. The 45-check suite reads them, each
failed check's rows are saved, and a model is published only when neither it nor
anything it is built from has an error-level failure. Publishing switches a
small pointer file and a name in the catalog to the run's folder, so a failed
model leaves its previous version readable.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.plans import catalog, marts, quality_suite, staging, star
from shopmetrics.plans.loading import DEFAULT_LOADED_AT, load_snapshot, raw_path
from shopmetrics.session import prepare_session, run_concurrently
from shopmetrics.sources import fs
from shopmetrics.sources.feeds import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from shopmetrics.sources.raw import unpack_records

STAGING = ("stg_customers", "stg_products", "stg_orders", "stg_events")
MARTS = (
    "dim_customers",
    "dim_products",
    "fct_orders",
    "fct_events",
    "fct_funnel",
    "mart_kpi_daily",
    "mart_cohort_retention",
    "mart_funnel_conversion",
)
BUILT_FROM = {
    "stg_customers": (),
    "stg_products": (),
    "stg_orders": (),
    "stg_events": (),
    "dim_customers": ("stg_customers", "stg_orders"),
    "dim_products": ("stg_products",),
    "fct_orders": ("stg_orders", "dim_customers", "dim_products"),
    "fct_events": ("stg_events", "dim_customers", "dim_products"),
    "fct_funnel": ("fct_events",),
    "mart_kpi_daily": ("fct_orders",),
    "mart_cohort_retention": ("fct_orders",),
    "mart_funnel_conversion": ("fct_funnel",),
}
REPORT_SCHEMA = "table_name string, row_count bigint, error_failures bigint, published boolean"


class PipelineFailure(RuntimeError):
    """A check failed at error level, or a mart is empty or has only NULL keys."""


def _upstream(table: str) -> set[str]:
    out: set[str] = set()
    for parent in BUILT_FROM[table]:
        out |= {parent} | _upstream(parent)
    return out


def build_waves(names: tuple[str, ...] = MARTS) -> list[list[str]]:
    """``names`` in waves: every table comes after the tables it is built from,
    and the tables of one wave are independent, so they are built side by side."""
    done = set(STAGING)
    todo = list(names)
    waves: list[list[str]] = []
    while todo:
        wave = [n for n in todo if set(BUILT_FROM[n]) <= done]
        if not wave:
            raise ValueError(f"circular build order among {todo}")
        waves.append(wave)
        done |= set(wave)
        todo = [n for n in todo if n not in done]
    return waves


def layer_of(table: str) -> tuple[str, str]:
    """The namespace a model is published in, and whether as a view or a table."""
    return ("staging", "view") if table in STAGING else ("marts", "table")


def _pointer(warehouse: str, table: str) -> str:
    return f"{warehouse}/published/{layer_of(table)[0]}/{table}"


def publish(spark: SparkSession, warehouse: str, table: str, version_path: str) -> None:
    """Point a model's published version, and its name in the catalog, at one run's folder."""
    fs.write_text(spark, _pointer(warehouse, table), version_path)
    namespace, kind = layer_of(table)
    catalog.publish_name(spark, namespace, table, version_path, kind)


def read_published(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The published version of a model (of the last run in which it passed), also for sessions with a catalog of their own."""
    current = fs.read_text(spark, _pointer(warehouse, table))
    if current is None:
        raise FileNotFoundError(f"{table} has never been published")
    return spark.read.parquet(current.strip())


def staging_from_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The four staging models read back from the raw snapshot."""
    customers = unpack_records(spark.read.parquet(raw_path(raw_root, CUSTOMERS)), CUSTOMERS, ("source_file", "delivered_at"))
    products = unpack_records(spark.read.parquet(raw_path(raw_root, PRODUCTS)), PRODUCTS, ("source_file", "delivered_at"))
    orders = unpack_records(spark.read.parquet(raw_path(raw_root, ORDERS)), ORDERS, ("source_file", "delivered_at"))
    events_raw = spark.read.parquet(raw_path(raw_root, EVENTS))
    good = events_raw.select("source_file", "line_no", "received_at", F.parse_json("payload").alias("payload"))
    return {
        "stg_customers": staging.stg_customers(customers),
        "stg_products": staging.stg_products(products),
        "stg_orders": staging.stg_orders(orders),
        "stg_events": staging.stg_events(good),
    }


def _build_marts(t: dict[str, DataFrame], name: str) -> DataFrame:
    if name == "dim_customers":
        return star.dim_customers(t["stg_customers"], t["stg_orders"])
    if name == "dim_products":
        return star.dim_products(t["stg_products"])
    if name == "fct_orders":
        return star.fct_orders(t["stg_orders"], t["dim_customers"], t["dim_products"])
    if name == "fct_events":
        return star.fct_events(t["stg_events"], t["dim_customers"], t["dim_products"])
    if name == "fct_funnel":
        return marts.fct_funnel(t["fct_events"])
    if name == "mart_kpi_daily":
        return marts.mart_kpi_daily(t["fct_orders"])
    if name == "mart_cohort_retention":
        return marts.mart_cohort_retention(t["fct_orders"])
    if name == "mart_funnel_conversion":
        return marts.mart_funnel_conversion(t["fct_funnel"])
    raise KeyError(name)


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", name)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]


def build_models(spark: SparkSession, raw_root: str, run_path: str) -> dict[str, DataFrame]:
    """Write all twelve models, built from the raw tables, below ``run_path``; return them as stored."""
    tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{run_path}/{name}")

    staged = staging_from_raw(spark, raw_root)
    for wave in [list(STAGING), *build_waves()]:
        built = {name: staged[name] if name in staged else _build_marts(tables, name) for name in wave}
        run_concurrently([lambda n=n: write(n, built[n]) for n in wave])
        tables |= {name: spark.read.parquet(f"{run_path}/{name}") for name in wave}
    return tables


def save_violations(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Run the check suite, and save the rows that each check objects to.

    A check without any gets an empty table, so rows of an earlier run don't
    stay. Returns the number of failed error-level checks per model.
    """
    report = {row["check_name"]: row for row in quality_suite.run_suite(tables).collect()}  # one row per check
    saves = []
    for check in quality_suite.DEFAULT_SUITE:
        bad = quality_suite.violations(check, tables)
        bad = bad if report[check.name]["failures"] else spark.createDataFrame([], bad.schema)
        saves.append(lambda n=check.name, b=bad: b.write.mode("overwrite").parquet(f"{folder}/{_safe(n)}"))
    run_concurrently(saves)
    errors = dict.fromkeys(BUILT_FROM, 0)
    for row in report.values():
        errors[row["table_name"]] += row["status"] == "error"
    return errors


def build_and_publish(
    spark: SparkSession, warehouse: str, gate: bool = True, run_id: str | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build all models from the raw tables, check them and publish what passes.

    Returns a report row per model (its rows, its error-level checks with
    violations, and whether it was published: always, with ``gate=False``) and
    the models of this run.
    """
    run_path = f"{warehouse}/builds/{run_id or new_run_id()}"
    tables = build_models(spark, f"{warehouse}/raw", run_path)
    errors = save_violations(spark, tables, f"{warehouse}/test_failures")
    names = (*STAGING, *MARTS)
    counts = run_concurrently([lambda n=n: tables[n].count() for n in names])
    rows = []
    for name, count in zip(names, counts):
        ok = not gate or all(errors[t] == 0 for t in {name} | _upstream(name))
        if ok:
            publish(spark, warehouse, name, f"{run_path}/{name}")
        rows.append((name, count, errors[name], ok))
    return spark.createDataFrame(rows, REPORT_SCHEMA), tables


def require_healthy_marts(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`PipelineFailure` when a mart is empty or has only NULL keys."""
    health = quality_suite.health_report(tables).collect()  # one row per mart
    if unhealthy := [row["table_name"] for row in health if not row["healthy"]]:
        raise PipelineFailure(f"unhealthy marts: {', '.join(unhealthy)}")


def daily_refresh(
    spark: SparkSession,
    feeds_root: str,
    warehouse: str,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    gate: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Run the whole build once; see :func:`build_and_publish` for the report.

    Fails after publishing when a mart is empty or has only NULL keys.
    """
    prepare_session(spark)
    run_id = run_id or new_run_id()
    load_snapshot(spark, feeds_root, f"{warehouse}/raw", f"{warehouse}/dead_letters", loaded_at, run_id)
    report, tables = build_and_publish(spark, warehouse, gate, run_id)
    require_healthy_marts(tables)
    return report


def publish_warehouse_tables(spark: SparkSession, feeds_root: str, warehouse: str) -> DataFrame:
    """Build all models and publish them under their names, unchecked; report the filled rows of each column."""
    prepare_session(spark)
    run_id = new_run_id()
    load_snapshot(spark, feeds_root, f"{warehouse}/raw", f"{warehouse}/dead_letters", run_id=run_id)
    run_path = f"{warehouse}/builds/{run_id}"
    for name in build_models(spark, f"{warehouse}/raw", run_path):
        publish(spark, warehouse, name, f"{run_path}/{name}")
    return catalog.filled_rows_report(spark, {name: layer_of(name) for name in BUILT_FROM})
