"""The shop's models built lazily from one folder of feed tables.

``Warehouse(spark, root)`` exposes every staging model, dimension, fact and
mart as a DataFrame. Nothing runs until an action; models shared by several
outputs are planned once per DataFrame and Spark reuses identical exchanges.

Jobs that read many models at once (the check suite) pass ``land_dir``: the
staging models, dimensions and facts are then written once as Parquet under
that folder and read back, so each downstream branch scans only the columns it
needs instead of re-parsing the raw feeds, and a lost executor recomputes from
those files rather than from the feeds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.plans import marts, staging, star
from shopmetrics.session import prepare_session, run_concurrently
from shopmetrics.sources.feeds import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, read_feed, read_table


# The models written out when a warehouse has a landing folder, in waves:
# each model is built only from models of earlier waves.
LANDED_WAVES = (
    ("stg_customers", "stg_products", "stg_orders", "stg_events"),
    ("dim_customers", "dim_products"),
    ("fct_orders", "fct_events"),
    ("fct_funnel",),
)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, land_dir: str | None = None):
        self.spark = prepare_session(spark)
        self.root = root
        self.land_dir = land_dir

    def _land(self, name: str, df: DataFrame) -> DataFrame:
        if self.land_dir is None:
            return df
        path = f"{self.land_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def land_models(self) -> None:
        """Land the staging models, dimensions and facts now, in waves.

        The models of one wave are built only from earlier waves, so each
        wave's writes run side by side.
        """
        for wave in LANDED_WAVES:
            run_concurrently([lambda n=n: getattr(self, n) for n in wave])

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # feeds
    @cached_property
    def customer_records(self) -> DataFrame:
        return read_feed(self.spark, self.root, CUSTOMERS)

    @cached_property
    def product_records(self) -> DataFrame:
        return read_feed(self.spark, self.root, PRODUCTS)

    @cached_property
    def order_records(self) -> DataFrame:
        return read_feed(self.spark, self.root, ORDERS)

    @cached_property
    def click_lines(self) -> DataFrame:
        return read_feed(self.spark, self.root, EVENTS)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return staging.parse_click_lines(self.click_lines)

    @cached_property
    def good_lines(self) -> DataFrame:
        return self.parsed_lines.where(F.col("payload").isNotNull())

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._land("stg_customers", staging.stg_customers(self.customer_records))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._land("stg_products", staging.stg_products(self.product_records))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._land("stg_orders", staging.stg_orders(self.order_records))

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._land("stg_events", staging.stg_events(self.good_lines))

    @cached_property
    def staging_rejects(self) -> DataFrame:
        return staging.staging_rejects(
            self.customer_records, self.product_records, self.order_records, self.good_lines
        )

    # star
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._land("dim_customers", star.dim_customers(self.stg_customers, self.stg_orders))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._land("dim_products", star.dim_products(self.stg_products))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._land("fct_orders", star.fct_orders(self.stg_orders, self.dim_customers, self.dim_products))

    @cached_property
    def fct_events(self) -> DataFrame:
        return self._land("fct_events", star.fct_events(self.stg_events, self.dim_customers, self.dim_products))

    @cached_property
    def fct_funnel(self) -> DataFrame:
        return self._land("fct_funnel", marts.fct_funnel(self.fct_events))

    # marts
    @cached_property
    def mart_kpi_daily(self) -> DataFrame:
        return marts.mart_kpi_daily(self.fct_orders)

    @cached_property
    def mart_cohort_retention(self) -> DataFrame:
        return marts.mart_cohort_retention(self.fct_orders)

    @cached_property
    def mart_funnel_conversion(self) -> DataFrame:
        return marts.mart_funnel_conversion(self.fct_funnel)

    # feed-level reports
    def feed_records(self) -> dict[str, DataFrame]:
        return {
            CUSTOMERS.name: self.customer_records,
            PRODUCTS.name: self.product_records,
            ORDERS.name: self.order_records,
        }

    def models(self) -> Mapping[str, DataFrame]:
        """All twelve models by name, each built (and landed) on first access."""
        names = (
            "stg_customers",
            "stg_products",
            "stg_orders",
            "stg_events",
            "dim_customers",
            "dim_products",
            "fct_orders",
            "fct_events",
            "fct_funnel",
            "mart_kpi_daily",
            "mart_cohort_retention",
            "mart_funnel_conversion",
        )
        return _Models(self, names)


class _Models(Mapping):
    """A read-only view of a warehouse's models that builds each one on first use."""

    def __init__(self, warehouse: Warehouse, names: tuple[str, ...]):
        self._warehouse = warehouse
        self._names = names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return getattr(self._warehouse, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
