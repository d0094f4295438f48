"""The daily run as a program, and the names it publishes. The shop is made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from shopmetrics import daily_run
from shopmetrics.plans import pipeline
from shopmetrics.session import new_work_dir
from tests import fixtures


@pytest.fixture
def shop(spark):
    """The shop's feeds without the orders and events that break a rule."""
    root = new_work_dir(spark, "clean-shop")
    fixtures.customer_feed(spark).write.parquet(f"{root}/customer_feed.parquet")
    fixtures.product_feed(spark).write.parquet(f"{root}/product_feed.parquet")
    orders = fixtures.order_feed(spark).where(F.col("order_id").isin("100", "103", "104", "107"))
    orders.write.parquet(f"{root}/order_feed.parquet")
    lines = fixtures.click_lines(spark).where(F.col("line").contains('"s1"'))
    lines.write.parquet(f"{root}/click_lines.parquet")
    return root


def run(root, warehouse, capsys):
    capsys.readouterr()
    code = daily_run.main([root, warehouse])
    return code, [json.loads(line)[2] for line in capsys.readouterr().out.splitlines() if line.startswith("[")]


def revenue(session):
    return {row.order_date.isoformat(): float(row.revenue) for row in session.table("marts.mart_kpi_daily").collect()}


def test_a_bad_day_exits_with_an_error_and_keeps_the_good_tables(spark, shop, capsys):
    warehouse = new_work_dir(spark, "warehouse")
    assert run(shop, warehouse, capsys) == (0, ["success"] * 3)
    good = {"2025-01-10": 25.01, "2025-02-03": 1.01, "2025-04-01": 12.0}
    assert revenue(spark.newSession()) == good
    assert spark.catalog.getTable("staging.stg_orders").tableType == "VIEW"

    # Next day an order of an unknown customer arrives.
    unknown = fixtures.order_feed(spark).where("order_id = '106'")
    unknown.write.mode("append").parquet(f"{shop}/order_feed.parquet")
    assert run(shop, warehouse, capsys) == (1, ["success", "failed", "not_run"])
    assert revenue(spark.newSession()) == good
    assert spark.table("staging.stg_orders").where("order_id = 106").isEmpty()
    assert pipeline.read_published(spark, warehouse, "mart_kpi_daily").count() == 3
    saved = spark.read.parquet(f"{warehouse}/test_failures/relationship_stg_orders.customer_id").collect()
    assert [row.value for row in saved] == [4]

    # Once the order is gone, so are its saved rows.
    shop_orders = spark.read.parquet(f"{shop}/order_feed.parquet").where("order_id <> '106'").checkpoint()
    shop_orders.write.mode("overwrite").parquet(f"{shop}/order_feed.parquet")
    assert run(shop, warehouse, capsys)[0] == 0
    assert spark.read.parquet(f"{warehouse}/test_failures/relationship_stg_orders.customer_id").isEmpty()


def test_the_program_reports_its_steps(spark, shop):
    warehouse = new_work_dir(spark, "warehouse")
    rows = daily_run.start_program(spark, shop, warehouse).collect()
    assert [tuple(row) for row in rows] == [
        (1, "load_raw", "success", True),
        (2, "build", "success", True),
        (3, "health_check", "success", True),
    ]
    # It ran in this Spark application, so the tables that it published are in this catalog.
    stored = spark.table("marts.mart_kpi_daily").inputFiles()
    assert stored and all(warehouse.rsplit("/", 1)[1] in file for file in stored)


def test_unhealthy_marts_fail(spark):
    keys = {"mart_kpi_daily": "order_date", "mart_cohort_retention": "cohort_month", "mart_funnel_conversion": "stage_name"}
    tables = {name: spark.sql(f"SELECT 'x' AS {key}") for name, key in keys.items()}
    pipeline.require_healthy_marts(tables)
    for bad in ("SELECT 'x' AS order_date WHERE false", "SELECT string(NULL) AS order_date"):
        with pytest.raises(pipeline.PipelineFailure, match="mart_kpi_daily"):
            pipeline.require_healthy_marts(tables | {"mart_kpi_daily": spark.sql(bad)})
