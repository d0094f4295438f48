"""Revenue reports, segments, feed profiles and erasure against hand-worked rows. All of them are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.plans import erasure
from shopmetrics.plans.staging import stg_orders
from shopmetrics.session import new_work_dir
from tests import fixtures

UTC = dt.timezone.utc


def day(n, hour=0):
    return dt.datetime(2025, 3, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def sales(spark, *rows):
    """Fact lines of (customer, order, time, revenue)."""
    rows = [(c, o, at, Decimal(r)) for c, o, at, r in rows]
    return spark.createDataFrame(rows, "customer_sk string, order_id bigint, ordered_at timestamp, revenue decimal(20,2)")


def test_conflicting_ids(spark, tmp_path):
    found = jobs.conflicting_ids(spark, fixtures.write_shop(spark, str(tmp_path))).collect()
    assert {tuple(r)[:5] for r in found} == {
        ("customer", 2, "Ben Berg", 1, False),
        ("customer", 2, "Zed Berg", 1, True),
        ("product", 10, "Desk", 1, True),
        ("product", 10, "Lamp", 1, False),
    }
    revenues = {r.entity: r.revenue_at_stake for r in found}
    assert revenues == {"customer": Decimal("22.00"), "product": Decimal("54.50")}


def test_erased_customers_leave_figures_as_they_are(spark, tmp_path):
    root, target = fixtures.write_shop(spark, str(tmp_path / "shop")), str(tmp_path / "erased")
    report = jobs.erase_customers(spark, root, target, lambda customer: customer.isin(2, 3, 500))
    assert {tuple(r) for r in report.collect()} == {("customers", 6, 3, 0), ("orders", 10, 5, 0), ("events", 17, 6, 0)}
    assert [p.name for p in (tmp_path / "erased").iterdir() if p.name.startswith("_")] == []

    before, after = jobs.Warehouse(spark, root), jobs.Warehouse(spark, target)
    lines = {r.line_no: r.line for r in before.click_lines.collect()}
    for line_no, line in ((r.line_no, r.line) for r in after.click_lines.collect()):
        if '"customer_id":2' in lines[line_no] or '"customer_id":3' in lines[line_no]:
            old, new = json.loads(lines[line_no]), json.loads(line)
            assert old.pop("customer_id") != new.pop("customer_id") and old == new
        else:
            assert line == lines[line_no]
    blanked = after.customer_records.where("full_name IS NULL AND email IS NULL AND phone IS NULL AND city IS NULL")
    assert blanked.count() == 3 and blanked.select("customer_id").distinct().count() == 2
    product_feed = before.product_records
    product_feed.write.parquet(f"{target}/product_feed.parquet")
    for mart in ("mart_kpi_daily", "mart_cohort_retention", "mart_funnel_conversion"):
        assert sorted(map(str, getattr(before, mart).collect())) == sorted(map(str, getattr(after, mart).collect()))


def test_replacement_ids_are_drawn_until_all_are_allowed(spark):
    # Half of all numbers are to be erased themselves, so many customers need several draws.
    def to_erase(customer):
        return customer % 2 == 0

    owners = spark.range(1, 41).select(F.col("id").cast("int").alias("_owner"))
    given = erasure._replacements(spark, owners, to_erase, new_work_dir(spark, "replacements")).collect()
    assert sorted(row["_owner"] for row in given) == [i for i in range(1, 41) if i % 2 == 0]
    assert all(row["_new"] % 2 == 1 for row in given) and len({row["_new"] for row in given}) == 20
