"""Feed reports, checks and traffic figures against hand-worked rows. All of them are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from shopmetrics import jobs
from shopmetrics.plans import marts, messy_feeds, quality_suite
from shopmetrics.plans.staging import parse_click_lines
from tests import fixtures

UTC = dt.timezone.utc
JANUARY, FEBRUARY = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return fixtures.write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_load_audit_counts_every_record(spark, root):
    assert rows(jobs.load_audit(spark, root)) == {("customers", 6, 0), ("products", 3, 0), ("orders", 10, 0), ("events", 14, 3)}


def test_source_freshness(spark, root):
    ages = {r.feed: r.age_hours for r in jobs.source_freshness(spark, root).collect()}
    assert ages == {"customers": 10174.0, "products": 10174.0, "orders": 10150.0, "events": 10150.0}


def test_malformed_event_lines(spark):
    at = dt.datetime(2025, 1, 1, 10, tzinfo=UTC)
    events = spark.createDataFrame([(i, at, None) for i in (0, 500, 1000, 1500, 7)], "event_id bigint, ts timestamp, page string")
    assert {r.event_id: r.line for r in messy_feeds.malformed_event_lines(events).collect()} == {
        0: '{"event_id": "evt_broken", "customer_id": ',
        500: "not json at all {{{",
        1000: "",
        1500: '{"event_id": 123, "customer_id": "oops"}',
        7: '{"event_id":7,"ts":"2025-01-01T10:00:00.000000","page":null}',
    }


def test_repeated_keys_and_orphans_are_listed(spark, root):
    # Two customers used session s3.
    assert ("fct_funnel", "session_id", "s3", 2) in rows(jobs.check_unique_keys(spark, root))
    orphans = rows(jobs.check_relationships(spark, root))
    assert any("4" in map(str, row) for row in orphans)  # customer 4 has no readable signup time


def test_order_line_grain_counts_null_keys(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, None), (None, None)], "order_id bigint, line_no bigint")
    assert rows(quality_suite.order_line_grain_report(lines)) == {(1, 1, 2), (None, None, 2)}


def test_cohorts_by_country(spark, root):
    found = rows(jobs.cohort_retention_by_country(spark, root))
    assert found == {
        ("DE", JANUARY, 0, 1, 1, Decimal(1)),
        ("DE", JANUARY, 1, 1, 1, Decimal(1)),
        ("AT", JANUARY, 0, 1, 1, Decimal(1)),
        ("AT", JANUARY, 3, 1, 1, Decimal(1)),
        ("CH", FEBRUARY, 0, 1, 1, Decimal(1)),
    }


def test_lines_without_a_time_are_activity_in_an_unknown_month(spark):
    at = dt.datetime(2025, 1, 9, tzinfo=UTC)
    lines = [("a", at), ("a", None), ("a", None), ("b", at), ("c", None)]
    fact = spark.createDataFrame([(c, t, Decimal(5)) for c, t in lines], "customer_sk string, ordered_at timestamp, revenue decimal(20,2)")
    assert rows(marts.mart_cohort_retention(fact)) == {
        (JANUARY, 0, 2, 2, Decimal(1)),
        (JANUARY, None, 1, 2, Decimal("0.5")),
        (None, None, 1, None, None),  # a customer without any time is in no cohort, so there is no size
    }
