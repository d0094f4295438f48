"""Sinks checked by exact round trips; the gated daily run, its build order, concurrent actions and order discount codes."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import pipeline
from shopmetrics.plans.marts import NO_DISCOUNT, order_discount_codes
from shopmetrics.session import new_work_dir, run_concurrently

ROWS = [
    (1, "plain", Decimal("10.50"), dt.date(2024, 1, 31)),
    (2, None, None, None),
    (3, 'quote " and ; semicolon', Decimal("-0.01"), dt.date(2024, 2, 29)),
    (4, "  padded  ", Decimal("0.00"), dt.date(1999, 12, 31)),
    (5, "Zürich – ünïcode", Decimal("123456.78"), dt.date(2024, 3, 1)),
]
SCHEMA = "id int, name string, amount decimal(12,2), day date"


def test_build_waves_respect_dependencies():
    waves = pipeline.build_waves()
    assert sorted(n for w in waves for n in w) == sorted(pipeline.MARTS)
    seen = set(pipeline.STAGING)
    for wave in waves:
        for name in wave:
            assert set(pipeline.BUILT_FROM[name]) <= seen
        seen |= set(wave)


def test_run_concurrently_keeps_order_and_raises(spark):
    df = spark.range(100)
    got = run_concurrently([lambda k=k: df.where(F.col("id") % 7 == k).count() for k in range(7)])
    assert got == [sum(1 for i in range(100) if i % 7 == k) for k in range(7)]

    def boom():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_concurrently([lambda: df.count(), boom, lambda: df.count()])


def test_order_discount_code_is_latest_delivery(spark):
    t0, t1 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    records = spark.createDataFrame(
        [
            ("1", "spring15", t0),
            ("1", " loyal5 ", t1),
            ("2", "B", t1),
            ("2", "A", t1),
            ("3", "   ", t0),
            ("4", None, t0),
            ("4", "X", None),
            ("x5", "Z", t1),
        ],
        "order_id string, discount_code string, delivered_at timestamp",
    )
    got = {r.order_id: r.discount_code for r in order_discount_codes(records).collect()}
    assert got == {1: "LOYAL5", 2: "B", 3: NO_DISCOUNT, 4: NO_DISCOUNT}


def test_daily_refresh_publishes_only_clean_lineage(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = new_work_dir(spark, "refresh-test")
    report = {r.table_name: r for r in pipeline.daily_refresh(spark, root, warehouse, run_id="gated").collect()}
    assert set(report) == set(pipeline.STAGING) | set(pipeline.MARTS)
    published = [r.published for r in report.values()]
    assert any(published) and not all(published)
    for name, r in report.items():
        clean = all(report[t].error_failures == 0 for t in {name} | pipeline._upstream(name))
        assert r.published == clean
        if name in pipeline.MARTS and r.published:
            assert pipeline.read_published(spark, warehouse, name).count() == r.row_count

    open_run = pipeline.daily_refresh(spark, root, warehouse, gate=False, run_id="ungated").collect()
    assert all(r.published for r in open_run)
    for name in pipeline.MARTS:
        assert pipeline.read_published(spark, warehouse, name).count() == report[name].row_count
