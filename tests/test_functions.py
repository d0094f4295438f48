"""Column expressions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.functions import (
    canonicalize_enum,
    is_impossible_timestamp,
    line_total,
    minutes_between,
    parse_integer,
    parse_json_strict,
    parse_mixed_timestamp,
    safe_ratio,
    surrogate_key,
    title_case,
)
from shopmetrics.session import prepare_session


def one_col(spark, values, type_name="string"):
    prepare_session(spark)
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_mixed_timestamps(spark):
    cases = {
        "2025-03-01T14:22:05": (dt.datetime(2025, 3, 1, 14, 22, 5), False),
        "2025-03-01 14:22:05.5": (dt.datetime(2025, 3, 1, 14, 22, 5, 500000), False),
        "2025-03-01T14:22:05+02:00": (dt.datetime(2025, 3, 1, 14, 22, 5), False),
        "2025-03-01": (dt.datetime(2025, 3, 1), False),
        "01/03/2025 14:22": (dt.datetime(2025, 3, 1, 14, 22), False),
        "01/03/2025": (dt.datetime(2025, 3, 1), False),
        "01/03/2025 14:22:33": (dt.datetime(2025, 3, 1, 14, 22), False),
        "01/03/2025 14:22:73": (None, True),
        "2025-03-01T14:22:05.1234567": (dt.datetime(2025, 3, 1, 14, 22, 5, 123456), False),
        "1740838925": (dt.datetime(2025, 3, 1, 14, 22, 5), False),
        "31/02/2025 10:00": (None, True),
        "2025-02-30T08:00:00": (None, True),
        "2025-03-01Tnoon": (None, True),
        "99999999999999999999": (None, True),
        " 2025-03-01T14:22:05": (None, False),
        "soon": (None, False),
        "": (None, False),
        None: (None, False),
    }
    df = one_col(spark, list(cases)).select(
        "v", parse_mixed_timestamp("v").alias("t"), is_impossible_timestamp("v").alias("bad")
    )
    got = {r["v"]: (r["t"], r["bad"]) for r in df.collect()}
    assert got == cases


def test_integers(spark):
    cases = {"12": 12, " 7 ": 7, "+3": 3, "-4": -4, "12a": None, "1.5": None, "1e3": None, "": None,
             "99999999999": None, None: None}
    got = {r["v"]: r["i"] for r in one_col(spark, list(cases)).select("v", parse_integer("v").alias("i")).collect()}
    assert got == cases


def test_title_case_starts_words_after_any_separator(spark):
    cases = {"SAINT-MARBRÜCK": "Saint-Marbrück", " lindfeld-am-see ": "Lindfeld-Am-See", "o'neil": "O'Neil",
             "page_view": "Page_View", None: None}
    got = {r["v"]: r["t"] for r in one_col(spark, list(cases)).select("v", title_case("v").alias("t")).collect()}
    assert got == cases


def test_strict_json(spark):
    # Made-up lines for the test, including broken and tricky ones.
    cases = {
        '{"a":1}': '{"a":1}',
        '  {"a": 1}\t': '{"a":1}',
        '{"a":1} x': None,
        '{"a":1}{"b":2}': None,
        '{"a":1, "a":2}': '{"a":2}',
        "[1,2]": "[1,2]",
        "1,2": None,
        "1] x": None,
        '{"a":[1]}} x': None,
        '1,"\\u0000end-of-value\\u0000"] x': None,
        "NaN": None,
        "": None,
        "   ": None,
        '{"event_id": "e1", "customer_id": ': None,
    }
    df = one_col(spark, list(cases)).select("v", F.to_json(parse_json_strict("v")).alias("j"))
    got = {r["v"]: r["j"] for r in df.collect()}
    assert got == cases


def test_money_and_minutes(spark):
    prepare_session(spark)
    df = spark.createDataFrame(
        [(1, "1.005", 3, 2), (3, "7.50", 1, 0), (-1, "10.00", 1, None)],
        "q int, p string, n int, d int",
    ).select(
        line_total("q", F.col("p").cast("decimal(18,4)")).alias("total"),
        safe_ratio("n", "d", 4, "decimal(20,0)").alias("ratio"),
    )
    assert [tuple(r) for r in df.collect()] == [
        (Decimal("1.01"), Decimal("1.5000")),
        (Decimal("22.50"), None),
        (Decimal("-10.00"), None),
    ]
    t = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 10, 0, 3)),
         (dt.datetime(2025, 1, 1, 10, 0, 3), dt.datetime(2025, 1, 1, 10, 0)),
         (dt.datetime(2025, 1, 1, 10, 0), None)],
        "a timestamp, b timestamp",
    ).select(minutes_between("a", "b").alias("m"))
    assert [r["m"] for r in t.collect()] == [Decimal("0.1"), Decimal("-0.1"), None]


def test_keys_and_enums(spark):
    df = one_col(spark, ["1", None]).select(surrogate_key("v").alias("k"))
    keys = [r["k"] for r in df.collect()]
    assert keys[0] == "c4ca4238a0b923820dcc509a6f75849b" and keys[1] is not None
    value, canonical = canonicalize_enum("v")
    out = one_col(spark, ["pageview", "addtocart", "checkout", "wishlist", None]).select(value.alias("e"), canonical.alias("c"))
    assert [tuple(r) for r in out.collect()] == [
        ("page_view", True), ("add_to_cart", True), ("checkout", True), ("wishlist", False), (None, None)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_does_not_depend_on_partitioning(spark, partitions):
    from shopmetrics.plans.staging import stg_customers
    from tests import fixtures

    feed = fixtures.customer_feed(spark).repartition(partitions)
    rows = sorted(tuple(r) for r in stg_customers(feed).collect())
    base = sorted(tuple(r) for r in stg_customers(fixtures.customer_feed(spark)).collect())
    assert rows == base
