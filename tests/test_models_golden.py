"""End to end on the hand-made shop: feeds to staging, star and marts."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shopmetrics.warehouse import Warehouse
from tests import fixtures


@pytest.fixture(scope="module")
def shop(spark):
    root = fixtures.write_shop(spark, tempfile.mkdtemp(prefix="shop-"))
    return Warehouse(spark, root)


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()] if order else [r.asDict() for r in df.collect()]


def test_stg_customers(shop):
    out = {r["customer_id"]: r for r in rows(shop.stg_customers)}
    assert sorted(out) == [1, 2, 3, 5]
    assert out[2]["full_name"] == "Zed Berg" and out[2]["city"] == "Graz"
    assert out[1]["city"] == "Baden-Baden" and out[1]["country"] == "DE" and out[1]["phone"] is None
    assert out[1]["email"] == "ada@example.com"
    assert out[3]["email"] is None
    assert out[2]["signup_at"] == dt.datetime(2025, 1, 1, 0, 0)


def test_stg_products(shop):
    out = {r["product_id"]: r for r in rows(shop.stg_products)}
    assert out[10]["product_name"] == "Desk" and out[10]["category"] == "Unknown"
    assert out[10]["unit_price"] is None
    assert out[11]["unit_price"] == Decimal("-5.0000") and out[11]["supplier"] == "Bolt"


def test_stg_orders(shop):
    out = {(r["order_id"], r["line_no"]): r for r in rows(shop.stg_orders)}
    assert len(out) == 11
    assert not any(k[0] == 108 for k in out)
    assert out[(104, 1)]["line_total"] == Decimal("1.01")
    assert out[(101, 2)]["is_valid_line"] is False
    assert out[(102, 1)]["status"] == "completed"
    assert out[(102, 1)]["ordered_at"] == dt.datetime(2025, 2, 3, 9, 0)
    assert out[(101, 1)]["ordered_at"] == dt.datetime(2025, 1, 10, 18, 45)


def test_stg_events_and_dead_letters(shop):
    assert shop.parsed_lines.count() == 17
    assert shop.good_lines.count() == 14
    out = {r["event_id"]: r for r in rows(shop.stg_events)}
    assert len(out) == 12
    assert out["e1"]["event_at"] == dt.datetime(2025, 3, 1, 10, 0)
    assert out["e11"]["event_type"] == "wishlist" and out["e11"]["is_canonical"] is False
    assert out["e2"]["event_type"] == "add_to_cart" and out["e3"]["event_type"] == "checkout"
    assert "14" not in out


def test_rejects(shop):
    out = rows(shop.staging_rejects)
    reasons = {(r["feed"], r["key_text"], r["reason"]) for r in out}
    assert ("events", "14", "bad integer") in reasons
    assert not any(r["feed"] == "customers" for r in out)  # 'soon' is unrecognised, not impossible


def test_dimensions(shop):
    dim = {r["customer_id"]: r for r in rows(shop.dim_customers)}
    assert len(dim) == 4
    assert dim[3]["first_order_at"] == dt.datetime(2025, 1, 20, 9, 0)
    assert [k for k, r in dim.items() if r["is_registered_only"]] == [5]
    assert dim[1]["customer_sk"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert shop.dim_products.count() == 2


def test_facts(shop):
    fct = rows(shop.fct_orders)
    assert len(fct) == 7
    assert sum(r["revenue"] for r in fct) == Decimal("70.52")
    assert [r["revenue"] for r in fct if r["order_id"] == 103] == [Decimal("0.00")]
    ev = {r["event_id"]: r for r in rows(shop.fct_events)}
    assert len(ev) == 10 and "e11" not in ev and "e12" not in ev
    assert ev["e1"]["product_sk"] is None and ev["e5"]["product_sk"] is None


def test_mart_kpi_daily(shop):
    out = [tuple(r.values()) for r in rows(shop.mart_kpi_daily, "order_date")]
    d = Decimal
    assert out == [
        (dt.date(2025, 1, 10), 2, 2, 4, d("35.01"), d("17.51"), None),
        (dt.date(2025, 2, 3), 2, 2, 4, d("23.51"), d("11.76"), d("-11.50")),
        (dt.date(2025, 4, 1), 1, 1, 1, d("12.00"), d("12.00"), d("-11.51")),
    ]


def test_mart_cohort_retention(shop):
    out = [tuple(r.values()) for r in rows(shop.mart_cohort_retention, "cohort_month", "months_since_first")]
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert out == [
        (jan, 0, 2, 2, Decimal("1.0000")),
        (jan, 1, 1, 2, Decimal("0.5000")),
        (jan, 3, 1, 2, Decimal("0.5000")),
        (feb, 0, 1, 1, Decimal("1.0000")),
    ]


def test_fct_funnel(shop):
    cust = {r["customer_sk"]: r["customer_id"] for r in rows(shop.dim_customers)}
    out = {
        (r["session_id"], cust[r["customer_sk"]]): (
            r["mins_view_to_cart"],
            r["mins_cart_to_checkout"],
            r["mins_checkout_to_purchase"],
        )
        for r in rows(shop.fct_funnel)
    }
    d = Decimal
    assert out == {
        ("s1", 1): (d("5.0"), d("0.1"), d("15.0")),
        ("s2", 2): (d("-2.0"), None, None),
        ("s3", 1): (None, None, None),
        ("s3", 3): (None, None, None),
    }


def test_mart_funnel_conversion(shop):
    out = [tuple(r.values()) for r in rows(shop.mart_funnel_conversion, "stage_order")]
    d = Decimal
    assert out == [
        (1, "page_view", 4, None, None, d("1.0000")),
        (2, "add_to_cart", 2, 4, d("0.5000"), d("0.5000")),
        (3, "checkout", 1, 2, d("0.5000"), d("0.2500")),
        (4, "purchase", 2, 1, d("2.0000"), d("0.5000")),
    ]


def test_empty_funnel_gives_four_zero_rows(shop):
    from shopmetrics.plans.marts import mart_funnel_conversion

    out = rows(mart_funnel_conversion(shop.fct_funnel.limit(0)), "stage_order")
    assert [r["stage_count"] for r in out] == [0, 0, 0, 0]
    assert all(r["overall_conversion_rate"] is None and r["step_conversion_rate"] is None for r in out)
