"""A small hand-made shop: every row exercises a cleaning or modelling rule.

All names, addresses and events are made up for the tests. Expected values
were worked out by hand from the rules the models implement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
DAY1 = dt.datetime(2025, 1, 1, 2, 0, tzinfo=UTC)
DAY2 = dt.datetime(2025, 1, 2, 2, 0, tzinfo=UTC)

CUSTOMERS = [
    ("1", "Ada Alt", "ADA@EXAMPLE.COM", None, "BADEN-BADEN", "de", "2025-01-01T00:00:00"),
    ("2", "Ben Berg", "ben@example.com", "030 1", "Wien", "AT", "02/01/2025 08:30"),
    ("2", "Zed Berg", "zed@example.com", "030 2", " GRAZ ", "AT", "1735689600"),
    ("3", "Cy Celle", None, "030 3", "Bern", "CH", "2025-01-03T00:00:00"),
    ("4", "Di Dorn", "di@example.com", "030 4", "Lyon", "FR", "soon"),
    ("5", "Eli Eck", "eli@example.com", "030 5", "Delft", "NL", "2025-01-05T00:00:00"),
]

PRODUCTS = [
    ("10", "Lamp", "Toys", "19.99", "Acme"),
    ("10", "Desk", None, "0.0", "Acme"),
    ("11", "Ball", "Sports", "-5.00", " Bolt"),
]


def _items(*lines: tuple[int, int, str]) -> str:
    return "[" + ",".join(f'{{"product_id":{p},"quantity":{q},"unit_price":{u}}}' for p, q, u in lines) + "]"


ORDERS = [
    ("100", "1", "2025-01-10T12:00:00", "completed", _items((10, 2, "10.00"), (11, 1, "5.01")), "25.01", None),
    ("100", "1", "2025-01-10T12:00:00", "completed", _items((10, 2, "10.00"), (11, 1, "5.01")), "25.01", None),
    ("101", "2", "10/01/2025 18:45", "completed", _items((11, 1, "10.00"), (10, -1, "10.00")), "0", None),
    ("102", "1", "1738573200", " Completed ", _items((10, 3, "7.50"), (99, 1, "4.00")), "26.50", None),
    ("103", "3", "2025-01-20T09:00:00", "cancelled", _items((10, 1, "8.00")), "8.00", None),
    ("104", "3", "2025-02-03T20:00:00", "completed", _items((11, 1, "1.005")), "1.01", None),
    ("105", "5", "2025-02-04T09:00:00", "test", _items((10, 1, "1.00")), "1.00", None),
    ("106", "4", "2025-02-05T09:00:00", "completed", _items((10, 1, "9.00")), "9.00", None),
    ("107", "2", "2025-04-01T00:00:00", "completed", _items((10, 1, "12.00")), "12.00", None),
    ("108", "2", "2025-04-02T00:00:00", "completed", "[]", "0", None),
]


def _event(eid: str, cust: int, sess: str, etype: str, prod: int | None, created: str) -> str:
    p = "null" if prod is None else str(prod)
    return (
        f'{{"event_id":"{eid}","customer_id":{cust},"session_id":"{sess}",'
        f'"event_type":"{etype}","product_id":{p},"created_at":"{created}"}}'
    )


CLICK_LINES = [
    _event("e1", 1, "s1", "Page_View", None, "2025-03-01T10:00:00"),
    _event("e1", 1, "s1", "page_view", None, "2025-03-01T11:00:00"),
    _event("e2", 1, "s1", "addtocart", 10, "1740823500"),
    _event("e3", 1, "s1", "  CHECKOUT ", 10, "2025-03-01T10:05:03"),
    _event("e4", 1, "s1", "purchase", 10, "01/03/2025 10:20"),
    _event("e5", 2, "s2", "pageview", 99, "2025-03-01T12:00:00"),
    _event("e6", 2, "s2", "add_to_cart", 11, "2025-03-01T11:58:00"),
    _event("e7", 3, "s3", "page_view", 11, "2025-03-01T13:00:00"),
    _event("e8", 3, "s3", "purchase", 11, "2025-03-01T13:10:00"),
    _event("e9", 1, "s3", "page_view", 11, "2025-03-01T14:00:00"),
    _event("e10", 2, "s4", "purchase", 10, "2025-03-01T15:00:00"),
    _event("e11", 2, "s4", "Wishlist", 10, "2025-03-01T15:01:00"),
    _event("e12", 4, "s5", "page_view", 10, "2025-03-01T16:00:00"),
    '{"event_id":"e13","customer_id":',
    "",
    "plain text",
    '{"event_id":14,"customer_id":"x"}',
]


def customer_feed(spark: SparkSession) -> DataFrame:
    rows = [(*r, "customers/2025-01-01/shop-00.csv", DAY1) for r in CUSTOMERS]
    schema = (
        "customer_id string, full_name string, email string, phone string, city string, country string, "
        "signup_date string, source_file string, delivered_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def product_feed(spark: SparkSession) -> DataFrame:
    rows = [(*r, "products/2025-01-01/catalog.csv", DAY1) for r in PRODUCTS]
    schema = (
        "product_id string, product_name string, category string, price string, supplier string, "
        "source_file string, delivered_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def order_feed(spark: SparkSession) -> DataFrame:
    rows = [(*r, "orders/2025-01-02/shop-00.csv", DAY2) for r in ORDERS]
    schema = (
        "order_id string, customer_id string, created_at string, status string, items string, "
        "total_amount string, discount_code string, source_file string, delivered_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def click_lines(spark: SparkSession) -> DataFrame:
    rows = [("clicks/2025-03-02/node-00.jsonl", i + 1, line, DAY2) for i, line in enumerate(CLICK_LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at timestamp")


def write_shop(spark: SparkSession, root: str) -> str:
    """Write the four feeds as Parquet tables under ``root``."""
    for name, build in (
        ("customer_feed", customer_feed),
        ("product_feed", product_feed),
        ("order_feed", order_feed),
        ("click_lines", click_lines),
    ):
        build(spark).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
