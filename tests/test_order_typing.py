"""Typing of order items: their text is parsed once per order. The orders are made up for the test."""

from pyspark.sql import functions as F

from shopmetrics.plans import staging
from tests import fixtures


def test_items_are_parsed_once(spark, capsys):
    staging.order_lines(staging.parse_order_headers(fixtures.order_feed(spark).repartition(2))).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1


def test_fields_of_items(spark):
    texts = [
        '[{"product_id": 3, "quantity": "2", "unit_price": 1.50, "note": [1]}, {"quantity": null}]',
        "[]",
        "[null]",
        '[{"product_id": 3}, 4]',
        '{"product_id": 3}',
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, items string")
    found = rows.select("n", staging._item_texts(F.col("items")).alias("items")).orderBy("n").collect()
    assert [r["items"] and [tuple(item) for item in r["items"]] for r in found] == [
        [("3", "2", "1.5"), (None, None, None)],
        [],
        None,
        None,
        None,
        None,
    ]
