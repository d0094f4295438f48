"""The shop's four feeds and the tables they are read from.

Each feed record carries its fields as text plus the file it came in and that
file's arrival time. The three CSV feeds are customers, products and orders;
the clickstream is raw JSON lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str  # feed name used in reports
    table: str  # table the feed is stored in
    fields: tuple[str, ...]  # record fields, all text
    arrival: str  # arrival time column


CUSTOMERS = Feed(
    "customers",
    "customer_feed",
    ("customer_id", "full_name", "email", "phone", "city", "country", "signup_date"),
    "delivered_at",
)
PRODUCTS = Feed(
    "products",
    "product_feed",
    ("product_id", "product_name", "category", "price", "supplier"),
    "delivered_at",
)
ORDERS = Feed(
    "orders",
    "order_feed",
    ("order_id", "customer_id", "created_at", "status", "items", "total_amount", "discount_code"),
    "delivered_at",
)
EVENTS = Feed("events", "click_lines", ("line",), "received_at")

CSV_FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, ORDERS)
ALL_FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, ORDERS, EVENTS)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """A stored feed: its text fields, ``source_file`` and arrival time.

    A feed stored in a few large row groups is parsed by as few tasks. The
    setting ``spark.shopmetrics.parseTasks`` deals its records over that many
    tasks first; unset, no record is moved.
    """
    df = read_table(spark, root, feed.table)
    if tasks := spark.conf.get("spark.shopmetrics.parseTasks", None):
        df = df.repartition(int(tasks))
    if feed is EVENTS:
        return df.select("source_file", "line_no", "line", "received_at")
    return df.select(*feed.fields, "source_file", feed.arrival)


def feed_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in feed.fields])


def read_delimited(spark: SparkSession, path: str, feed: Feed, sep: str = ";", multi_line: bool = False) -> DataFrame:
    """A ``;``-separated CSV feed with a header; every value is text.

    Quoted fields may hold separators and doubled quotes, an empty field is an
    empty text, and no row is rejected. ``source_file`` is the file each record
    came from; ``delivered_at`` is that file's modification time. With
    ``multi_line``, quoted fields may also hold line breaks; each file is then
    read by one task.
    """
    df = (
        spark.read.schema(feed_schema(feed))
        .option("lineSep", "\n")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(
        *[F.coalesce(f, F.lit("")).alias(f) for f in feed.fields],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias(feed.arrival),
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as raw text lines with file, 1-based line number and arrival.

    Files are read split by split, in parallel. A line's number is its position
    within its split plus the number of lines in the file's earlier splits:
    rows of one split are contiguous within a task, so their position follows
    from a per-task row id.
    """
    from pyspark.sql import Window

    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = text.groupBy("source_file", "block_start").agg(
        F.count("*").alias("lines_in_block"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("lines_in_block").over(earlier), F.lit(0)))
    numbered = text.join(blocks, ["source_file", "block_start"])
    return numbered.select(
        "source_file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\\r$", "").alias("line"),
        "received_at",
    )
