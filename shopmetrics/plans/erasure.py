"""Erase the personal data of customers from the stored feeds."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions import json_text, parse_integer
from shopmetrics.functions.json import parse_json_strict
from shopmetrics.operators.relational import union_all, with_evaluated_once
from shopmetrics.session import run_concurrently
from shopmetrics.sources import fs
from shopmetrics.sources.feeds import CUSTOMERS, EVENTS, ORDERS, read_feed, table_path

PERSONAL_FIELDS = ("full_name", "email", "phone", "city", "user_agent")


def _with_owner(records: DataFrame, feed) -> DataFrame:
    """The records with ``_owner``, the customer they belong to."""
    if feed is not EVENTS:
        return records.withColumn("_owner", parse_integer("customer_id"))
    lines = with_evaluated_once(records, "_customer", json_text(parse_json_strict("line"), "$.customer_id"))
    return lines.select(*records.columns, parse_integer("_customer").alias("_owner"))


def _replacements(spark: SparkSession, owners: DataFrame, to_erase: Callable[[Column], Column], folder: str) -> DataFrame:
    """Give each erased customer an unused integer: (_owner, _new), stored under ``folder``.

    Numbers come from a hash with a secret key. Those in use, to be erased or
    drawn twice are drawn again. The key is read as data, so that it shows in
    no query plan, and a lost task draws the same numbers again.
    """
    owners.write.parquet(f"{folder}/owners")
    owners = spark.read.parquet(f"{folder}/owners")
    key = spark.createDataFrame([(secrets.token_hex(32),)], "key string").scalar()
    wanted = owners.where(to_erase(F.col("_owner")))
    waiting, given, steps = wanted, None, []
    while not waiting.isEmpty():
        digest = F.sha2(F.concat_ws(":", key, F.lit(str(len(steps))), "_owner"), 256)
        number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").bitwiseAND(0x7FFFFFFF).cast("int")
        drawn = waiting.select("_owner", number.alias("_new")).where(~to_erase(F.col("_new")))
        free = drawn.join(owners.select(F.col("_owner").alias("_new")), "_new", "left_anti")
        if given is not None:
            free = free.join(given, "_new", "left_anti")
        # Spark takes reads of one folder for the same table, even if files were added
        # in between, and would reuse the rows of the first. So each step has its own.
        steps.append(f"{folder}/given-{len(steps)}")
        free.groupBy("_new").agg(F.min("_owner").alias("_owner")).write.parquet(steps[-1])
        given = spark.read.parquet(*steps).select("_owner", "_new")
        waiting = wanted.join(given, "_owner", "left_anti")
    return given if given is not None else waiting.select("_owner", F.col("_owner").alias("_new"))


def _rewritten(records: DataFrame, feed) -> list[Column]:
    """The columns of a feed with personal data blanked where the record has a replacement."""
    erased = F.col("_new").isNotNull()
    new = F.col("_new").cast("string")
    if feed is EVENTS:

        def field(name: Column, value: Column) -> Column:
            number = F.when(F.schema_of_variant(value) == "STRING", F.concat(F.lit('"'), new, F.lit('"'))).otherwise(new)
            return (
                F.when(name == "customer_id", F.parse_json(number))
                .when(name.isin(*PERSONAL_FIELDS), F.parse_json(F.lit("null")))
                .otherwise(value)
            )

        # Only the lines of erased customers are taken apart.
        fields = parse_json_strict("line").try_cast("map<string,variant>")
        changed = {"line": F.to_json(F.transform_values(fields, field))}
    else:
        changed = {"customer_id": new} | {c: F.lit(None).cast("string") for c in PERSONAL_FIELDS}
    return [
        F.when(erased, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in records.columns
    ]


def erase_customers(spark: SparkSession, root: str, target: str, to_erase: Callable[[Column], Column]) -> DataFrame:
    """Write the feeds in ``root`` to ``target`` without the personal data of some customers.

    ``to_erase`` says of a column of ids which are to go. Their records keep
    all figures under a new random id, the same in every feed; so results that
    don't name customers stay as they are. Other records are copied unchanged.
    The table of old and new ids is deleted at the end, also after a failure.
    Reports, per rewritten feed: its records, those erased, and those that
    still belong to a customer who was to go.
    """
    feeds = (CUSTOMERS, ORDERS, EVENTS)
    owned = {feed: _with_owner(read_feed(spark, root, feed), feed) for feed in feeds}
    owners = union_all([df.select("_owner") for df in owned.values()]).where(F.col("_owner").isNotNull()).distinct()
    links = f"{target}/_links-{uuid.uuid4().hex}"

    def rewrite(feed, given: DataFrame) -> Row:
        path = table_path(target, feed.table)
        records = owned[feed].drop("_owner")
        owned[feed].join(given, "_owner", "left").select(*_rewritten(records, feed)).write.parquet(path)
        stored = _with_owner(spark.read.parquet(path), feed)
        new = given.select(F.col("_new").alias("_owner"), F.lit(True).alias("_erased"))
        counts = stored.select("_owner").join(new, "_owner", "left").agg(
            F.count("*"), F.count("_erased"), F.count_if(to_erase(F.col("_owner")))
        )
        return counts.select(F.lit(feed.name), "*").first()

    try:
        given = _replacements(spark, owners, to_erase, links)
        report = run_concurrently([lambda f=feed: rewrite(f, given) for feed in feeds])
    finally:
        fs.delete_own(spark, links)
    return spark.createDataFrame([tuple(row) for row in report], "feed string, records bigint, erased bigint, left_over bigint")
