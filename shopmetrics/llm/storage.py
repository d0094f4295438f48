"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmetrics.session import new_work_dir

# Lets Spark delete what a query has shuffled as soon as the query ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it, nor keep its shuffled rows
    on their disks."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.parquet(path)
