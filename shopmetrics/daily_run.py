"""The daily refresh as a program.

    python -m shopmetrics.daily_run FEEDS WAREHOUSE

loads the feeds, builds, checks and publishes the models, and looks whether the
marts are healthy. It stops at the first step that fails, prints one line of JSON
per step, and exits with 1 if any failed. Also runs under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import os
import subprocess
import sys
import traceback
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkConf, SparkContext
from pyspark.java_gateway import launch_gateway
from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import pipeline
from shopmetrics.plans.loading import load_snapshot
from shopmetrics.session import prepare_session

REPORT_SCHEMA = "step int, name string, status string, exited_ok boolean"


def steps(spark: SparkSession, feeds: str, warehouse: str) -> dict[str, Callable[[], None]]:
    """The steps in order; each raises an error if it fails."""

    def load_raw() -> None:
        load_snapshot(spark, feeds, f"{warehouse}/raw", f"{warehouse}/dead_letters")

    def build() -> None:
        report, _ = pipeline.build_and_publish(spark, warehouse)
        failed = [row["table_name"] for row in report.collect() if row["error_failures"]]
        if failed:
            raise pipeline.PipelineFailure(f"failed checks on {', '.join(failed)}; see {warehouse}/test_failures")

    def health_check() -> None:
        names = [name for name, _ in pipeline.quality_suite.MART_KEYS]
        pipeline.require_healthy_marts({name: pipeline.read_published(spark, warehouse, name) for name in names})

    return {"load_raw": load_raw, "build": build, "health_check": health_check}


def run(todo: dict[str, Callable[[], None]]) -> list[tuple[int, str, str]]:
    """Run steps until one fails; (number, name, 'success', 'failed' or 'not_run') of each."""
    report, failed = [], False
    for number, (name, step) in enumerate(todo.items(), 1):
        status = "not_run"
        if not failed:
            try:
                step()
                status = "success"
            except Exception:  # whatever stops a step ends the run, with its trace on stderr
                traceback.print_exc()
                status, failed = "failed", True
        report.append((number, name, status))
    return report


def starters_session() -> SparkSession:
    """The session of the process that started this one, reached through the gateway it named."""
    gateway = launch_gateway()
    running = gateway.jvm.org.apache.spark.SparkContext.getOrCreate()
    context = gateway.jvm.JavaSparkContext.fromSparkContext(running)
    return SparkSession(SparkContext(conf=SparkConf(_jconf=context.getConf()), gateway=gateway, jsc=context))


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopmetrics.daily_run", description="Load, build, check and publish the shop's models.")
    parser.add_argument("feeds", help="folder of the feed tables")
    parser.add_argument("warehouse", help="folder for raw tables, builds, published models and failed checks")
    parser.add_argument("--join", action="store_true", help="use the Spark application of the process that starts this one")
    given = parser.parse_args(arguments)
    session = starters_session() if given.join else SparkSession.builder.appName("shopmetrics-daily-run").getOrCreate()
    spark = prepare_session(session)
    report = run(steps(spark, given.feeds, given.warehouse))
    for step in report:
        print(json.dumps(step), flush=True)
    return int(any(status != "success" for _, _, status in report))


def start_program(spark: SparkSession, feeds: str, warehouse: str) -> DataFrame:
    """Run the program in a process of its own; report its steps and whether it exited with 0.

    Its work runs in the Spark application of ``spark``. One of its own would need
    as many executors again, and on a cluster whose cores are all taken by
    ``spark``, which waits for the program, it would never get any.
    """
    gateway = spark.sparkContext._gateway.gateway_parameters
    package = str(Path(__file__).resolve().parent.parent)
    environment = os.environ | {
        "PYSPARK_GATEWAY_PORT": str(gateway.port),
        "PYSPARK_GATEWAY_SECRET": gateway.auth_token,
        "PYTHONPATH": os.pathsep.join(filter(None, [package, os.environ.get("PYTHONPATH")])),
    }
    command = [sys.executable, "-m", "shopmetrics.daily_run", "--join", feeds, warehouse]
    ended = subprocess.run(command, env=environment, stdout=subprocess.PIPE, text=True)
    report = [json.loads(line) for line in ended.stdout.splitlines() if line.startswith("[")]
    if not report:
        raise RuntimeError(f"the daily run ended with exit code {ended.returncode} before its first step")
    return spark.createDataFrame([(*step, ended.returncode == 0) for step in report], REPORT_SCHEMA)


if __name__ == "__main__":
    sys.exit(main())
