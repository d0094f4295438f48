"""Session settings and the shared working folder every job writes under."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
BROADCAST_BY_ESTIMATE = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_BY_SIZE = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Times are UTC throughout; a JSON object with a repeated key keeps the last
    value; adaptive execution re-plans joins and partition counts at run time
    and splits skewed join partitions.

    A join side is broadcast only once its rows are made and measured to be under
    the session's threshold. Estimates are made from compressed files, and shrink
    with each parsed column that is dropped: those of order lines and events are
    hundreds of times too small, so that Spark would gather them in the driver.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if not spark.conf.get(BROADCAST_BY_SIZE, None):
        spark.conf.set(BROADCAST_BY_SIZE, spark.conf.get(BROADCAST_BY_ESTIMATE))
    spark.conf.set(BROADCAST_BY_ESTIMATE, "-1")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Where the setting is unset on a local master (a laptop or a test), a fresh
    folder is made and registered, so ``DataFrame.checkpoint`` and the jobs'
    outputs have a home. On a cluster an unset setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = _conf(spark, CHECKPOINT_CONF)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shopmetrics-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shopmetrics/{purpose}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: Sequence[Callable[[], T]], max_parallel: int = 8) -> list[T]:
    """Run independent Spark actions from separate driver threads.

    Spark schedules the jobs of different threads side by side, so many small
    writes (one per check or table) share the executors instead of queueing
    behind each other's last straggling task. Results come back in the order
    of ``actions``; the first failure is raised once all have finished.
    """
    if len(actions) <= 1 or max_parallel <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
