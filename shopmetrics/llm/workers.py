"""Make this package importable where Spark runs its Python functions."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent


@lru_cache(maxsize=1)
def _ship(application: str) -> None:
    archive = f"{tempfile.mkdtemp(prefix='package-')}/{PACKAGE.name}"
    archive = shutil.make_archive(archive, "zip", PACKAGE.parent, PACKAGE.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to all executors, once per application, so
    that jobs also run on machines where it isn't installed."""
    _ship(spark.sparkContext.applicationId)
