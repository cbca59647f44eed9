"""Run Python functions of this package on Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

import clinlake

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this library importable in the session's tasks, once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _sent:
        home = os.path.dirname(os.path.realpath(clinlake.__path__[0]))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="clinlake-package-"))
        sc.addPyFile(shutil.make_archive(f"{folder}/clinlake-package", "zip", home, "clinlake"))
        _sent.add(sc.applicationId)


def map_arrow(rows: DataFrame, function: Callable, schema: str, **arguments) -> DataFrame:
    """``rows.mapInArrow`` with a function of this package and its keyword arguments."""
    send_package(rows.sparkSession)
    return rows.mapInArrow(partial(function, **arguments), schema)
