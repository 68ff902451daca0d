"""Running this package's functions over Arrow batches in Spark tasks."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a Spark context, so that tasks can import it.

    Tasks then keep what the modules hold, such as known words, as long as their worker lives.
    """
    context = spark.sparkContext
    if getattr(context, "_pagetables_shipped", False):
        return
    path = os.path.join(tempfile.mkdtemp(prefix="pagetables-"), "pagetables.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(PACKAGE):
            for name in sorted(names):
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(PACKAGE)))
    context.addPyFile(path)
    context._pagetables_shipped = True


def release_memory() -> None:
    """Give memory that Python and Arrow have freed back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand in the tasks.

    Python workers wait for further tasks, so at the end of one they give freed memory back to the
    system, where the executor's joins and sorts may need it.
    """
    def run(batches):
        try:
            yield from function(batches)
        finally:
            release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
