"""Session-level helpers: the shared checkpoint folder and scratch paths under it.

Jobs that cut lineage or write intermediate folders use the folder the cluster names in
``spark.checkpoint.dir``. A fresh local folder is taken only for a ``local`` master with no
setting, so that a notebook or a test can run without configuration.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting it from the config if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetables-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run of one job."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/pagetables/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once to the reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(*modules) -> None:
    """Serialize functions of these modules by value so Python workers need not import them.

    Spark pickles task functions with cloudpickle. Functions of an importable module are sent
    by reference; registering the module sends its code instead, so executors whose Python
    path lacks this package can still run the per-page parser.
    """
    from pyspark import cloudpickle

    for module in modules:
        if isinstance(module, str):
            module = sys.modules[module]
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
