"""Session-level helpers: where shared intermediate data lives."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def send_with_tasks(module: str) -> None:
    """Let tasks carry the code of a module, so that executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def work_dir(spark: SparkSession) -> str:
    """Shared folder for staged tables and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder, so that tests run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="aerolake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, in the shared work folder."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared work folder for one run."""
    return f"{work_dir(spark)}/aerolake/{name}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of one named Parquet table inside a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
