"""Access to the stored tables and to the job's scratch area."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

LISTEN_EVENTS = "listen_events"
LOG_LINES = "log_lines"
CHURN_FEATURES = "churn_features"


def table_path(root: str, name: str) -> str:
    """Location of a stored Parquet table under a tables folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table. Column pruning and filter pushdown
    reach the scan because the caller's projections stay lazy."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local-mode session has none (a test or a laptop run), a private
    folder is created and registered as the checkpoint directory, so later
    calls in the same session reuse it. On a cluster the setting must name
    shared storage, since a machine-local folder is invisible to other
    executors and lost with its machine; a cluster session without it is
    refused.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for this job")
    local = tempfile.mkdtemp(prefix="churnscope-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run
    of a job that writes tables."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex}")


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing is there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as exc:  # the path does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
