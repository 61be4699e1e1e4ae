"""A commit log of finished units of work, kept as small files in storage.

A unit (a batch of source files, a table version) first writes its output
under a fresh, uniquely named attempt folder. Only after every output is
complete does it write one commit record: a single small Parquet file, which
appears whole or not at all. Readers follow commit records only, so output
of an attempt that stopped midway is never read, and redoing the unit
under a new attempt cannot produce duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import read_parquet_if_exists


def new_attempt() -> str:
    return uuid.uuid4().hex


def _commit_dir(root: str) -> str:
    return root.rstrip("/") + "/_commits"


def write_commit(spark: SparkSession, root: str, records: DataFrame, attempt: str) -> None:
    """Write the commit record of ``attempt``: ``records`` rows plus the
    attempt id, as one file."""
    (
        records.withColumn("attempt", F.lit(attempt))
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(f"{_commit_dir(root)}/attempt={attempt}")
    )


def read_commits(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """All commit records under ``root`` (with an ``attempt`` column), or
    None before the first commit."""
    return read_parquet_if_exists(spark, _commit_dir(root), f"{schema}, attempt string")
