"""Stream sources and an idempotent upsert sink.

``UpsertLog`` stores each micro-batch's changed rows under a folder named
by the batch id. A micro-batch that is replayed after a failure overwrites
its own folder, so every batch lands exactly once. Reading returns, per
key, the row of the latest batch. Stateful aggregations emit absolute
values (not increments) in update mode, so the latest row per key is the
current result; late input simply produces a newer row for its key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.plans.commit_log import new_attempt, read_commits, write_commit
from churnscope.sources.tables import read_parquet_if_exists


def file_glob(path: str) -> str:
    """A glob naming exactly one stored file, which the streaming file
    source accepts where it refuses a plain file path; folders and globs
    are returned unchanged."""
    if any(ch in path for ch in "*?[") or not os.path.splitext(path)[1]:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_glob(path))


@dataclass
class UpsertLog:
    """Per-batch folders of changed rows, read as the latest row per key.

    Every ``compact_every`` batches the latest rows are written as a
    snapshot and committed; reads then combine the newest snapshot with the
    batches after it only, so read cost stays bounded as the stream runs.
    Compacting the same batch again (after a replay) writes an equal
    snapshot, so it is idempotent.
    """

    spark: SparkSession
    root: str
    keys: list[str]
    compact_every: int = 20

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/batch_id={batch_id}"

    def _snapshots_root(self) -> str:
        return f"{self.root.rstrip('/')}/_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self._batch_path(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _latest_snapshot(self) -> tuple[int, str] | None:
        commits = read_commits(self.spark, self._snapshots_root(), "upto bigint, location string")
        if commits is None:
            return None
        row = commits.orderBy(F.desc("upto")).select("upto", "location").first()
        return (row.upto, row.location) if row else None

    def _latest_rows(self, upto: int | None) -> DataFrame | None:
        """Latest row per key among the newest snapshot and the batches from
        its own batch on (batch folders win over the snapshot on equal batch
        ids, so a replayed batch always decides)."""
        stored = read_parquet_if_exists(self.spark, self.root)
        snapshot = self._latest_snapshot()
        if snapshot is not None and upto is not None and snapshot[0] > upto:
            snapshot = None
        parts = []
        if stored is not None:
            if upto is not None:
                stored = stored.where(F.col("batch_id") <= upto)
            if snapshot is not None:
                stored = stored.where(F.col("batch_id") >= snapshot[0])
            parts.append(stored.withColumn("_src", F.lit(1)))
        if snapshot is not None:
            snap = self.spark.read.parquet(snapshot[1])
            parts.append(snap.withColumn("batch_id", F.lit(snapshot[0])).withColumn("_src", F.lit(0)))
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        w = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"), F.desc("_src"))
        return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_src")

    def compact(self, upto: int) -> None:
        """Write and commit a snapshot of the latest rows up to ``upto``."""
        latest = self._latest_rows(upto)
        if latest is None:
            return
        attempt = new_attempt()
        location = f"{self._snapshots_root()}/data/attempt={attempt}"
        latest.drop("batch_id").write.mode("errorifexists").parquet(location)
        record = self.spark.createDataFrame([(upto, location)], "upto bigint, location string")
        write_commit(self.spark, self._snapshots_root(), record, attempt)

    def read(self) -> DataFrame | None:
        """Latest row per key, without the batch id."""
        latest = self._latest_rows(None)
        return None if latest is None else latest.drop("batch_id")


def run_to_end(writer) -> None:
    """Start a streaming write that processes all available input, then
    stops; wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
