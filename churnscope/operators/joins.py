"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.tables import checkpoint_root

# Largest row count of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def join_checked_broadcast(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | str,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    weight: Column | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it has at
    most ``max_rows`` rows (or, with ``weight``, a total weight of at most
    ``max_rows``, e.g. the summed length of an array column). Beyond that the join is left to the planner: a
    shuffle join, whose hot partitions adaptive execution splits.

    ``small`` is checkpointed first: written once to the session's shared
    checkpoint folder, so the count and the join read the same stored rows,
    the lineage is cut, and a lost executor does not force recomputation.
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    if weight is None:
        n = small.count()
    else:
        n = small.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for a wide table in which few rows repeat.

    Only a 64-bit digest of each row is grouped. Rows whose digest no other row
    has are kept where they lie; the others are compared in full. So neither the
    shuffle nor the memory of a task holds the whole rows."""
    digested = rows.withColumn("_digest", F.xxhash64(*rows.columns))
    shared = digested.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest")
    checkpoint_root(rows.sparkSession)
    shared = shared.checkpoint()
    single = join_checked_broadcast(digested, shared, "_digest", "left_anti")
    repeated = join_checked_broadcast(digested, shared, "_digest", "left_semi")
    return single.select(*rows.columns).unionByName(repeated.select(*rows.columns).distinct())
