"""Order-dependent per-user computations that stay balanced under skew.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task;
one account streaming all day can hold a large share of the log, so that
task would dominate the job. Here each user's timeline is cut into fixed
time buckets: the heavy per-row work runs per (user, bucket), and only one
summary row per bucket is combined per user afterwards. Rows of a user at
the same ``ts`` always share a bucket, so the result is exactly that of a
single ordered pass. The number of buckets per user is bounded by the
covered time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.sources.tables import checkpoint_root

# Width of a time bucket: ten minutes of one user's events.
DEFAULT_BUCKET_MS = 600_000

# Event order used for level changes and timelines.
EVENT_ORDER = (S.TS, S.SESSION, S.ITEM, S.LEVEL)


def time_bucket(ts: str | Column, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """Floor of ts / bucket_ms, monotone in ts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return ((c - F.pmod(c, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("bigint")


def count_value_changes(
    events: DataFrame,
    value_col: str = S.LEVEL,
    order_cols: tuple[str, ...] = EVENT_ORDER,
    user_col: str = S.USER,
    ts_col: str = S.TS,
    out_col: str = "n_level_changes",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    greatest: tuple[str, ...] = (),
) -> DataFrame:
    """Per user: the number of adjacent rows, in ``order_cols`` order, whose
    ``value_col`` differs (NULL compares as a value). One row per user; a
    user with a single row has 0.

    ``greatest`` columns are carried along: their greatest non-NULL value per
    user is returned too. The per-bucket aggregation already runs over rows
    sorted by user and bucket, so this costs no extra pass."""
    # The value is read from the key, so that a shuffled row holds it once.
    key = F.struct(*[F.col(c) for c in dict.fromkeys((*order_cols, value_col))])
    rows = events.select(F.col(user_col).alias("_u"), time_bucket(ts_col, bucket_ms).alias("_b"), key.alias("_k"), *[F.col(c) for c in greatest])
    prev = F.lag("_k").over(Window.partitionBy("_u", "_b").orderBy("_k"))
    marked = rows.withColumn("_prev", prev)
    changed = F.col("_prev").isNotNull() & ~F.col("_prev")[value_col].eqNullSafe(F.col("_k")[value_col])
    per_bucket = marked.groupBy("_u", "_b").agg(
        F.count_if(changed).alias("_inner"),
        F.struct(F.min("_k")[value_col].alias("v")).alias("_first"),
        F.struct(F.max("_k")[value_col].alias("v")).alias("_last"),
        *[F.max(c).alias(c) for c in greatest],
    )
    w2 = Window.partitionBy("_u").orderBy("_b")
    prev_last = F.lag("_last").over(w2)
    boundary = F.when(prev_last.isNotNull() & ~prev_last.eqNullSafe(F.col("_first")), 1).otherwise(0)
    return (
        per_bucket.select("_u", (F.col("_inner") + boundary).alias("_n"), *greatest)
        .groupBy("_u")
        .agg(F.sum("_n").cast("bigint").alias(out_col), *[F.max(c).alias(c) for c in greatest])
        .withColumnRenamed("_u", user_col)
    )


def number_timeline(
    events: DataFrame,
    order_cols: tuple[str, ...],
    user_col: str = S.USER,
    ts_col: str = S.TS,
    out_col: str = "seq",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out_col``: each row's position, from 1, in its user's timeline
    ordered by ``order_cols`` (which must start with ``ts_col``). Rows tied
    on every order column get consecutive numbers in some order."""
    b = events.withColumn("_b", time_bucket(ts_col, bucket_ms))
    w = Window.partitionBy(user_col, "_b").orderBy(*order_cols)
    local = b.withColumn("_rn", F.row_number().over(w))
    # Bucket sizes come from the unnumbered rows, whose counts combine before
    # their shuffle, so the rows themselves are shuffled and sorted once.
    sizes = b.groupBy(user_col, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(
        Window.partitionBy(user_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(user_col, "_b", F.coalesce(before, F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [user_col, "_b"], "inner")
        .withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_b", "_rn", "_off")
    )


def running_sums(rows: DataFrame, group: str, order: str, counts: tuple[str, ...]) -> DataFrame:
    """``rows`` with the sum of each of ``counts`` over the rows of the same
    ``group`` up to their own place in ``order``; rows at the same place are
    summed together. The columns keep their names.

    The rows are split into ranges of (group, order). Each range is summed by
    itself and then raised by the totals of the ranges before it, so a group of
    any size is spread over many tasks."""
    checkpoint_root(rows.sparkSession)
    ranges = rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", group).orderBy(order)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range", group).agg(*[F.sum(c).alias(f"_t_{c}") for c in counts])
    totals = totals.select("_range", group, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_t_{c}") for c in counts])
    summed = ranges.withColumns({c: F.sum(c).over(inside) for c in counts}).join(totals, ["_range", group])
    return summed.select(*[(F.col(c) + F.col(f"_t_{c}")).alias(c) if c in counts else F.col(c) for c in rows.columns])
