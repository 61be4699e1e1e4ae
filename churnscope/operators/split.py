"""Reproducible train/test split of users and routing of their events.

A user's split is a pure function of the user id (see
``functions.hashing``), so routing an event needs no join and no shuffle:
the split column is computed on the row itself. Every user lands in exactly
one split, and about the same fraction of each class goes to training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.hashing import hash_fraction_below, split_of
from churnscope.operators.events import CLEAN_FILTER_SQL, cancel_flag, clean_history
from churnscope.operators.labels import user_labels

SPLITS = ("train", "test")


def train_users(labels: DataFrame, user_col: str = S.USER) -> DataFrame:
    """Users picked for training (about 80% of each class)."""
    return labels.where(hash_fraction_below(user_col, 0.8))


def test_users(labels: DataFrame, user_col: str = S.USER) -> DataFrame:
    """Users held out: every user not picked for training."""
    return labels.where(~hash_fraction_below(user_col, 0.8))


def split_events(events: DataFrame, user_col: str = S.USER) -> DataFrame:
    """Each event with its user's split, 'train' or 'test'."""
    return events.withColumn("split", split_of(user_col))


def split_summary(events: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Per split: number of event columns, events, users, churners and
    non-churners. Both splits are always present, with zero counts when
    empty."""
    width = len(events.columns) if n_columns is None else n_columns
    per_user = events.groupBy(S.USER).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(cancel_flag()).alias("_churned")
    )
    per_split = per_user.groupBy(split_of(S.USER).alias("split")).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("_churned") == 1).alias("n_churners"),
        F.count_if(F.col("_churned") == 0).alias("n_nonchurners"),
    )
    spark = events.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = ["n_rows", "n_users", "n_churners", "n_nonchurners"]
    return names.join(F.broadcast(per_split), "split", "left").select(
        "split",
        F.lit(width).cast("int").alias("n_columns"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


# Jobs over the stored tables.


def train_users_job(spark: SparkSession, root: str) -> DataFrame:
    return train_users(user_labels(clean_history(spark, root)))


def test_users_job(spark: SparkSession, root: str) -> DataFrame:
    return test_users(user_labels(clean_history(spark, root)))


def split_events_job(spark: SparkSession, root: str) -> DataFrame:
    return split_events(clean_history(spark, root))


def split_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return split_summary(clean_history(spark, root))


_CLEAN = f"(SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"
# The split rule in DuckDB: md5 prefix read as a 32-bit unsigned integer.
IN_TRAIN_SQL = "(('0x' || substr(md5('10:' || user_id), 1, 8))::UBIGINT < 0.8 * 4294967296)"
_LABELS = (
    "(SELECT user_id, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churned, "
    f"count(*) AS n FROM {_CLEAN} GROUP BY user_id)"
)
TRAIN_USERS_SQL = f"SELECT user_id, churned FROM {_LABELS} WHERE {IN_TRAIN_SQL}"
TEST_USERS_SQL = f"SELECT user_id, churned FROM {_LABELS} WHERE NOT {IN_TRAIN_SQL}"
SPLIT_EVENTS_SQL = f"SELECT *, CASE WHEN {IN_TRAIN_SQL} THEN 'train' ELSE 'test' END AS split FROM {_CLEAN}"
SPLIT_SUMMARY_SQL = (
    "WITH u AS (SELECT *, CASE WHEN " + IN_TRAIN_SQL + " THEN 'train' ELSE 'test' END AS split FROM " + _LABELS + "), "
    "s AS (SELECT * FROM (VALUES ('train'), ('test')) t(split)) "
    "SELECT s.split, CAST(18 AS INTEGER) AS n_columns, CAST(coalesce(sum(u.n), 0) AS BIGINT) AS n_rows, "
    "CAST(count(u.user_id) AS BIGINT) AS n_users, CAST(count(u.user_id) FILTER (WHERE churned = 1) AS BIGINT) AS n_churners, "
    "CAST(count(u.user_id) FILTER (WHERE churned = 0) AS BIGINT) AS n_nonchurners FROM s LEFT JOIN u USING (split) "
    "GROUP BY s.split"
)
