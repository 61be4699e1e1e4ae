"""Churn labels: cancellation flags, per-user labels, remaining
cancellations, gender pairs and per-user timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import CLEAN_FILTER_SQL, cancel_flag, clean_history
from churnscope.operators.joins import join_checked_broadcast
from churnscope.operators.ordering import number_timeline


def cancel_flag_counts(events: DataFrame) -> DataFrame:
    """Events per value of the cancellation flag."""
    return events.groupBy(cancel_flag().alias("user_cancelled")).agg(F.count(F.lit(1)).alias("n"))


def user_labels(events: DataFrame, user_col: str = S.USER) -> DataFrame:
    """One row per user: churned = 1 if any event confirms a cancellation.
    Later events and repeated cancellations do not change the label."""
    return events.groupBy(user_col).agg(F.max(cancel_flag()).cast("int").alias("churned"))


def class_balance(labels: DataFrame) -> DataFrame:
    """Users per churn label."""
    return labels.groupBy("churned").agg(F.count(F.lit(1)).alias("n_users"))


def user_attribute_pairs(events: DataFrame, column: str, user_col: str = S.USER) -> DataFrame:
    """Distinct (user, value) pairs; NULL values kept as pairs."""
    return events.select(user_col, column).distinct()


def cancellation_times(events: DataFrame, user_col: str = S.USER, ts_col: str = S.TS) -> DataFrame:
    """Per user who cancelled: the sorted times of all cancellation rows."""
    return (
        events.where(F.col(S.PAGE) == F.lit(S.CANCEL_PAGE))
        .groupBy(user_col)
        .agg(F.array_sort(F.collect_list(ts_col)).alias("_cancel_ts"))
    )


def mark_remaining_cancellations(
    events: DataFrame,
    out_col: str = "remaining_cancellations",
    user_col: str = S.USER,
    ts_col: str = S.TS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add, per row, how many of its user's cancellation rows have ts at or
    after the row's ts (rows with equal ts are peers). When ``events`` is
    costly to compute, ``source`` can give the same rows in a plainer form to
    look for cancellations in.

    Cancellations are few per user, so their times are gathered per user
    and joined back: broadcast when the total number of gathered times is
    checked to be small, a shuffle join otherwise. The event rows themselves
    are never sorted or shuffled on the broadcast path.
    """
    cancels = cancellation_times(events if source is None else source, user_col, ts_col)
    joined = join_checked_broadcast(events, cancels, user_col, "left", weight=F.size("_cancel_ts") + 1)
    remaining = F.size(F.filter(F.col("_cancel_ts"), lambda t: t >= F.col(ts_col)))
    return joined.withColumn(
        out_col, F.when(F.col("_cancel_ts").isNull(), F.lit(0)).otherwise(remaining).cast("bigint")
    ).drop("_cancel_ts").select(*events.columns, out_col)


TIMELINE_ORDER = (S.TS, S.SESSION, S.ITEM, S.PAGE, S.LEVEL)


def user_timeline(events: DataFrame) -> DataFrame:
    """Each user's events numbered in time order, with remaining
    cancellations: user_id, seq, ts, session_id, item_in_session, page,
    level, remaining_cancellations."""
    narrow = events.select(S.USER, S.TS, S.SESSION, S.ITEM, S.PAGE, S.LEVEL)
    numbered = number_timeline(narrow, TIMELINE_ORDER)
    marked = mark_remaining_cancellations(numbered, source=narrow)
    return marked.select(S.USER, "seq", S.TS, S.SESSION, S.ITEM, S.PAGE, S.LEVEL, "remaining_cancellations")


# Jobs over the stored tables.


def cancel_flag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_flag_counts(clean_history(spark, root))


def remaining_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return mark_remaining_cancellations(clean_history(spark, root))


def user_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return user_labels(clean_history(spark, root))


def class_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return class_balance(user_labels(clean_history(spark, root)))


def user_gender_job(spark: SparkSession, root: str) -> DataFrame:
    return user_attribute_pairs(clean_history(spark, root), S.GENDER)


def user_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return user_timeline(clean_history(spark, root))


_CLEAN = f"(SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"
CANCEL_FLAG_COUNTS_SQL = (
    "SELECT CAST(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS INTEGER) AS user_cancelled, "
    f"CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} GROUP BY 1"
)
USER_LABELS_SQL = (
    "SELECT user_id, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churned "
    f"FROM {_CLEAN} GROUP BY user_id"
)
CLASS_BALANCE_SQL = f"SELECT churned, CAST(count(*) AS BIGINT) AS n_users FROM ({USER_LABELS_SQL}) GROUP BY churned"
USER_GENDER_SQL = f"SELECT DISTINCT user_id, gender FROM {_CLEAN}"
REMAINING_CANCELLATIONS_SQL = (
    f"SELECT e.*, CAST((SELECT count(*) FROM {_CLEAN} c WHERE c.user_id = e.user_id "
    "AND c.page = 'Cancellation Confirmation' AND c.ts >= e.ts) AS BIGINT) AS remaining_cancellations "
    f"FROM {_CLEAN} e"
)
USER_TIMELINE_SQL = (
    "SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session, page, level) "
    "AS BIGINT) AS seq, ts, session_id, item_in_session, page, level, remaining_cancellations "
    f"FROM ({REMAINING_CANCELLATIONS_SQL})"
)
