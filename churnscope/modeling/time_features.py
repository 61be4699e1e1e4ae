"""Whether features made from event times help to predict who will cancel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import MS_PER_DAY, utc_date
from churnscope.modeling.evaluation import auc
from churnscope.modeling.forward import score_users, store_model
from churnscope.modeling.selection import test_rows, train_rows
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history
from churnscope.operators.features import FORWARD_HORIZON_MS, forward_churn_dataset
from churnscope.sources.tables import new_work_dir

log = logging.getLogger(__name__)

TIME_FEATURES = ["account_age_days", "idle_days", "active_days", "recent_events"]


def time_features(events: DataFrame, cutoff_ms: int, recent_ms: int = FORWARD_HORIZON_MS) -> DataFrame:
    """Per user with clean ``events`` before the cutoff: days since they
    registered (NULL if unknown), days since their last event, UTC days with an
    event, and events in the ``recent_ms`` before the cutoff."""
    cutoff, ts = F.lit(cutoff_ms), F.col(S.TS)
    before = events.where(ts < cutoff)
    # One row per user and day is all that the count of days shuffles.
    per_day = before.groupBy(S.USER, utc_date(S.TS).alias("_day")).agg(
        F.min("registration").alias("_registered"), F.max(S.TS).alias("_last"), F.count_if(ts >= cutoff - recent_ms).alias("_recent")
    )
    return per_day.groupBy(S.USER).agg(
        ((cutoff - F.min("_registered")) / MS_PER_DAY).alias("account_age_days"),
        ((cutoff - F.max("_last")) / MS_PER_DAY).alias("idle_days"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_recent").alias("recent_events"),
    )


def compare_time_features(users: DataFrame, work: str) -> DataFrame:
    """The test users among ``users`` (rows of the forward churn dataset with
    their time features), scored by a model without the time features and by
    one with them. Both learn from the training users only and are stored under
    ``work``. An unknown account age counts as 0, with a mark of its own."""
    inputs = users.withColumns({"_age": F.coalesce("account_age_days", F.lit(0.0)), "_age_known": F.col("account_age_days").isNotNull().cast("int")})
    train, test = train_rows(inputs), test_rows(inputs)
    scored = test
    extended = [*S.MODEL_NUMERIC_FEATURES, "_age", "_age_known", *TIME_FEATURES[1:]]
    for name, numeric in (("base", S.MODEL_NUMERIC_FEATURES), ("extended", extended)):
        store_model(train, f"{work}/{name}", numeric)
        scores = score_users(test, f"{work}/{name}").select(S.USER, F.col("score").alias(f"{name}_score"))
        scored = scored.join(scores, S.USER)
    return scored.select(S.USER, "churned", *TIME_FEATURES, "base_score", "extended_score")


def compare_time_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores for the last 28 days of the history. The log tells how well both
    models rank the test users. Without training users there is no row."""
    work = new_work_dir(spark, "time-features")
    events = clean_history(spark, root)
    cutoff = (events.agg(F.max(S.TS)).first()[0] or 0) - FORWARD_HORIZON_MS
    forward_churn_dataset(events, cutoff).join(time_features(events, cutoff), S.USER).write.parquet(f"{work}/users")
    users = spark.read.parquet(f"{work}/users")
    if train_rows(users).isEmpty():
        schema = "account_age_days double, idle_days double, active_days bigint, recent_events bigint"
        return spark.createDataFrame([], f"{S.USER} string, churned int, {schema}, base_score double, extended_score double")
    compare_time_features(users, work).write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")
    for name in ("base_score", "extended_score"):
        log.info("AUC of %s on the test users: %s", name, auc(scored, name, "churned"))
    return scored


# The time features of all users with an event before the cutoff.
TIME_FEATURES_SQL = f"""
WITH clean AS (SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL}),
cut AS (SELECT max(ts) - {FORWARD_HORIZON_MS} AS cutoff FROM clean)
SELECT user_id, (any_value(cutoff) - min(registration)) / {MS_PER_DAY} AS account_age_days,
  (any_value(cutoff) - max(ts)) / {MS_PER_DAY} AS idle_days,
  count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS active_days,
  count(*) FILTER (WHERE ts >= cutoff - {FORWARD_HORIZON_MS}) AS recent_events
FROM clean, cut WHERE ts < cutoff GROUP BY user_id
"""
