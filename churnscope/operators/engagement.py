"""Engagement summaries: per-session activity, churn by sign-up cohort and
subscription level transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import utc_date
from churnscope.operators.events import CLEAN_FILTER_SQL, cancel_flag, clean_history
from churnscope.operators.ordering import DEFAULT_BUCKET_MS, time_bucket


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user, session): first and last event time, duration in
    ms, events, song plays, distinct non-NULL artists and seconds of music.

    Distinct artists come from a (user, session, artist) pre-aggregation, so
    the session grouping never needs a distinct aggregate over raw rows.
    """
    per_artist = events.groupBy(S.USER, S.SESSION, S.ARTIST).agg(
        F.min(S.TS).alias("_start"),
        F.max(S.TS).alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col(S.PAGE) == S.SONG_PAGE).alias("_songs"),
        F.sum(F.when(F.col(S.PAGE) == S.SONG_PAGE, F.col("length"))).alias("_seconds"),
    )
    per_session = per_artist.groupBy(S.USER, S.SESSION).agg(
        F.min("_start").alias("start_ts"),
        F.max("_end").alias("end_ts"),
        F.sum("_events").alias("events"),
        F.sum("_songs").alias("songs"),
        F.count(S.ARTIST).alias("distinct_artists"),
        F.coalesce(F.sum("_seconds"), F.lit(0.0)).alias("listening_seconds"),
    )
    return per_session.select(
        S.USER,
        S.SESSION,
        "start_ts",
        "end_ts",
        (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events",
        "songs",
        "distinct_artists",
        "listening_seconds",
    )


def churn_by_signup_month(events: DataFrame) -> DataFrame:
    """Per sign-up month (UTC, from each user's latest registration time)
    and the user's last known level: users, churners and churn rate. Users
    without a registration time form the NULL month."""
    last_key = F.struct(F.col(S.TS), F.col(S.SESSION), F.col(S.ITEM), F.col(S.LEVEL))
    per_user = events.groupBy(S.USER).agg(
        F.max("registration").alias("_registration"),
        F.max_by(S.LEVEL, last_key).alias("last_level"),
        F.max(cancel_flag()).alias("_churned"),
    )
    month = F.date_trunc("month", utc_date(F.col("_registration")).cast("timestamp")).cast("date")
    return (
        per_user.groupBy(month.alias("signup_month"), "last_level")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("_churned").cast("bigint").alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("users"))
    )


def level_transitions(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per change of subscription level: user_id, ts, session_id,
    item_in_session of the event at the new level, from_level, to_level.
    Events are ordered per user by ts, session, item and level.

    Each (user, time bucket) is ordered by itself and keeps only its first
    event and those whose level differs from the one before. The level of the
    last event kept is that of the bucket's last event, so the few events
    kept per user show every change, and no task holds a whole user."""
    order = [S.TS, S.SESSION, S.ITEM, S.LEVEL]
    level = F.struct(F.col(S.LEVEL).alias("v"))

    def turns(rows: DataFrame, *within: str) -> DataFrame:
        """``rows`` with the level before each, NULL at the first one."""
        return rows.withColumn("_before", F.lag(level).over(Window.partitionBy(S.USER, *within).orderBy(*order)))

    rows = events.select(S.USER, *order, time_bucket(S.TS, bucket_ms).alias("_b"))
    before = F.col("_before")
    kept = turns(rows, "_b").where(before.isNull() | ~before.eqNullSafe(level)).drop("_b", "_before")
    return turns(kept).where(before.isNotNull() & ~before.eqNullSafe(level)).select(
        S.USER, S.TS, S.SESSION, S.ITEM, F.col("_before.v").alias("from_level"), F.col(S.LEVEL).alias("to_level")
    )


def utc_week_start(ts_ms: str | Column) -> Column:
    """Monday of the UTC week holding the instant (1970-01-01 was a
    Thursday, so day d starts its week on d - (d + 3) mod 7)."""
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    day = ((ms - F.pmod(ms, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def weekly_activity(events: DataFrame) -> DataFrame:
    """Per user and UTC week (Monday start): events, song plays, thumbs up
    and thumbs down; weeks without events are absent."""
    page = F.col(S.PAGE)
    return events.groupBy(S.USER, utc_week_start(S.TS).alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(page == S.SONG_PAGE).alias("song_plays"),
        F.count_if(page == "Thumbs Up").alias("thumbs_up"),
        F.count_if(page == "Thumbs Down").alias("thumbs_down"),
    )


def weekly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_activity(clean_history(spark, root))


def level_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return level_transitions(clean_history(spark, root))


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(clean_history(spark, root))


def churn_by_signup_month_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_by_signup_month(clean_history(spark, root))


_CLEAN = f"(SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"
SESSION_SUMMARY_SQL = (
    "SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms, "
    "CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS songs, "
    "CAST(count(DISTINCT artist) AS BIGINT) AS distinct_artists, "
    "coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listening_seconds "
    f"FROM {_CLEAN} GROUP BY user_id, session_id"
)
CHURN_BY_SIGNUP_MONTH_SQL = (
    "WITH u AS (SELECT user_id, max(registration) AS reg, "
    "arg_max(level, (ts, session_id, item_in_session, level)) AS last_level, "
    "max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churned "
    f"FROM {_CLEAN} GROUP BY user_id) "
    "SELECT CAST(date_trunc('month', make_timestamp(reg * 1000)) AS DATE) AS signup_month, last_level, "
    "CAST(count(*) AS BIGINT) AS users, CAST(sum(churned) AS BIGINT) AS churners, "
    "sum(churned) / count(*) AS churn_rate FROM u GROUP BY 1, 2"
)
LEVEL_TRANSITIONS_SQL = (
    "SELECT user_id, ts, session_id, item_in_session, prev AS from_level, level AS to_level FROM ("
    "SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session, level) AS prev "
    f"FROM {_CLEAN}) WHERE prev IS NOT NULL AND prev IS DISTINCT FROM level"
)
WEEKLY_ACTIVITY_SQL = (
    "SELECT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, "
    "CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS song_plays, "
    "CAST(count(*) FILTER (WHERE page = 'Thumbs Up') AS BIGINT) AS thumbs_up, "
    "CAST(count(*) FILTER (WHERE page = 'Thumbs Down') AS BIGINT) AS thumbs_down "
    f"FROM {_CLEAN} GROUP BY 1, 2"
)
