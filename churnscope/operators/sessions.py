"""Sessions rebuilt from the pauses between a user's events, for logs whose
session numbers are missing or reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history
from churnscope.operators.ordering import time_bucket

SESSION_GAP_MS = 30 * 60_000


def inactivity_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: user_id, session_no (from 1, by time), start_ts,
    end_ts and n_events. A session ends where the user's next event comes more
    than ``gap_ms`` later; repeated rows count each time.

    Events of a user in one stretch of ``gap_ms`` are never further apart than
    that, so each stretch is part of one session and needs no ordering. Only
    one row per user and stretch is ordered, which bounds the rows of a user by
    the time the log covers, however many events they have."""
    stretch = events.groupBy(S.USER, time_bucket(S.TS, gap_ms).alias("_b")).agg(
        F.min(S.TS).alias("start_ts"), F.max(S.TS).alias("end_ts"), F.count(F.lit(1)).alias("n_events")
    )
    in_time = Window.partitionBy(S.USER).orderBy("_b")
    before = F.lag("end_ts").over(in_time)
    opens = (before.isNull() | (F.col("start_ts") - before > gap_ms)).cast("bigint")
    numbered = stretch.withColumn("_opens", opens).withColumn("session_no", F.sum("_opens").over(in_time))
    return numbered.groupBy(S.USER, "session_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_events").alias("n_events")
    )


def inactivity_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return inactivity_sessions(clean_history(spark, root))


INACTIVITY_SESSIONS_SQL = f"""
WITH opened AS (
  SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER w <= {SESSION_GAP_MS} THEN 0 ELSE 1 END AS opens
  FROM listen_events WHERE {CLEAN_FILTER_SQL} WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT user_id, ts, CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no
  FROM opened)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events
FROM numbered GROUP BY user_id, session_no
"""
