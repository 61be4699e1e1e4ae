"""Row-level operators: cleaning, selection, flags and calendar parts.

All of them are narrow (no shuffle) and keep every kept row, repeats
included. Predicates are native expressions, so they stay inside whole-stage
code generation and the simple ones reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions import text, time
from churnscope.sources.tables import LISTEN_EVENTS, read_table

# The blank test written for DuckDB's RE2 engine, used by the SQL checks.
CLEAN_FILTER_SQL = (
    "user_id IS NOT NULL AND NOT regexp_full_match(user_id, '"
    + text.WHITESPACE_CLASS.replace("'", "''")
    + "*')"
)
ANONYMOUS_FILTER_SQL = (
    "user_id IS NOT NULL AND regexp_full_match(user_id, '"
    + text.WHITESPACE_CLASS.replace("'", "''")
    + "*')"
)
CLEAN_EVENTS_SQL = f"SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL}"
ANONYMOUS_EVENTS_SQL = f"SELECT * FROM listen_events WHERE {ANONYMOUS_FILTER_SQL}"
THUMBS_DOWN_EVENTS_SQL = f"SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL} AND page = 'Thumbs Down'"
CANCEL_FLAGS_SQL = (
    "SELECT *, CAST(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS INTEGER) AS user_cancelled "
    f"FROM listen_events WHERE {CLEAN_FILTER_SQL}"
)
TIME_PARTS_SQL = (
    "SELECT *, make_timestamp(ts * 1000) AS event_time, "
    "strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') AS dt_string, "
    "CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, "
    "CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, "
    "CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day, "
    "CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour "
    f"FROM listen_events WHERE {CLEAN_FILTER_SQL}"
)


def clean_events(events: DataFrame, user_col: str = S.USER) -> DataFrame:
    """Keep events with a real user: id not NULL and not blank. Ids are kept
    as they are (not trimmed)."""
    return events.where(text.is_clean_user(user_col))


def anonymous_events(events: DataFrame, user_col: str = S.USER) -> DataFrame:
    """Events of logged-out visitors: id present but blank."""
    c = F.col(user_col)
    return events.where(c.isNotNull() & text.is_blank(c))


def filter_page(events: DataFrame, page: str, page_col: str = S.PAGE) -> DataFrame:
    """Events of one page, matched exactly (case and spaces count)."""
    return events.where(F.col(page_col) == F.lit(page))


def cancel_flag(page_col: str = S.PAGE, cancel_page: str = S.CANCEL_PAGE):
    """1 on the cancellation-confirmation page, else 0 (also for NULL)."""
    return F.when(F.col(page_col) == F.lit(cancel_page), F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_cancellations(events: DataFrame, out_col: str = "user_cancelled") -> DataFrame:
    """Add the cancellation flag. A downgrade is not a cancellation."""
    return events.withColumn(out_col, cancel_flag())


def add_time_parts(events: DataFrame, ts_col: str = S.TS) -> DataFrame:
    """Add event_time, dt_string, year, month, day and hour, all in UTC."""
    ts = F.col(ts_col)
    date = time.utc_date(ts)
    return events.select(
        "*",
        time.utc_timestamp(ts).alias("event_time"),
        time.utc_datetime_text(ts).alias("dt_string"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        time.utc_hour(ts).alias("hour"),
    )


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows of the stored event history."""
    return clean_events(read_table(spark, root, LISTEN_EVENTS))


# Jobs over the stored tables: (spark, tables folder) -> DataFrame.


def clean_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Events of real users."""
    return clean_history(spark, root)


def anonymous_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Events of logged-out visitors."""
    return anonymous_events(read_table(spark, root, LISTEN_EVENTS))


def thumbs_down_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean 'Thumbs Down' events."""
    return filter_page(clean_history(spark, root), "Thumbs Down")


def cancel_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean events with the cancellation flag."""
    return flag_cancellations(clean_history(spark, root))


def time_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean events with UTC calendar parts."""
    return add_time_parts(clean_history(spark, root))
