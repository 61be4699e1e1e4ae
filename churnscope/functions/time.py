"""Calendar parts of epoch-millisecond times, always in UTC.

All expressions use integer arithmetic on the epoch value, so they give the
same answer whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(ts_ms: str | Column) -> Column:
    """The instant as a Spark TIMESTAMP."""
    return F.timestamp_millis(_col(ts_ms))


def utc_day_number(ts_ms: str | Column) -> Column:
    """Days since 1970-01-01 (floor division, also for negative times)."""
    ms = _col(ts_ms)
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ts_ms: str | Column) -> Column:
    """The UTC calendar date."""
    return F.date_from_unix_date(utc_day_number(ts_ms))


def utc_hour(ts_ms: str | Column) -> Column:
    """Hour of the UTC day, 0-23."""
    in_day = F.pmod(_col(ts_ms), F.lit(MS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("int")


def utc_hour_start(ts_ms: str | Column) -> Column:
    """Start of the UTC hour holding the instant, as a TIMESTAMP."""
    ms = _col(ts_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_datetime_text(ts_ms: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' in UTC, always with three fraction digits."""
    ms = _col(ts_ms)
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        utc_date(ms).cast("string"),
        (in_day / F.lit(MS_PER_HOUR)).cast("int"),
        (F.pmod(in_day, F.lit(MS_PER_HOUR)) / F.lit(60_000)).cast("int"),
        (F.pmod(in_day, F.lit(60_000)) / F.lit(1000)).cast("int"),
        F.pmod(in_day, F.lit(1000)).cast("int"),
    )
