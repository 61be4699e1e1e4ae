"""Joins between events by time: the last event before another one, and the
events in a span of time before another one.

Both cut each user's timeline into stretches of time and join within them, so
the work of one busy user is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import MS_PER_HOUR
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history
from churnscope.operators.joins import join_checked_broadcast
from churnscope.operators.ordering import DEFAULT_BUCKET_MS, time_bucket

LOG_ORDER = (S.TS, S.SESSION, S.ITEM)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    values: Sequence[str],
    by: str = S.USER,
    order: Sequence[str] = LOG_ORDER,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Every row of ``left`` with the ``values`` of the last ``right`` row of
    the same ``by`` at or before it, or NULL if there is none. Columns of
    ``left`` with these names are replaced.

    ``order`` holds the columns that both are ordered by, a time in ms first.
    Of ``right`` rows equal in all of them the one with the greatest values
    counts, NULL being the smallest. NULL times and ``by`` match nothing.

    Both sides are one timeline, in which the last known values are carried
    forward inside each time bucket. A bucket starts with the last values of
    the buckets before it, which come from one row per bucket."""
    left = left.drop(*values)
    key, value = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*values)
    steps = [f"_o{i}" for i in range(len(order))]
    known = right.where(F.col(by).isNotNull() & F.col(order[0]).isNotNull())
    known = known.select(F.col(by).alias("_by"), *key, value.alias("_value"), F.lit(None).cast(_row_type(left)).alias("_row"))
    asked = left.select(F.col(by).alias("_by"), *key, F.lit(None).cast(known.schema["_value"].dataType).alias("_value"), F.struct("*").alias("_row"))
    rows = known.union(asked).withColumn("_bucket", time_bucket("_o0", bucket_ms))

    last = F.max(F.when(F.col("_value").isNotNull(), F.struct(*steps, "_value"))).alias("_last")
    buckets = rows.groupBy("_by", "_bucket").agg(last, F.max(F.col("_row").isNotNull()).alias("_asked"))
    earlier = Window.partitionBy("_by").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)).where("_asked AND _last IS NOT NULL")
    carried = carried.select("_by", *(F.lit(None).cast(rows.schema[s].dataType).alias(s) for s in steps), "_last._value", F.lit(None).cast(_row_type(left)).alias("_row"), "_bucket")

    # NULL comes first: the carried values before all rows of their bucket,
    # and of rows at the same place those of ``right`` before those of ``left``.
    in_order = Window.partitionBy("_by", "_bucket").orderBy(*steps, F.col("_row").isNotNull(), "_value")
    found = rows.union(carried).withColumn("_value", F.last("_value", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where(F.col("_row").isNotNull()).select("_row.*", "_value.*")


def _row_type(rows: DataFrame) -> str:
    return rows.select(F.struct("*").alias("row")).schema["row"].dataType


def rows_before(rows: DataFrame, anchors: DataFrame, width_ms: int, by: str = S.USER, ts: str = S.TS) -> DataFrame:
    """Pairs of an anchor and a row of the same ``by`` whose time lies in the
    ``width_ms`` before the anchor's: at its start or later, and before the
    anchor. ``anchors`` has ``by``, ``anchor_ts`` and columns of its own names.

    Time is cut into bins of that width. Each row lies in one bin and each
    anchor's span in two at most, so a pair meets once, and rows only meet the
    anchors of their own user and time."""
    start, end = F.col("anchor_ts") - width_ms, F.col("anchor_ts") - 1
    bins = F.explode(F.sequence(time_bucket(start, width_ms), time_bucket(end, width_ms)))
    near = join_checked_broadcast(rows.withColumn("_bin", time_bucket(ts, width_ms)), anchors.withColumn("_bin", bins), [by, "_bin"], "inner")
    return near.where((F.col(ts) >= start) & (F.col(ts) <= end)).drop("_bin")


def song_ratings(events: DataFrame) -> DataFrame:
    """Plays and votes per (artist, song). A vote, thumbs up or down, goes to
    the song its user played last, in whatever session; without one it goes to
    NULL. Songs without votes have a NULL approval."""
    page, song = F.col(S.PAGE), [S.ARTIST, "song"]
    plays = events.where(page == S.SONG_PAGE)
    votes = events.where(page.isin("Thumbs Up", "Thumbs Down")).select(S.USER, *LOG_ORDER, S.PAGE)
    votes = as_of_join(votes, plays.select(S.USER, *LOG_ORDER, *song), song)
    rows = plays.select(*song, S.PAGE).union(votes.select(*song, S.PAGE))
    names = {"plays": S.SONG_PAGE, "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down"}
    counts = rows.groupBy(*song).agg(*(F.count_if(page == name).alias(c) for c, name in names.items()))
    return counts.withColumn("approval", F.col("thumbs_up") / F.nullif(F.col("thumbs_up") + F.col("thumbs_down"), F.lit(0)))


def events_before_exit(events: DataFrame, exit_pages: Sequence[str] = ("Submit Downgrade", S.CANCEL_PAGE), width_ms: int = MS_PER_HOUR) -> DataFrame:
    """What users meet in the hour before they downgrade or cancel.

    One row per exit_page and page in the hours before it: n_exits, all exits
    of that kind; n_preceded, those with the page in their hour; n_events, how
    often it comes up in these hours; and lift, its share of all events there
    over its share of all events."""
    page = F.col(S.PAGE)
    exits = events.where(page.isin(*exit_pages)).select(S.USER, F.col(S.TS).alias("anchor_ts"), page.alias("exit_page")).distinct()
    hours = rows_before(events.select(S.USER, S.TS, S.PAGE), exits, width_ms)
    per_exit = hours.groupBy("exit_page", S.USER, "anchor_ts", S.PAGE).agg(F.count(F.lit(1)).alias("n"))
    # From here on there are no more rows than pages.
    found = per_exit.groupBy("exit_page", S.PAGE).agg(F.count(F.lit(1)).alias("n_preceded"), F.sum("n").alias("n_events"))
    found = found.withColumn("_in_hours", F.sum("n_events").over(Window.partitionBy("exit_page")))
    usual = events.groupBy(S.PAGE).agg(F.count(F.lit(1)).alias("_usual")).withColumn("_all", F.sum("_usual").over(Window.partitionBy(F.lit(1))))
    found = found.join(exits.groupBy("exit_page").agg(F.count(F.lit(1)).alias("n_exits")), "exit_page").join(usual, S.PAGE)
    lift: Column = (F.col("n_events") / F.col("_in_hours")) / (F.col("_usual") / F.col("_all"))
    return found.select("exit_page", S.PAGE, "n_exits", "n_preceded", "n_events", lift.alias("lift"))


def song_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return song_ratings(clean_history(spark, root))


def events_before_exit_job(spark: SparkSession, root: str) -> DataFrame:
    return events_before_exit(clean_history(spark, root))


_CLEAN = f"clean AS (SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"
SONG_RATINGS_SQL = f"""
WITH {_CLEAN},
ordered AS (
  SELECT user_id, page, artist, song, count(*) FILTER (WHERE page = 'NextSong') OVER (PARTITION BY user_id
    ORDER BY ts, session_id, item_in_session, page <> 'NextSong', artist NULLS FIRST, song NULLS FIRST ROWS UNBOUNDED PRECEDING) AS nth
  FROM clean WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down')),
plays AS (SELECT user_id, nth, artist, song FROM ordered WHERE page = 'NextSong'),
credited AS (
  SELECT o.page, p.artist, p.song FROM ordered o LEFT JOIN plays p ON o.user_id = p.user_id AND o.nth = p.nth)
SELECT artist, song, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
  count(*) FILTER (WHERE page = 'Thumbs Up') / nullif(count(*) FILTER (WHERE page <> 'NextSong'), 0) AS approval
FROM credited GROUP BY artist, song
"""
EVENTS_BEFORE_EXIT_SQL = f"""
WITH {_CLEAN},
exits AS (SELECT DISTINCT user_id, ts, page FROM clean WHERE page IN ('Submit Downgrade', 'Cancellation Confirmation')),
hours AS (
  SELECT x.page AS exit_page, x.user_id, x.ts, e.page FROM exits x
  JOIN clean e ON e.user_id = x.user_id AND e.ts >= x.ts - {MS_PER_HOUR} AND e.ts < x.ts)
SELECT exit_page, page, (SELECT count(*) FROM exits WHERE exits.page = exit_page) AS n_exits,
  count(DISTINCT (user_id, ts)) AS n_preceded, count(*) AS n_events,
  (count(*) / (SELECT count(*) FROM hours h WHERE h.exit_page = hours.exit_page))
    / ((SELECT count(*) FROM clean WHERE clean.page = hours.page) / (SELECT count(*) FROM clean)) AS lift
FROM hours GROUP BY exit_page, page
"""
