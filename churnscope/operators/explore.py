"""Exploration: value counts, top-N reports, calendar series, users per value.

Counts are grouped aggregations with map-side partial aggregation, so a hot
value (a very popular artist, the venue account) is combined inside each
task before anything is shuffled. Top-N reports use ``orderBy().limit()``
(a per-partition top-N, then a merge) or ``row_number() <= N``, which Spark
turns into a partial group limit ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions import text, time
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history, filter_page

# Views of the category overview: per-row value counts of these columns ...
OVERVIEW_ROW_VIEWS = ("artist", "song", "page", "location", "auth", "user_agent", "gender", "level")
# ... and distinct users per value of these, as (view name, column).
OVERVIEW_USER_VIEWS = (("users_by_gender", "gender"), ("users_by_level", "level"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, most frequent first (ties by value)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
    )


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL values: rank, value, count. Ties are
    broken by value in code-point order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(column)).limit(n)
    # The window runs over at most n rows, after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column))).cast("int").alias("rank"),
        column,
        "n",
    )


def approx_top_values(df: DataFrame, column: str, n: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Estimated heaviest ``n`` non-NULL values and their counts, from a
    mergeable frequent-items sketch built per partition and merged once.
    Memory per task is bounded by ``max_items_tracked``, whatever the data
    size or skew."""
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {int(n)}, {int(max_items_tracked)})").alias("top")
    )
    return sketch.select(F.inline("top")).toDF(column, "approx_count")


def overview(events: DataFrame, n: int = 10, width: int = 25) -> DataFrame:
    """Top ``n`` values of several categorical views at once, with labels cut
    to ``width`` characters: view, rank, value, label, n."""
    value_views = F.inline(
        F.array(*[F.struct(F.lit(c).alias("view"), F.col(c).cast("string").alias("value")) for c in OVERVIEW_ROW_VIEWS])
    )
    per_row = (
        events.select(value_views)
        .where(F.col("value").isNotNull())
        .groupBy("view", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    user_views = F.inline(
        F.array(*[F.struct(F.lit(v).alias("view"), F.col(c).cast("string").alias("value")) for v, c in OVERVIEW_USER_VIEWS])
    )
    per_user = (
        events.select(S.USER, user_views)
        .distinct()
        .groupBy("view", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_row.unionByName(per_user)
    w = Window.partitionBy("view").orderBy(F.desc("n"), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "view", F.col("rank").cast("int"), "value", text.short_label("value", width).alias("label"), "n"
    )


def song_plays_by(events: DataFrame, part_name: str, part: Column) -> DataFrame:
    """Song plays grouped by one calendar part; empty parts are absent."""
    return (
        filter_page(events, S.SONG_PAGE)
        .groupBy(part.alias(part_name))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def active_months(events: DataFrame, ts_col: str = S.TS) -> DataFrame:
    """Distinct (year, month) of the events, in UTC."""
    d = time.utc_date(F.col(ts_col))
    return events.select(F.year(d).alias("year"), F.month(d).alias("month")).distinct()


def daily_cumulative(events: DataFrame, ts_col: str = S.TS) -> DataFrame:
    """Events per UTC day and the running percentage of all events.

    The running sum is a window over the daily rows, one row per calendar
    day, so its size is bounded by the time span, not the data volume.
    """
    daily = events.groupBy(time.utc_date(F.col(ts_col)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return daily.select("day", "n", (F.lit(100.0) * running / total).alias("cumulative_pct"))


def users_per_value(events: DataFrame, columns: list[str], user_col: str = S.USER) -> DataFrame:
    """Distinct users per value of each column; NULL is its own group and a
    user counts under every value they had."""
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        events.select(user_col, pairs)
        .distinct()
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def distinct_per_day(events: DataFrame, user_col: str = S.USER, ts_col: str = S.TS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return events.groupBy(time.utc_date(F.col(ts_col)).alias("day")).agg(
        F.approx_count_distinct(user_col, rsd).alias("approx_users")
    )


# Jobs over the stored tables.


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean events per page."""
    return value_counts(clean_history(spark, root), "page")


def top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten artists with most clean rows."""
    return top_values(clean_history(spark, root), "artist", 10)


def approx_top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ten most played artists."""
    plays = filter_page(clean_history(spark, root), S.SONG_PAGE)
    return approx_top_values(plays, "artist", 10).withColumnRenamed("approx_count", "approx_plays")


def category_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return overview(clean_history(spark, root))


def song_plays_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return song_plays_by(clean_history(spark, root), "hour", time.utc_hour(F.col(S.TS)))


def song_plays_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return song_plays_by(clean_history(spark, root), "month", F.month(time.utc_date(F.col(S.TS))))


def active_months_job(spark: SparkSession, root: str) -> DataFrame:
    return active_months(clean_history(spark, root))


def daily_cumulative_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_cumulative(clean_history(spark, root))


def users_per_value_job(spark: SparkSession, root: str) -> DataFrame:
    return users_per_value(clean_history(spark, root), ["level", "gender"])


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_per_day(clean_history(spark, root))


_CLEAN = f"(SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"
_TS = "make_timestamp(ts * 1000)"
VALUE_COUNTS_SQL = f"SELECT page, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} WHERE page IS NOT NULL GROUP BY page"
TOP_ARTISTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, artist) AS INTEGER) AS rank, artist, n FROM "
    f"(SELECT artist, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} WHERE artist IS NOT NULL GROUP BY artist) "
    "QUALIFY rank <= 10"
)
SONG_PLAYS_BY_HOUR_SQL = (
    f"SELECT CAST(hour({_TS}) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays FROM {_CLEAN} "
    "WHERE page = 'NextSong' GROUP BY 1"
)
SONG_PLAYS_BY_MONTH_SQL = (
    f"SELECT CAST(month({_TS}) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS plays FROM {_CLEAN} "
    "WHERE page = 'NextSong' GROUP BY 1"
)
ACTIVE_MONTHS_SQL = (
    f"SELECT DISTINCT CAST(year({_TS}) AS INTEGER) AS year, CAST(month({_TS}) AS INTEGER) AS month FROM {_CLEAN}"
)
DAILY_CUMULATIVE_SQL = (
    f"WITH d AS (SELECT CAST({_TS} AS DATE) AS day, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} GROUP BY 1) "
    "SELECT day, n, 100.0 * sum(n) OVER (ORDER BY day) / sum(n) OVER () AS cumulative_pct FROM d"
)
USERS_PER_VALUE_SQL = (
    f"SELECT 'level' AS column_name, level AS value, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users "
    f"FROM {_CLEAN} GROUP BY level UNION ALL "
    f"SELECT 'gender', gender, CAST(count(DISTINCT user_id) AS BIGINT) FROM {_CLEAN} GROUP BY gender"
)
_OV_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS view, {c}::VARCHAR AS value, count(*) AS n FROM {_CLEAN} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in OVERVIEW_ROW_VIEWS
)
_OV_USERS = " UNION ALL ".join(
    f"SELECT '{v}' AS view, {c}::VARCHAR AS value, count(DISTINCT user_id) AS n FROM {_CLEAN} GROUP BY {c}"
    for v, c in OVERVIEW_USER_VIEWS
)
CATEGORY_OVERVIEW_SQL = (
    f"WITH c AS ({_OV_ROWS} UNION ALL {_OV_USERS}), r AS (SELECT view, value, CAST(n AS BIGINT) AS n, "
    "CAST(row_number() OVER (PARTITION BY view ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c) "
    "SELECT view, rank, value, CASE WHEN length(value) >= 25 THEN substring(value, 1, 25) || '...' ELSE value END AS label, n "
    "FROM r WHERE rank <= 10"
)
