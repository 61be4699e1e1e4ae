"""How users come, stay and leave: month by month, by the age of their
accounts, and over the last 28 days."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import MS_PER_DAY, utc_date
from churnscope.operators.events import CLEAN_FILTER_SQL, cancel_flag, clean_history
from churnscope.operators.ordering import time_bucket
from churnscope.sources.tables import new_work_dir

WINDOW_DAYS = 28
#: Size of a sketch of distinct users, as a power of two. Its standard error is
#: 0.8 %, and it takes 16 KB at most.
SKETCH_SIZE = 14


def monthly_user_movement(events: DataFrame) -> DataFrame:
    """Users who are new, stay, return, cancel or silently stop, for every UTC
    month from the first to the last with events, months without any included.

    Each user is reduced to the months in which they were active. All else
    compares a month with the user's month before and after it."""
    active = events.groupBy(S.USER, F.trunc(utc_date(S.TS), "month").alias("month")).agg(F.max(cancel_flag()).alias("cancelled"))
    by_month = Window.partitionBy(S.USER).orderBy("month")
    before, after = F.lag("month").over(by_month), F.lead("month").over(by_month)
    users = active.select(
        "month",
        "cancelled",
        before.isNull().alias("new"),
        (before == F.add_months("month", -1)).alias("retained"),
        # Gone in the month after this one, without ever having cancelled.
        ((after.isNull() | (after > F.add_months("month", 1))) & (F.max("cancelled").over(by_month) == 0)).alias("lapses"),
    )
    counts = users.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("new").alias("new_users"),
        F.count_if("retained").alias("retained"),
        F.sum("cancelled").alias("cancelled"),
        F.count_if("lapses").alias("_lapses"),
    )
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    lapsed = counts.select(F.add_months("month", 1).alias("month"), F.col("_lapses").alias("lapsed"))
    every = months.join(counts, "month", "left").join(lapsed, "month", "left").fillna(0)
    returned = F.col("active") - F.col("new_users") - F.col("retained")
    rate = F.col("cancelled") / F.nullif(F.col("active"), F.lit(0))
    return every.select("month", "active", "new_users", "retained", returned.alias("returned"), "cancelled", "lapsed", rate.alias("churn_rate"))


def churn_survival_curve(events: DataFrame) -> DataFrame:
    """The share of users still subscribed at each age of their account, by
    the Kaplan-Meier estimate with late entry: users count only while the log
    covers them. One row per age, in days since sign-up, at which anyone
    cancels. Users without a sign-up time are left out.

    Users are reduced to when they enter and leave the log. Running sums of
    both give those at risk; there is one row per day of age."""
    cancelled = F.min(F.when(F.col(S.PAGE) == S.CANCEL_PAGE, F.col(S.TS)))
    users = events.groupBy(S.USER).agg(
        F.min("registration").alias("_signup"), F.min(S.TS).alias("_first"), F.max(S.TS).alias("_last"), cancelled.alias("_cancelled")
    ).where("_signup IS NOT NULL")
    first, last = (time_bucket(ts - F.col("_signup"), MS_PER_DAY) for ts in (F.col("_first"), F.coalesce("_cancelled", "_last")))
    ends = F.array(
        F.struct(first.alias("age"), F.lit(1).alias("enters"), F.lit(0).alias("leaves"), F.lit(0).alias("cancels")),
        F.struct(last.alias("age"), F.lit(0).alias("enters"), F.lit(1).alias("leaves"), F.col("_cancelled").isNotNull().cast("int").alias("cancels")),
    )
    ages = users.select(F.inline(ends)).groupBy("age").agg(*(F.sum(c).alias(c) for c in ("enters", "leaves", "cancels")))
    in_order = Window.orderBy("age")
    at_risk = F.sum("enters").over(in_order) - F.sum("leaves").over(in_order) + F.col("leaves")
    steps = ages.select(F.col("age").alias("age_days"), at_risk.alias("at_risk"), F.col("cancels").alias("cancelled")).where("cancelled > 0")
    return steps.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("age_days")))


def activity_report(events: DataFrame) -> DataFrame:
    """Events, song plays, users and cancelled users for every grouping by
    month, level and gender, from all three to none. ``grouped_by`` names the
    columns of the grouping, which tells a NULL gender from a subtotal.

    The log is read once and reduced to one row per user and combination
    before the subtotals are formed."""
    keys = ["month", S.LEVEL, S.GENDER]
    page = F.col(S.PAGE)
    rows = events.withColumn("month", F.trunc(utc_date(S.TS), "month")).groupBy(*keys, S.USER)
    rows = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(page == S.SONG_PAGE).alias("songs"), F.max(cancel_flag()).alias("cancelled"))
    groupings = [[*some, S.USER] for size in range(len(keys) + 1) for some in itertools.combinations(keys, size)]
    names = F.concat_ws(",", *(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys))
    users = rows.groupingSets([[F.col(c) for c in g] for g in groupings], *keys, S.USER).agg(
        names.alias("grouped_by"), F.sum("n").alias("n"), F.sum("songs").alias("songs"), F.max("cancelled").alias("cancelled")
    )
    return users.groupBy("grouped_by", *keys).agg(
        F.sum("n").alias("n_events"),
        F.sum("songs").alias("n_songs"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("cancelled").alias("n_cancelled"),
    )


def store_daily_users(events: DataFrame, folder: str) -> None:
    """Add a sketch of the distinct users of each UTC day in ``events`` to the
    table in ``folder``. Storing the same events again changes no estimate, and
    late events of a day are added to what it has."""
    sketch = F.hll_sketch_agg(S.USER, F.lit(SKETCH_SIZE)).alias("users")
    events.groupBy(utc_date(S.TS).alias("day")).agg(sketch).write.mode("append").parquet(folder)


def rolling_active_users(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``approx_users``, about the number of distinct users on each date and
    the ``days`` - 1 dates before it, from the sketches of ``store_daily_users``.
    Dates without events are included."""
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    one = daily.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    counted_on = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = one.select(counted_on.alias("day"), "users").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    return dates.join(merged, "day", "left").fillna(0)


def monthly_user_movement_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_user_movement(clean_history(spark, root))


def churn_survival_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_survival_curve(clean_history(spark, root))


def activity_report_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_report(clean_history(spark, root))


def rolling_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Users active in the last 28 days, for every day of the history."""
    folder = new_work_dir(spark, "daily-users")
    store_daily_users(clean_history(spark, root), folder)
    return rolling_active_users(spark.read.parquet(folder))


_CLEAN = f"clean AS (SELECT *, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month FROM listen_events WHERE {CLEAN_FILTER_SQL})"
MONTHLY_USER_MOVEMENT_SQL = f"""
WITH {_CLEAN},
active AS (SELECT DISTINCT user_id, month FROM clean),
cancels AS (SELECT DISTINCT user_id, month FROM clean WHERE page = 'Cancellation Confirmation'),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM clean),
marked AS (
  SELECT month, NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.month < a.month) AS is_new,
    EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH) AS stays FROM active a),
counts AS (
  SELECT m.month, (SELECT count(*) FROM marked a WHERE a.month = m.month) AS active,
    (SELECT count(*) FROM marked a WHERE a.month = m.month AND is_new) AS new_users,
    (SELECT count(*) FROM marked a WHERE a.month = m.month AND stays) AS retained,
    (SELECT count(*) FROM marked a WHERE a.month = m.month AND NOT is_new AND NOT stays) AS returned,
    (SELECT count(*) FROM cancels c WHERE c.month = m.month) AS cancelled FROM months m),
gone AS (
  SELECT CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lapsed FROM active a
  WHERE NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH)
    AND NOT EXISTS (FROM cancels c WHERE c.user_id = a.user_id AND c.month <= a.month) GROUP BY a.month)
SELECT counts.*, coalesce(lapsed, 0) AS lapsed, cancelled / nullif(active, 0) AS churn_rate FROM counts LEFT JOIN gone USING (month)
"""
CHURN_SURVIVAL_CURVE_SQL = f"""
WITH {_CLEAN},
users AS (
  SELECT min(registration) AS signup, min(ts) AS first_ts, min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS cancel_ts, max(ts) AS last_ts
  FROM clean GROUP BY user_id HAVING signup IS NOT NULL),
ages AS (
  SELECT CAST(floor((first_ts - signup) / {MS_PER_DAY}) AS BIGINT) AS first_age,
    CAST(floor((coalesce(cancel_ts, last_ts) - signup) / {MS_PER_DAY}) AS BIGINT) AS last_age, cancel_ts IS NOT NULL AS cancels FROM users),
steps AS (
  SELECT last_age AS age_days, (SELECT count(*) FROM ages b WHERE b.first_age <= a.last_age AND b.last_age >= a.last_age) AS at_risk, count(*) AS cancelled
  FROM ages a WHERE cancels GROUP BY last_age)
SELECT *, product(1 - cancelled / at_risk) OVER (ORDER BY age_days) AS survival FROM steps
"""
ACTIVITY_REPORT_SQL = f"""
WITH {_CLEAN}
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
    CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS grouped_by, month, level, gender,
  count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_songs, count(DISTINCT user_id) AS n_users,
  count(DISTINCT user_id) FILTER (WHERE page = 'Cancellation Confirmation') AS n_cancelled
FROM clean GROUP BY CUBE (month, level, gender)
"""
