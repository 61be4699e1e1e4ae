"""Per-user behaviour features and the churn feature matrix.

The matrix is built without joining one statistic at a time. It takes three
grouped passes:

1. (user, session): page counts per session, then per user the averages over
   the sessions that contain each page, exact half-up rounding, lifetime counts
   and the label.
2. (user, session, artist): distinct artists per session, NULL included. These
   are nearly as many groups as events, so combining them before a shuffle
   gains little. They are dealt out by session and shuffled only once.
3. Level changes need event order; they come from the bucketed ordered pass in
   ``ordering``, which also carries each user's greatest gender.

No pass brings all events of a user together: the hot account is dealt out by
session or by time, and reduced before its parts meet. The per-user results join on the user key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.numeric import round_quotient_half_up
from churnscope.operators.events import CLEAN_FILTER_SQL, cancel_flag, clean_history, filter_page
from churnscope.operators.ordering import DEFAULT_BUCKET_MS, count_value_changes
from churnscope.sources.tables import new_work_dir

SESSION_PAGES = list(S.SESSION_PAGE_FEATURES) + list(S.SESSION_PAGE_FEATURES_AFTER_ARTISTS)


def _page_count(page: str) -> Column:
    return F.count_if(F.col(S.PAGE) == F.lit(page))


def session_event_counts(events: DataFrame, page: str) -> DataFrame:
    """Occurrences of one page per (user, session) that has it."""
    return filter_page(events, page).groupBy(S.USER, S.SESSION).agg(F.count(F.lit(1)).alias("n"))


def avg_per_session(events: DataFrame, page: str, out_col: str) -> DataFrame:
    """Per user with the page: mean count per session over the sessions that
    contain it, rounded half up to 2 decimals (never below 1)."""
    per_session = session_event_counts(events, page)
    return per_session.groupBy(S.USER).agg(
        round_quotient_half_up(F.sum("n"), F.count(F.lit(1))).alias(out_col)
    )


def event_count_per_user(events: DataFrame, page: str, out_col: str) -> DataFrame:
    """Per user with the page: its lifetime count."""
    return filter_page(events, page).groupBy(S.USER).agg(F.count(F.lit(1)).alias(out_col))


def avg_distinct_artists_per_session(events: DataFrame, out_col: str = "avg_artists") -> DataFrame:
    """Per user: mean over all sessions of distinct artist values, a NULL
    artist counting as one value; rounded half up to 2 decimals."""
    # Dealt out by session, artists are told apart and counted in one place.
    dealt = events.select(S.USER, S.SESSION, S.ARTIST).repartition(S.USER, S.SESSION)
    per_artist = dealt.groupBy(S.USER, S.SESSION, S.ARTIST).agg(F.count(F.lit(1)).alias("_r"))
    per_session = per_artist.groupBy(S.USER, S.SESSION).agg(F.count(F.lit(1)).alias("_a"))
    return per_session.groupBy(S.USER).agg(
        round_quotient_half_up(F.sum("_a"), F.count(F.lit(1))).alias(out_col)
    )


def level_changes(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per user: adjacent events (by ts, session, item, level) whose level
    differs."""
    return count_value_changes(events, S.LEVEL, bucket_ms=bucket_ms)


def feature_matrix(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per user of clean ``events``: user_id, churned, 15 session
    averages, n_level_changes, n_downgrades, n_upgrades, gender."""
    page_counts = [
        _page_count(page).alias(f"_c{i}") for i, (_, page) in enumerate(SESSION_PAGES)
    ] + [_page_count(page).alias(f"_t{i}") for i, (_, page) in enumerate(S.USER_PAGE_COUNTS)]
    per_session = events.groupBy(S.USER, S.SESSION).agg(*page_counts, F.max(cancel_flag()).alias("_cancel"))
    averages = [
        F.coalesce(
            round_quotient_half_up(F.sum(f"_c{i}"), F.count_if(F.col(f"_c{i}") > 0)), F.lit(0.0)
        ).alias(name)
        for i, (name, _) in enumerate(SESSION_PAGES)
    ]
    per_user = per_session.groupBy(S.USER).agg(
        F.max("_cancel").cast("int").alias("churned"),
        *averages,
        *[F.sum(f"_t{i}").cast("bigint").alias(name) for i, (name, _) in enumerate(S.USER_PAGE_COUNTS)],
    )
    # The ordered pass also carries the greatest gender per user.
    ordered = count_value_changes(events, S.LEVEL, bucket_ms=bucket_ms, greatest=(S.GENDER,))
    artists = avg_distinct_artists_per_session(events)
    matrix = per_user.join(artists, S.USER, "left").join(ordered, S.USER, "left").withColumn(
        "n_level_changes", F.coalesce(F.col("n_level_changes"), F.lit(0).cast("bigint"))
    )
    return matrix.select(*S.FEATURE_MATRIX_COLUMNS)


# Jobs over the stored tables.


def session_thumbs_up_job(spark: SparkSession, root: str) -> DataFrame:
    return session_event_counts(clean_history(spark, root), "Thumbs Up")


def avg_adverts_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_per_session(clean_history(spark, root), "Roll Advert", "avg_adverts")


def downgrades_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    return event_count_per_user(clean_history(spark, root), "Submit Downgrade", "n_downgrades")


def avg_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_distinct_artists_per_session(clean_history(spark, root))


def level_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return level_changes(clean_history(spark, root))


def feature_matrix_from(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix of the stored history, without storing it."""
    return feature_matrix(clean_history(spark, root))


def store_feature_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Write the matrix as Parquet (failing if ``path`` exists) and return
    the stored copy."""
    matrix.write.mode("errorifexists").parquet(path)
    return matrix.sparkSession.read.parquet(path)


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature matrix of the stored history and store it."""
    return store_feature_matrix(feature_matrix_from(spark, root), new_work_dir(spark, "feature-matrix"))


# SQL statement of each statistic in the plain one-subquery-per-feature form,
# independent of the single-pass plan above.
_CLEAN = f"(SELECT * FROM listen_events WHERE {CLEAN_FILTER_SQL})"


def _round2(num: str, den: str) -> str:
    return f"(((200 * ({num}) + ({den})) // (2 * ({den}))) / 100.0)::DOUBLE"


SESSION_THUMBS_UP_SQL = (
    f"SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} WHERE page = 'Thumbs Up' "
    "GROUP BY user_id, session_id"
)
AVG_ADVERTS_SQL = (
    f"SELECT user_id, {_round2('sum(n)', 'count(*)')} AS avg_adverts FROM (SELECT user_id, session_id, count(*) AS n "
    f"FROM {_CLEAN} WHERE page = 'Roll Advert' GROUP BY 1, 2) GROUP BY user_id"
)
DOWNGRADES_PER_USER_SQL = (
    f"SELECT user_id, CAST(count(*) AS BIGINT) AS n_downgrades FROM {_CLEAN} WHERE page = 'Submit Downgrade' "
    "GROUP BY user_id"
)
AVG_ARTISTS_SQL = (
    f"SELECT user_id, {_round2('sum(a)', 'count(*)')} AS avg_artists FROM (SELECT user_id, session_id, "
    "count(DISTINCT artist) + max(CASE WHEN artist IS NULL THEN 1 ELSE 0 END) AS a "
    f"FROM {_CLEAN} GROUP BY 1, 2) GROUP BY user_id"
)
def _level_changes_sql(source: str = _CLEAN) -> str:
    return (
        "SELECT user_id, CAST(count(*) FILTER (WHERE nxt IS NOT NULL AND nxt IS DISTINCT FROM level) AS BIGINT) "
        "AS n_level_changes FROM (SELECT user_id, level, lead(level) OVER (PARTITION BY user_id "
        f"ORDER BY ts, session_id, item_in_session, level) AS nxt FROM {source}) GROUP BY user_id"
    )


LEVEL_CHANGES_SQL = _level_changes_sql()


def _avg_feature_sql(name: str, page: str, source: str = _CLEAN) -> str:
    return (
        f"LEFT JOIN (SELECT user_id, {_round2('sum(n)', 'count(*)')} AS {name} FROM (SELECT user_id, session_id, "
        f"count(*) AS n FROM {source} WHERE page = '{page}' GROUP BY 1, 2) GROUP BY 1) USING (user_id)"
    )


def _feature_matrix_sql(source: str = _CLEAN) -> str:
    joins = [
        f"LEFT JOIN (SELECT user_id, {_round2('sum(a)', 'count(*)')} AS avg_artists FROM (SELECT user_id, session_id, "
        "count(DISTINCT artist) + max(CASE WHEN artist IS NULL THEN 1 ELSE 0 END) AS a "
        f"FROM {source} GROUP BY 1, 2) GROUP BY 1) USING (user_id)",
        f"LEFT JOIN ({_level_changes_sql(source)}) USING (user_id)",
    ]
    joins += [_avg_feature_sql(name, page, source) for name, page in SESSION_PAGES]
    joins += [
        f"LEFT JOIN (SELECT user_id, count(*) AS {name} FROM {source} WHERE page = '{page}' GROUP BY 1) USING (user_id)"
        for name, page in S.USER_PAGE_COUNTS
    ]
    cols = []
    for c in S.FEATURE_MATRIX_COLUMNS:
        if c == "user_id":
            cols.append("u.user_id")
        elif c == "churned":
            cols.append("u.churned")
        elif c == "gender":
            cols.append("u.gender")
        elif c.startswith("avg_"):
            cols.append(f"coalesce({c}, 0.0)::DOUBLE AS {c}")
        else:
            cols.append(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}")
    base = (
        "(SELECT user_id, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churned, "
        f"max(gender) AS gender FROM {source} GROUP BY user_id) u"
    )
    return f"SELECT {', '.join(cols)} FROM {base} " + " ".join(joins)


FEATURE_MATRIX_SQL = _feature_matrix_sql()

# Forward churn: features before a cutoff 28 days before the last clean
# event; label from cancellations at or after it; users who cancelled before
# the cutoff left out.
_CUTOFF = f"(SELECT max(ts) - CAST(2419200000 AS BIGINT) FROM {_CLEAN})"
_BEFORE = f"(SELECT * FROM {_CLEAN} WHERE ts < {_CUTOFF})"
FORWARD_CHURN_DATASET_SQL = (
    "SELECT m.user_id, CAST(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS churned, "
    + ", ".join(f"m.{c}" for c in S.FEATURE_MATRIX_COLUMNS[2:])
    + f" FROM ({_feature_matrix_sql(_BEFORE)}) m LEFT JOIN (SELECT DISTINCT user_id FROM {_CLEAN} "
    f"WHERE ts >= {_CUTOFF} AND page = 'Cancellation Confirmation') a USING (user_id) WHERE m.churned = 0"
)


def forward_churn_dataset(events: DataFrame, cutoff_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Features from clean events before ``cutoff_ms``; churned = 1 when the
    user confirms a cancellation at or after it. Users who had already
    cancelled before the cutoff are left out. Columns as the feature
    matrix."""
    before = events.where(F.col(S.TS) < F.lit(cutoff_ms))
    matrix = feature_matrix(before, bucket_ms).where(F.col("churned") == 0).drop("churned")
    later = (
        events.where((F.col(S.TS) >= F.lit(cutoff_ms)) & (F.col(S.PAGE) == F.lit(S.CANCEL_PAGE)))
        .select(S.USER)
        .distinct()
        .withColumn("churned", F.lit(1))
    )
    labelled = matrix.join(later, S.USER, "left").withColumn(
        "churned", F.coalesce(F.col("churned"), F.lit(0)).cast("int")
    )
    return labelled.select(*S.FEATURE_MATRIX_COLUMNS)


FORWARD_HORIZON_MS = 28 * 86_400_000


def forward_churn_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Forward churn rows with the cutoff 28 days before the last event. An
    empty history gives no rows."""
    events = clean_history(spark, root)
    last = events.agg(F.max(S.TS)).first()[0] or 0
    return forward_churn_dataset(events, last - FORWARD_HORIZON_MS)
