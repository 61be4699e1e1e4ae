"""Hand-computed cases for the edge semantics of the operators."""

from __future__ import annotations

import random

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions import text
from churnscope.operators import events as ev
from churnscope.operators import explore, features, labels, profile
from churnscope.operators.ordering import count_value_changes, number_timeline


def _events(spark, rows):
    """Rows of (user_id, session_id, ts, page, level, artist) as full events."""
    full = []
    for user, session, ts, page, level, artist in rows:
        full.append(
            (ts, user, session, 0, page, "Logged In", "GET", 200, level, artist, None, None,
             None, None, "M" if user else None, None, None, None)
        )
    return spark.createDataFrame(full, S.EVENT_SCHEMA)


# A small made-up log: users a-d, and three anonymous rows.
FIXTURE = [
    ("a", 1, 1000, "NextSong", "free", "X"),
    ("a", 1, 2000, "NextSong", "free", "X"),
    ("a", 1, 3000, "Thumbs Up", "free", None),
    ("a", 2, 4000, "NextSong", "paid", "Y"),
    ("a", 3, 5000, "Home", "free", None),
    ("b", 1, 1000, "NextSong", "paid", "Z"),
    ("b", 1, 2000, "Cancellation Confirmation", "paid", None),
    ("c", 7, 1000, "Home", "free", None),
    ("d", 8, 1000, "Cancellation Confirmation", "free", None),
    ("d", 8, 2000, "Home", "free", None),
    ("d", 9, 3000, "Cancellation Confirmation", "free", None),
    ("d", 9, 4000, "Home", "free", None),
    ("", 5, 1000, "Home", "free", None),
    ("\t", 5, 2000, "Home", "free", None),
    (None, 5, 3000, "Home", "free", None),
]


def test_blank_pattern_equals_python_isspace(spark):
    chars = [chr(c) for c in range(0x3100) if not (0xD800 <= c <= 0xDFFF)]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c for r in df.where(text.is_blank("c")).collect()}
    assert got == {c for c in chars if c.isspace()}
    assert spark.createDataFrame([("",), (" a ",), (None,)], "c string").where(text.is_blank("c")).count() == 1


def test_cleaning_keeps_twelve_rows(spark):
    df = _events(spark, FIXTURE)
    assert ev.clean_events(df).count() == 12
    assert ev.anonymous_events(df).count() == 2
    nulls = {r.column_name: r.null_count for r in profile.null_counts(df).collect()}
    assert nulls["user_id"] == 1
    blanks = {r.column_name: r.blank_count for r in profile.blank_counts(df).collect()}
    assert blanks["user_id"] == 2


def test_feature_values_by_hand(spark):
    df = ev.clean_events(_events(spark, FIXTURE))
    got = {r.user_id: r for r in features.feature_matrix(df).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    want = {
        "a": (0, 1.5, 1.0, 1.0, 1.33, 2),
        "b": (1, 1.0, 0.0, 0.0, 2.0, 0),
        "c": (0, 0.0, 0.0, 1.0, 1.0, 0),
        "d": (1, 0.0, 0.0, 1.0, 1.0, 0),
    }
    for user, (churned, songs, thumbs, home, artists, changes) in want.items():
        r = got[user]
        assert (r.churned, r.avg_songs, r.avg_thumbs_up, r.avg_home_views, r.avg_artists, r.n_level_changes) == (
            churned, songs, thumbs, home, artists, changes
        ), user


def test_remaining_cancellations_and_timeline(spark):
    df = ev.clean_events(_events(spark, FIXTURE))
    marks = {(r.user_id, r.ts): r.remaining_cancellations for r in labels.mark_remaining_cancellations(df).collect()}
    assert [marks[("d", t)] for t in (1000, 2000, 3000, 4000)] == [2, 1, 1, 0]
    assert marks[("a", 1000)] == 0
    timeline = labels.user_timeline(df).collect()
    seqs = {}
    for r in timeline:
        seqs.setdefault(r.user_id, []).append((r.seq, r.ts))
    for user, pairs in seqs.items():
        pairs.sort()
        assert [s for s, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [t for _, t in pairs] == sorted(t for _, t in pairs)


def test_labels_one_row_per_user(spark):
    df = ev.clean_events(_events(spark, FIXTURE))
    got = {r.user_id: r.churned for r in labels.user_labels(df).collect()}
    assert got == {"a": 0, "b": 1, "c": 0, "d": 1}


def test_never_null_pages(spark):
    df = ev.clean_events(_events(spark, FIXTURE))
    never = {r.page for r in profile.pages_never_null(df, ["artist"]).collect()}
    assert never == {"NextSong"}


def test_level_changes_across_buckets_and_ties(spark):
    # Made-up rows: changes inside one bucket, across bucket edges and at
    # equal times ordered by level.
    rows = [
        ("u", 1, 599_999, "NextSong", "free", None),
        ("u", 1, 600_000, "NextSong", "paid", None),
        ("u", 1, 600_000, "NextSong", "free", None),
        ("u", 2, 1_800_000, "NextSong", "free", None),
        ("u", 2, 5_000_000, "NextSong", "paid", None),
        ("v", 1, 10, "NextSong", "paid", None),
    ]
    df = _events(spark, rows)
    got = {r.user_id: r.n_level_changes for r in count_value_changes(df, bucket_ms=600_000).collect()}
    # Order: free@599999, free@600000, paid@600000, free, paid -> 3 changes.
    assert got == {"u": 3, "v": 0}
    small = {r.user_id: r.n_level_changes for r in count_value_changes(df, bucket_ms=1).collect()}
    assert small == got
    numbered = number_timeline(df, (S.TS, S.SESSION, S.ITEM, S.PAGE, S.LEVEL), bucket_ms=1000)
    assert sorted(r.seq for r in numbered.where("user_id = 'u'").collect()) == [1, 2, 3, 4, 5]


def test_calendar_parts_across_year_end(spark):
    t = int(dt.datetime(2025, 12, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = _events(spark, [("a", 1, t, "NextSong", "free", "X"), ("a", 1, t + 1, "NextSong", "free", "X")])
    parts = ev.add_time_parts(df).orderBy("ts").collect()
    assert parts[0].dt_string == "2025-12-31 23:59:59.999"
    assert (parts[0].year, parts[0].month, parts[0].day, parts[0].hour) == (2025, 12, 31, 23)
    assert parts[1].dt_string == "2026-01-01 00:00:00.000"
    assert (parts[1].year, parts[1].month, parts[1].day, parts[1].hour) == (2026, 1, 1, 0)
    months = {(r.year, r.month) for r in explore.active_months(df).collect()}
    assert months == {(2025, 12), (2026, 1)}
    cum = explore.daily_cumulative(df).orderBy("day").collect()
    assert [r.cumulative_pct for r in cum] == [50.0, 100.0]


def test_short_labels_and_top_ties(spark):
    values = ["x" * 24, "y" * 25, "z" * 26, "b", "a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.l for r in df.select("v", text.short_label("v").alias("l")).collect()}
    assert got["x" * 24] == "x" * 24
    assert got["y" * 25] == "y" * 25 + "..."
    assert got["z" * 26] == "z" * 25 + "..."
    top = explore.top_values(df, "v", 2).collect()
    assert [(r.rank, r.v) for r in top] == [(1, "a"), (2, "b")]


def test_exact_half_up_rounding(spark):
    from churnscope.functions.numeric import round_quotient_half_up

    df = spark.createDataFrame([(41, 40), (1, 8), (3, 8), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r.q for r in df.select(round_quotient_half_up(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [1.03, 0.13, 0.38, 0.67, 0.0, None]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata"])
def test_time_parts_ignore_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = _events(spark, [("a", 1, 0, "NextSong", "free", "X")])
        r = ev.add_time_parts(df).first()
        assert (r.dt_string, r.hour, r.day) == ("1970-01-01 00:00:00.000", 0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_level_transitions_across_buckets(spark):
    from churnscope.operators.engagement import level_transitions

    # Made-up rows: changes inside a bucket, across bucket edges and at
    # equal times ordered by level.
    rows = [
        ("u", 1, 599_999, "NextSong", "free", None),
        ("u", 1, 600_000, "NextSong", "paid", None),
        ("u", 1, 600_000, "NextSong", "free", None),
        ("u", 2, 1_800_000, "NextSong", "free", None),
        ("u", 2, 5_000_000, "NextSong", "paid", None),
        ("v", 1, 10, "NextSong", "paid", None),
    ]
    df = _events(spark, rows)
    want = [(600_000, "free", "paid"), (5_000_000, "free", "paid")]
    for width in (600_000, 1, 10_000_000):
        got = sorted((r.ts, r.from_level, r.to_level) for r in level_transitions(df, width).collect())
        # free@599999, free@600000, paid@600000, free@1800000, paid@5000000
        assert got == [(600_000, "free", "paid"), (1_800_000, "paid", "free"), (5_000_000, "free", "paid")]
    assert want[0] in got
    changes = {r.user_id: r.n_level_changes for r in count_value_changes(df).collect()}
    assert changes["u"] == 3


def test_quoted_page_names_and_two_genders(spark):
    # Made-up rows: a page name with quotes, and one user seen as M, F and NULL.
    full = [
        (1000, "g", 1, 0, "It's \"odd\"", "Logged In", "GET", 200, "free", None, None, None, None, None, "M", None, None, None),
        (2000, "g", 1, 1, "NextSong", "Logged In", "GET", 200, "free", "A", "s", 1.0, None, None, "F", None, None, None),
        (3000, "g", 2, 0, "Home", "Logged In", "GET", 200, "free", None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(full, S.EVENT_SCHEMA)
    assert ev.filter_page(df, "It's \"odd\"").count() == 1
    counts = {r.page: r.n for r in explore.value_counts(df, "page").collect()}
    assert counts["It's \"odd\""] == 1
    matrix = features.feature_matrix(df).collect()
    assert len(matrix) == 1 and matrix[0].gender == "M"
    pairs = {(r.user_id, r.gender) for r in labels.user_attribute_pairs(df, "gender").collect()}
    assert pairs == {("g", "M"), ("g", "F"), ("g", None)}


def test_level_changes_equal_a_plain_loop_where_levels_touch(spark):
    random.seed(7)
    day = 86_400_000
    # Some times are shared and some days go back and forth between levels.
    rows = [(random.choice(["a", "b", "c", None]), random.randrange(8) * day + random.randrange(4), random.randrange(3), k, random.choice(["free", "free", "paid", None]), random.choice("FM")) for k in range(60)]
    rows += [("calm", k * day // 4, 1, k, "free" if k < 20 else "paid", None) for k in range(40)]
    df = spark.createDataFrame(rows, "user_id string, ts long, session_id long, item_in_session int, level string, gender string")
    want = {}
    for user in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == user), key=lambda r: r[1:4])
        genders = [r[5] for r in own if r[5]]
        want[user] = (sum(x[4] != y[4] for x, y in zip(own, own[1:])), max(genders, default=None))
    for width in (day, 1):
        got = count_value_changes(df, bucket_ms=width, greatest=("gender",)).collect()
        assert len(got) == len(want)
        assert {r.user_id: (r.n_level_changes, r.gender) for r in got} == want


def test_groups_of_artists_carry_no_page_counts(spark):
    events = spark.createDataFrame([], S.EVENT_SCHEMA)
    plan = features.feature_matrix(events)._jdf.queryExecution().analyzed().toString()
    by_artist = [line for line in plan.splitlines() if "Aggregate [" in line and S.ARTIST in line.split("Aggregate [")[1].split("]")[0]]
    assert by_artist
    assert not any("NextSong" in line for line in by_artist)
