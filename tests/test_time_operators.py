"""Operators on timelines against plain loops over small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnscope.operators import drift, ordering, retention, sessions, timelines

MINUTE = 60_000
DAY = 86_400_000


def log(spark, rows):
    """Events of (user_id, ts, page) with the other columns that are read."""
    rows = [(u, t, p, 1, i % 3, "free", None, 0) for i, (u, t, p) in enumerate(rows)]
    return spark.createDataFrame(rows, "user_id string, ts long, page string, session_id long, item_in_session int, level string, gender string, registration long").repartition(3)


def test_a_gap_of_exactly_thirty_minutes_does_not_end_a_session(spark):
    gap = 30 * MINUTE
    times = {"a": [0, gap, 2 * gap, 3 * gap + 1], "b": [5], "long": list(range(7, 100 * gap, 29 * MINUTE)), "-": [-gap - 1, 0]}
    rows = [(u, t, "Home") for u, ts in times.items() for t in ts] + [("a", 0, "Home")]
    found = {(r.user_id, r.session_no): (r.start_ts, r.end_ts, r.n_events) for r in sessions.inactivity_sessions(log(spark, rows)).collect()}
    assert found == {
        ("a", 1): (0, 2 * gap, 4), ("a", 2): (3 * gap + 1, 3 * gap + 1, 1), ("b", 1): (5, 5, 1),
        ("long", 1): (7, times["long"][-1], len(times["long"])), ("-", 1): (-gap - 1, -gap - 1, 1), ("-", 2): (0, 0, 1),
    }


@pytest.mark.parametrize("gap", [1, 7, 100])
def test_sessions_equal_a_pass_over_sorted_events(spark, gap):
    random.seed(gap)
    rows = [(random.choice("aab"), random.randrange(1500), "Home") for _ in range(300)]
    want = []
    for user in "ab":
        for t in sorted(t for u, t, _ in rows if u == user):
            if not want or want[-1][0] != user or t - want[-1][3] > gap:
                want.append([user, want[-1][1] + 1 if want and want[-1][0] == user else 1, t, t, 0])
            want[-1][3:] = [t, want[-1][4] + 1]
    assert sorted(map(list, sessions.inactivity_sessions(log(spark, rows), gap).collect())) == want


@pytest.mark.parametrize("bucket", [1, 10, 10_000])
def test_as_of_join_takes_the_last_row_at_or_before(spark, bucket):
    random.seed(bucket)
    left = [(random.choice(["a", "a", "b", None]), random.choice([None, *range(200)]), random.randrange(2), i) for i in range(150)]
    right = [(random.choice(["a", "c", "b", None]), random.choice([None, *range(200)]), random.randrange(2), random.choice([None, "x", "y"])) for _ in range(60)]
    found = timelines.as_of_join(
        spark.createDataFrame(left, "user_id string, ts long, step int, n long").withColumn("value", F.lit(1)).repartition(3),
        spark.createDataFrame(right, "user_id string, ts long, step int, value string").repartition(3), ["value"], order=("ts", "step"), bucket_ms=bucket,
    )
    assert found.columns == ["user_id", "ts", "step", "n", "value"]
    want = {}
    for user, ts, step, n in left:
        known = [(t, s, v or "") for u, t, s, v in right if None not in (u, t, ts) and u == user and (t, s) <= (ts, step)]
        want[n] = (max(known)[2] or None) if known else None
    assert {r.n: r.value for r in found.collect()} == want and found.count() == len(left)


def test_rows_before_an_anchor_meet_it_once(spark):
    random.seed(4)
    rows = [(random.choice("ab"), random.randrange(-50, 300), i) for i in range(200)]
    anchors = [(u, t) for u in "abc" for t in (0, 50, 51, 99, 100, 250)]
    found = timelines.rows_before(spark.createDataFrame(rows, "user_id string, ts long, n long"), spark.createDataFrame(anchors, "user_id string, anchor_ts long"), 50)
    want = sorted((u, a, n) for u, a in anchors for v, t, n in rows if u == v and a - 50 <= t < a)
    assert sorted((r.user_id, r.anchor_ts, r.n) for r in found.collect()) == want
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_month_without_events_is_listed_and_users_lapse_once(spark):
    def at(month: int, day: int = 5) -> int:
        return int(dt.datetime(2025, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = [("stays", at(m), "Home") for m in (1, 2, 4)] + [("gone", at(1), "Home"), ("cancels", at(1), "Cancellation Confirmation"), ("cancels", at(2), "Home"), ("new", at(4), "Home")]
    found = [tuple(r) for r in retention.monthly_user_movement(log(spark, rows)).orderBy("month").collect()]
    assert found == [
        (dt.date(2025, 1, 1), 3, 3, 0, 0, 1, 0, pytest.approx(1 / 3)),
        (dt.date(2025, 2, 1), 2, 0, 2, 0, 0, 1, 0.0),
        (dt.date(2025, 3, 1), 0, 0, 0, 0, 0, 1, None),
        (dt.date(2025, 4, 1), 2, 1, 0, 1, 0, 0, 0.0),
    ]
    assert retention.monthly_user_movement(log(spark, rows).where("false")).count() == 0


def test_survival_equals_a_plain_loop(spark):
    random.seed(9)
    rows, users = [], []
    for i in range(120):
        first = random.randrange(60)
        last = first + random.randrange(40)
        leaves = i % 3 == 0
        users.append((first, last, leaves))
        rows += [(f"u{i}", first * DAY + 5, "Home"), (f"u{i}", last * DAY + 9, "Cancellation Confirmation" if leaves else "Home")]
    want, alive = [], 1.0
    for age in sorted({last for _, last, leaves in users if leaves}):
        at_risk = sum(first <= age <= last for first, last, _ in users)
        cancelled = sum(leaves and last == age for _, last, leaves in users)
        alive *= 1 - cancelled / at_risk
        want.append((age, at_risk, cancelled, pytest.approx(alive)))
    found = retention.churn_survival_curve(log(spark, rows + rows[:9])).orderBy("age_days").collect()
    assert [tuple(r) for r in found] == want


def test_rolling_users_grow_by_one_day_at_a_time(spark, scratch_dir):
    random.seed(2)
    rows = [(f"u{random.randrange(900)}", day * DAY + random.randrange(DAY), "Home") for day in [*range(10), *range(50, 55)] for _ in range(200)]
    whole, daily = f"{scratch_dir}/whole", f"{scratch_dir}/daily"
    events = log(spark, rows)
    retention.store_daily_users(events, whole)
    for upto in (3, 9, 52, 55):  # the last days come late, and some twice
        retention.store_daily_users(events.where((F.col("ts") < upto * DAY) & (F.col("ts") >= (upto - 50) * DAY)), daily)
    want = {day: len({u for u, t, _ in rows if day - 28 < t // DAY <= day}) for day in range(55)}
    for folder in (whole, daily):
        sketches = spark.read.parquet(folder)
        assert sketches.agg(F.max(F.octet_length("users"))).first()[0] < 20_000
        found = {(r.day - dt.date(1970, 1, 1)).days: r.approx_users for r in retention.rolling_active_users(sketches).collect()}
        assert set(found) == set(want)
        assert all(abs(found[d] - n) <= max(1, 0.05 * n) for d, n in want.items())


def test_drift_with_many_equal_values(spark):
    random.seed(3)
    old, new = ([random.choice([0.0] * 20 + [1.5, 2.5, top]) for _ in range(400)] for top in (3.0, 9.0))
    frames = [spark.createDataFrame([(v, None) for v in side], "a double, b double") for side in (old, new)]
    want = max(abs(sum(v <= x for v in old) - sum(v <= x for v in new)) / 400 for x in {*old, *new})
    for stored, current in (frames, frames[::-1]):
        row = drift.feature_drift(stored, current, ["a", "b"]).collect()
        assert len(row) == 1 and row[0].shift == pytest.approx(want)
    assert row[0].stored_mean == pytest.approx(sum(new) / 400) and row[0].current_mean == pytest.approx(sum(old) / 400)
    apart = drift.feature_drift(frames[0], frames[1].withColumn("a", F.col("a") + 100), ["a"]).first()
    assert apart.shift == 1.0


def test_running_sums_split_a_group_over_ranges(spark):
    rows = [("big", i // 3, 1, i) for i in range(3000)] + [("small", 5, 7, 0), (None, 1, 2, 0)]
    table = spark.createDataFrame(rows, "g string, v long, n long, other long").repartition(4)
    found = ordering.running_sums(table, "g", "v", ("n",)).collect()
    assert {(r.g, r.other, r.n) for r in found if r.g} == {("big", i, 3 * (i // 3 + 1)) for i in range(3000)} | {("small", 0, 7)}
