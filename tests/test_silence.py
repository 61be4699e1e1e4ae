"""The stream of silent users against a plain loop, with rows that come late,
a restart, and state that expires. All events are made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.streaming.common import read_stream
from churnscope.streaming.jobs import StreamPaths
from churnscope.streaming.silence import SILENCE_MS, follow_silences

DAY = 86_400_000
SCHEMA = "ts long, user_id string, session_id long, item_in_session int, page string"


def deliver(spark, folder, batches):
    """Write each batch as one file, oldest first."""
    for rows in batches:
        spark.createDataFrame([(t, u, t % 5, 0, p) for u, t, p in rows], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def silences(rows):
    """The silences of (user, ts, page) rows, by a pass over each user."""
    newest = max(t for _, t, _ in rows)
    found = set()
    for user in {u for u, _, _ in rows}:
        times = sorted({t for u, t, _ in rows if u == user})
        cancel = min((t for u, t, p in rows if u == user and p == S.CANCEL_PAGE), default=newest + 1)
        for t, after in zip(times, [*times[1:], None]):
            if (newest if after is None else after) - t > SILENCE_MS and cancel > t:
                found.add((user, t, after))
    return found


def run(spark, folder, job):
    schema = spark.createDataFrame([], SCHEMA).schema
    return follow_silences(read_stream(spark, folder, schema, max_files_per_trigger=1), StreamPaths(job))


def test_silences_equal_a_plain_loop_over_the_rows_that_count(spark, scratch_dir):
    random.seed(3)
    batches = []
    for step in range(6):
        now = (100 + 25 * step) * DAY
        pages = ["Home"] * 12 + [S.CANCEL_PAGE]
        rows = [(random.choice("abcdefgh"), now - random.randrange(70 if step % 2 else 25) * DAY, random.choice(pages)) for _ in range(6)]
        batches.append(rows + rows[:2] + [("busy", now, "Home"), (" ", now + 90 * DAY, "Home")])
    # Exactly 28 days apart is no silence, a millisecond more is one.
    batches[0] += [("edge", 100 * DAY, "Home"), ("over", 100 * DAY, "Home")]
    batches[1] += [("edge", 100 * DAY + SILENCE_MS, "Home"), ("over", 100 * DAY + SILENCE_MS + 1, "Home")]
    counted, late, newest = [], [], None
    expected = []
    for rows in batches:
        clean = [r for r in rows if r[0].strip()]
        for r in clean:
            (late if newest is not None and r[1] < newest - 30 * DAY else counted).append(r)
        newest = max(t for _, t, _ in counted)
        expected.append(silences(counted))
    assert late

    folder, job = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "job")
    deliver(spark, folder, batches[:3])
    log = run(spark, folder, job)
    assert {tuple(r) for r in log.silences().collect()} == expected[2]
    deliver(spark, folder, batches[3:])
    log = run(spark, folder, job)
    assert {tuple(r) for r in log.silences().collect()} == expected[5]
    assert log.silences().count() == len(expected[5])
    set_aside = log.late_rows().select("user_id", "ts", "page").collect()
    assert sorted(map(tuple, set_aside)) == sorted(late)


def test_state_expires(spark, scratch_dir):
    folder, job = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "job")
    deliver(spark, folder, [[(f"u{i}", 100 * DAY, "Home") for i in range(40)]])
    run(spark, folder, job)
    checkpoint = StreamPaths(job).checkpoint("silences")

    def users_in_state():
        return spark.read.format("statestore").load(checkpoint).count()

    assert users_in_state() == 40
    deliver(spark, folder, [[("late comer", 200 * DAY, "Home")]])
    log = run(spark, folder, job)
    assert users_in_state() == 1
    assert log.silences().count() == 40


def test_only_busy_users_are_followed_in_parts(spark, scratch_dir):
    folder, job = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "job")
    rows = [(f"u{i}", (100 + i % 3) * DAY + k, "Home") for i in range(20) for k in range(10)]
    deliver(spark, folder, [rows + [("busy", 100 * DAY + k, "Home") for k in range(3000)]])
    log = run(spark, folder, job)
    followed = spark.read.format("statestore").load(StreamPaths(job).checkpoint("silences"))
    parts = {r.user_id: r.n for r in followed.groupBy("key.user_id").agg(F.count("*").alias("n")).collect()}
    assert parts.pop("busy") > 1
    assert parts == {f"u{i}": 1 for i in range(20)}
    assert log.silences().count() == 0
