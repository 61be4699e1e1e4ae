"""Log-drop ingest: validation, quarantine, restart and history merges,
checked against plain-Python statements of the rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import clean_events
from churnscope.operators.features import feature_matrix
from churnscope.operators.joins import distinct_rows
from churnscope.plans import history, ingest
from churnscope.plans.ingest import LogDropIngest
from churnscope.sources.log_lines import bad_lines_of, events_of_lines, invalid_lines, parse_lines, valid_events
from tests.brute_force import classify
from tests.compare import same_rows, spark_rows


def _expected(lines_df):
    events, bad = set(), []
    for r in lines_df.collect():
        reason, ev = classify(r.line)
        if reason:
            bad.append((r.source_file, r.line_no, r.line, reason))
        else:
            events.add(ev)
    return events, sorted(bad)


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "log_lines.parquet"))


def test_reasons_match_python_rules(lines):
    _, bad = _expected(lines)
    got = sorted(tuple(r) for r in invalid_lines(parse_lines(lines)).collect())
    assert got == bad


def test_ingest_writes_each_valid_event_once(spark, lines, scratch_dir):
    want, bad = _expected(lines)
    job = LogDropIngest(spark, os.path.join(scratch_dir, "ingest"))
    assert job.run(lines)
    got = [tuple(r) for r in job.events().collect()]
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want
    assert sorted(tuple(r) for r in job.quarantine().collect()) == bad
    # A rerun finds nothing pending and changes nothing.
    assert job.run(lines)
    assert job.events().count() == len(want)


def test_restart_after_a_stop_mid_write(spark, lines, scratch_dir):
    """A batch that dies after writing part of its output is redone; its
    partial folder is never read."""
    want, bad = _expected(lines)
    root = os.path.join(scratch_dir, "restart")
    job = LogDropIngest(spark, root, files_per_batch=5)
    assert not job.run(lines, max_batches=2)
    # Simulate a stop during the next batch: its events are written but it
    # never commits.
    pending = job.pending_files(lines).orderBy("source_file").limit(5).collect()
    pending = [r.source_file for r in pending]
    parsed = parse_lines(lines.where(F.col("source_file").isin(pending)))
    valid_events(parsed).write.parquet(os.path.join(root, "events", "attempt=stopped"))
    # Restart with a different batch size, in reverse file order.
    restarted = LogDropIngest(spark, root, files_per_batch=7)
    while not restarted.run(lines.orderBy(F.desc("source_file")), max_batches=1):
        pass
    got = [tuple(r) for r in restarted.events().collect()]
    assert len(got) == len(want) and set(got) == want
    assert sorted(tuple(r) for r in restarted.quarantine().collect()) == bad


def test_restart_job_equals_single_run(spark, sf001):
    a = spark_rows(ingest.restart_ingest_job(spark, sf001))
    b = spark_rows(ingest.ingest_log_drops_job(spark, sf001))
    assert a == b


def test_merge_keeps_history_and_is_idempotent(spark, sf001, lines):
    hist = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    drop = valid_events(parse_lines(lines))
    merged = history.merge_history(hist, drop)
    h_rows = {tuple(r) for r in hist.collect()}
    m_rows = [tuple(r) for r in merged.collect()]
    assert len(m_rows) == len(set(m_rows))
    assert h_rows <= set(m_rows)
    keys = {(r[1], r[2], r[3]) for r in h_rows}
    for r in set(m_rows) - h_rows:
        assert (r[1], r[2], r[3]) not in keys
    again = history.merge_history(merged, drop)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(m_rows, key=repr)


def test_merge_job_rerun_leaves_table_unchanged(spark, sf001, lines, scratch_dir):
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "hist"))
    table.commit_location(os.path.join(sf001, "listen_events.parquet"))
    drop = valid_events(parse_lines(lines))
    first = spark_rows(history.upsert_drop(table, drop)[0])
    n_versions = len(table.versions())
    second = spark_rows(history.upsert_drop(table, drop)[0])
    assert first == second and len(table.versions()) == n_versions


def test_refresh_recomputes_only_users_with_new_events(spark, sf001):
    """Users with new events get rows computed over the merged history;
    every other user keeps the row built over the history alone."""
    refreshed = history.refresh_user_features_job(spark, sf001)
    hist = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    drop = valid_events(parse_lines(spark.read.parquet(os.path.join(sf001, "log_lines.parquet"))))
    added_users = clean_events(history.new_drop_events(hist, drop)).select(S.USER).distinct()
    merged = history.merge_history(hist, drop)
    want = feature_matrix(clean_events(hist)).join(added_users, S.USER, "left_anti").unionByName(
        feature_matrix(clean_events(merged).join(added_users, S.USER, "left_semi"))
    )
    assert refreshed.columns == S.FEATURE_MATRIX_COLUMNS
    got_rows, want_rows = spark_rows(refreshed), spark_rows(want)
    assert len(got_rows) == len(want_rows)
    assert not same_rows(got_rows, want_rows)
    assert added_users.count() > 0


def test_later_merges_append_only_new_events(spark, sf001, lines, scratch_dir):
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "appending"))
    table.commit_location(os.path.join(sf001, "listen_events.parquet"))
    drop = valid_events(parse_lines(lines))
    first_half = drop.where(F.col("ts") % 2 == 0)
    merged_once, _ = history.upsert_drop(table, first_half)
    assert len(table.versions()[-1][1]) == 1
    merged_twice, added = history.upsert_drop(table, drop)
    # The second merge adds one folder holding only the new events.
    assert len(table.versions()[-1][1]) == 2
    assert added.count() > 0
    hist = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    want = spark_rows(history.merge_history(history.merge_history(hist, first_half), drop))
    assert spark_rows(merged_twice) == want


def test_only_a_line_that_is_exactly_one_object_is_valid(spark):
    # The lines are made up for the test.
    good = (
        '{"ts": 1, "sessionId": 1, "itemInSession": 0, "page": "Home", "auth": "Logged In", '
        '"method": "GET", "status": 200, "level": "free", "experiment": {"a": [{"b": 1}]}}'
    )
    tails = ["", "  ", " x", good, "," + good, "] x", "} x", ', "k": 1', ",", ",null", "]"]
    lines = spark.createDataFrame([("f", i, good + tail) for i, tail in enumerate(tails)], "source_file string, line_no long, line string")
    assert {r.line_no for r in bad_lines_of(lines).collect()} == set(range(2, len(tails)))
    assert events_of_lines(lines).count() == 2


def test_a_drop_without_new_events_still_makes_the_history_distinct(spark, scratch_dir):
    row = (1, None, 1, 0, "Home", *[None] * 13)  # a made-up event
    events = spark.createDataFrame([row, row, (2, "a", *row[2:])], S.EVENT_SCHEMA)
    events.write.parquet(os.path.join(scratch_dir, "raw"))
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "table"))
    table.commit_location(os.path.join(scratch_dir, "raw"))
    merged, added = history.upsert_drop(table, events)
    assert (merged.count(), added.count()) == (2, 0)
    merged, added = history.upsert_drop(table, events)
    assert (merged.count(), added.count(), len(table.versions())) == (2, 0, 2)


def test_a_small_drop_is_sent_to_the_history_and_not_the_other_way(spark, sf001, lines):
    hist = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    added = history.new_drop_events(hist, valid_events(parse_lines(lines)).limit(50))
    plan = added._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.rindex("BroadcastHashJoin", 0, plan.index("listen_events")) :]
    assert "Exchange hashpartitioning(user_id" not in scan[: scan.index("listen_events")]


def test_the_number_of_batches_does_not_grow_with_the_files(spark, scratch_dir):
    # The lines are made up for the test.
    event = (
        '{"ts": 1, "sessionId": 1, "itemInSession": %d, "page": "Home", "auth": "Logged In", "method": "GET", "status": 200, "level": "free"}'
    )
    lines = spark.createDataFrame([(f"f{i}", i, event % i) for i in range(90)], "source_file string, line_no long, line string")
    lines.coalesce(1).write.parquet(os.path.join(scratch_dir, "log_lines.parquet"))
    commits = []
    run_batch = LogDropIngest.run_batch
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LogDropIngest, "run_batch", lambda job, *batch: commits.append(run_batch(job, *batch)))
        assert ingest.restart_ingest_job(spark, scratch_dir, files_per_batch=2).count() == 90
    assert len(commits) == 8


def test_distinct_history_does_not_shuffle_whole_rows(spark):
    rows = spark.createDataFrame([(1, "a", -0.0), (1, "a", 0.0), (1, None, None), (1, None, None), (2, "a", None)], "ts long, user_id string, length double")
    found = distinct_rows(rows)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, rows.distinct().collect()), key=repr)
    # Rows that come once take the first branch, which has no shuffle.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Aggregate" not in plan[: plan.index("LeftAnti")]
