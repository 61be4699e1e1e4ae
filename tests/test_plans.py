"""Physical plan shapes: native expressions only, single scans for the
profiles, no shuffle of event rows where none is needed, and a feature
matrix without per-feature joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from churnscope.operators import engagement, events, explore, features, labels, profile, split
from churnscope.plans import ingest

PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF|MapInArrow"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


JOBS = [
    events.clean_events_job,
    events.time_parts_job,
    explore.category_overview_job,
    explore.daily_cumulative_job,
    profile.profile_event_log_job,
    labels.user_timeline_job,
    labels.remaining_cancellations_job,
    features.feature_matrix_from,
    split.split_summary_job,
    ingest.quarantine_bad_lines_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    assert count(PYTHON_NODES, plan_text(job(spark, sf001))) == 0


@pytest.mark.parametrize(
    "job", [profile.null_counts_job, profile.blank_counts_job, profile.profile_event_log_job, profile.numeric_summary_job]
)
def test_profiles_scan_once(spark, sf001, job):
    assert count(r"FileScan parquet", plan_text(job(spark, sf001))) == 1


@pytest.mark.parametrize("job", [events.cancel_flags_job, events.time_parts_job, split.split_events_job])
def test_row_level_operators_do_not_shuffle(spark, sf001, job):
    assert count(r"Exchange", plan_text(job(spark, sf001))) == 0


def test_remaining_cancellations_does_not_shuffle_events(spark, sf001):
    text = plan_text(labels.remaining_cancellations_job(spark, sf001))
    assert count(r"Exchange hashpartitioning", text) == 0
    assert "BroadcastHashJoin" in text


def test_level_transitions_sort_events_once_without_a_join(spark, sf001):
    text = plan_text(engagement.level_transitions_job(spark, sf001))
    assert count(r"FileScan parquet", text) == 1
    assert count(r"Join|Aggregate", text) == 0
    assert count(r"Exchange hashpartitioning", text) == 2  # all events, then the few kept ones


def test_timeline_numbers_events_in_one_sort(spark, sf001):
    text = plan_text(labels.user_timeline_job(spark, sf001))
    assert count(r"row_number\(\)", text) == 1


def test_feature_matrix_joins_only_per_user_results(spark, sf001):
    text = plan_text(features.feature_matrix_from(spark, sf001))
    joins = re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", text)
    assert 1 <= len(joins) <= 2
    assert all(keys.startswith("user_id") for _, keys in joins)
    # Filters reach the scan: the NULL-id test is pushed down.
    assert "PushedFilters: [IsNotNull(user_id)]" in text


def test_artists_are_shuffled_once_by_session(spark, sf001):
    text = plan_text(features.avg_artists_job(spark, sf001))
    assert count(r"Exchange hashpartitioning", text) == 2  # artists by session, then one partial sum per user


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(explore.song_plays_by_hour_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"ts:bigint", "user_id:string", "page:string"} for s in schemas)


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark, sf001):
    import os

    from pyspark.sql import functions as F

    from churnscope.operators.joins import join_checked_broadcast
    from tests.compare import spark_rows

    events = spark.read.parquet(os.path.join(sf001, "listen_events.parquet")).select("user_id", "ts")
    small = events.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    wide = join_checked_broadcast(events, small, "user_id", "left")
    assert "BroadcastHashJoin" in plan_text(wide)
    want = spark_rows(wide)
    # Beyond the limit the join is left to the planner; with the planner's own
    # broadcast switched off it must be a shuffle join with the same rows.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        narrow = join_checked_broadcast(events, small, "user_id", "left", max_rows=0)
        assert "SortMergeJoin" in plan_text(narrow)
        assert spark_rows(narrow) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
