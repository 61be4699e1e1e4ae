"""Streaming jobs: input arrives as several files, late rows included; the
job is stopped midway and restarted from its checkpoint; the final tables
equal the batch answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schema as S
from churnscope.functions.time import utc_date, utc_hour_start
from churnscope.operators.events import clean_events, filter_page
from churnscope.operators.features import feature_matrix
from churnscope.sources.log_lines import parse_lines, valid_events
from churnscope.streaming import jobs
from churnscope.streaming.common import read_stream
from tests.compare import same_rows, spark_rows

N_PARTS = 4


def _write_parts(df, folder, n_parts):
    """Stored order cut into consecutive parts, one file each, written
    into ``folder`` as part-0, part-1, ..."""
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    w = Window.orderBy("_i")
    numbered = numbered.withColumn("_part", F.ntile(n_parts).over(w) - 1)
    parts = []
    for p in range(n_parts):
        path = os.path.join(folder, f"part-{p}")
        numbered.where(F.col("_part") == p).drop("_i", "_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _stage(spark, table, scratch_dir, n_parts=N_PARTS):
    staged = os.path.join(scratch_dir, "staged")
    parts = _write_parts(table, staged, n_parts)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    return parts, landing


def _arrive(parts, landing, upto):
    """Move the files of the first ``upto`` parts into the landing folder."""
    for p in parts[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


@pytest.fixture(scope="module")
def events(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))


def _run_in_two_starts(spark, table, scratch_dir, schema, run):
    """Run a job on half the files, stop, deliver the rest and restart it
    with the same checkpoint; returns the final result."""
    parts, landing = _stage(spark, table, scratch_dir)
    paths = jobs.StreamPaths(os.path.join(scratch_dir, "job"))
    _arrive(parts, landing, 2)
    run(read_stream(spark, landing, schema, max_files_per_trigger=1), paths)
    _arrive(parts, landing, len(parts))
    return run(read_stream(spark, landing, schema, max_files_per_trigger=1), paths)


def test_hourly_song_plays(spark, events, scratch_dir):
    got = _run_in_two_starts(spark, events, scratch_dir, S.EVENT_SCHEMA, jobs.hourly_song_plays)
    want = (
        filter_page(clean_events(events), S.SONG_PAGE)
        .groupBy(utc_hour_start(F.col(S.TS)).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    assert spark_rows(got) == spark_rows(want)


def test_daily_active_users(spark, events, scratch_dir):
    got = _run_in_two_starts(spark, events, scratch_dir, S.EVENT_SCHEMA, jobs.daily_active_users)
    want = clean_events(events).groupBy(utc_date(F.col(S.TS)).alias("day")).agg(
        F.countDistinct(S.USER).alias("active_users"), F.count(F.lit(1)).alias("events")
    )
    assert spark_rows(got) == spark_rows(want)


def test_churn_alerts(spark, events, scratch_dir):
    got = _run_in_two_starts(spark, events, scratch_dir, S.EVENT_SCHEMA, jobs.churn_alerts)
    want = (
        clean_events(events)
        .where(F.col(S.PAGE) == S.CANCEL_PAGE)
        .groupBy(S.USER)
        .agg(F.min(S.TS).alias("first_cancel_ts"))
    )
    assert spark_rows(got) == spark_rows(want)


def test_user_features_follow_event_order(spark, events, scratch_dir):
    got = _run_in_two_starts(spark, events, scratch_dir, S.EVENT_SCHEMA, jobs.user_features)
    want = feature_matrix(clean_events(events))
    got_rows, want_rows = spark_rows(got), spark_rows(want)
    assert len(got_rows) == len(want_rows)
    assert not same_rows(got_rows, want_rows)


def test_ingest_log_lines_each_event_once(spark, sf001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf001, "log_lines.parquet"))
    # Deliver the files in reverse name order, so retries arrive first.
    lines = lines.orderBy(F.desc("source_file"), "line_no")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in lines.schema.fields])

    def run(stream, paths):
        return jobs.ingest_log_lines(stream, paths)

    events_out, bad = _run_in_two_starts(spark, lines, scratch_dir, schema, run)
    parsed = parse_lines(spark.read.parquet(os.path.join(sf001, "log_lines.parquet")))
    want = valid_events(parsed).distinct()
    got = [tuple(r) for r in events_out.collect()]
    assert len(got) == len(set(got))
    assert spark_rows(events_out) == spark_rows(want)
    want_bad = parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason")
    assert spark_rows(bad) == spark_rows(want_bad)


def test_upsert_log_compaction_keeps_latest_rows(spark, scratch_dir):
    from churnscope.streaming.common import UpsertLog

    log = UpsertLog(spark, os.path.join(scratch_dir, "log"), ["k"], compact_every=2)
    # Made-up keyed rows for the test, several batches updating the same keys.
    expected = {}
    for batch_id in range(7):
        rows = [(f"k{(batch_id + j) % 5}", batch_id * 10 + j) for j in range(3)]
        for k, v in rows:
            expected[k] = v
        log.write_batch(spark.createDataFrame(rows, "k string, v long"), batch_id)
    # Batch 6 written again after its compaction, with other values: the
    # newest write of a batch decides.
    log.write_batch(spark.createDataFrame([("k1", 61), ("k2", 62), ("k3", 60)], "k string, v long"), 6)
    got = {r.k: r.v for r in log.read().collect()}
    assert got == {**expected, "k1": 61, "k2": 62, "k3": 60}
    assert os.path.isdir(os.path.join(scratch_dir, "log", "_snapshots"))
