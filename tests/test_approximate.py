"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import utc_date
from churnscope.operators import cohorts, explore, profile
from churnscope.operators.events import clean_events, filter_page


@pytest.fixture(scope="module")
def events(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))


def test_approx_top_artists_within_error(spark, sf001, events):
    got = explore.approx_top_artists_job(spark, sf001)
    assert got.columns == ["artist", "approx_plays"]
    assert dict(got.dtypes)["approx_plays"] == "bigint"
    plays = filter_page(clean_events(events), S.SONG_PAGE)
    n = plays.count()
    exact = {r.artist: r.n for r in plays.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = got.collect()
    assert len(rows) <= 10
    for r in rows:
        assert abs(r.approx_plays - exact[r.artist]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    returned = {r.artist for r in rows}
    for artist, count in exact.items():
        if count > tenth + 0.002 * n:
            assert artist in returned


def test_approx_distinct_counts_within_ten_percent(spark, sf001, events):
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct_counts_job(spark, sf001).collect()}
    for c in ("user_id", "session_id", "artist", "song", "location"):
        exact = events.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(got[c] - exact) <= 0.1 * exact


def test_approx_daily_active_users(spark, sf001, events):
    got = {r.day: r.approx_users for r in explore.approx_daily_active_users_job(spark, sf001).collect()}
    exact = {
        r.day: r.n
        for r in clean_events(events).groupBy(utc_date(F.col(S.TS)).alias("day")).agg(F.countDistinct(S.USER).alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_approx_cohort_quartiles_rank_error(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "churn_features.parquet"))
    got = cohorts.approx_cohort_quartiles_job(spark, sf001).collect()
    assert len(got) == 36
    for r in got:
        values = sorted(x[0] for x in stored.where(F.col("churned") == r.churned).select(r.feature).collect())
        n = len(values)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.feature, p)
