"""Features made from event times, and the two models they are compared by."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope.modeling import time_features as tf
from churnscope.modeling.evaluation import auc
from churnscope.modeling.forward import forward_churn_model_job
from churnscope.operators.events import clean_history
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_time_features_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    events = clean_history(spark, root)
    cutoff = events.agg(F.max("ts")).first()[0] - tf.FORWARD_HORIZON_MS
    assert_same(tf.time_features(events, cutoff), duck(root), tf.TIME_FEATURES_SQL)


def test_features_at_the_cutoff(spark):
    """Made-up events around a cutoff at day 100."""
    day = tf.MS_PER_DAY
    rows = [("a", 100 * day - 1, None), ("a", 72 * day, 40 * day), ("a", 72 * day - 1, 50 * day), ("a", 100 * day, 0), ("b", 10 * day, None), ("c", 100 * day, 1)]
    got = tf.time_features(spark.createDataFrame(rows, "user_id string, ts long, registration long"), 100 * day)
    assert {tuple(r) for r in got.collect()} == {("a", 60.0, 1 / day, 3, 2), ("b", None, 90.0, 1, 0)}


def test_every_test_user_gets_both_scores(spark, sf001):
    scored = tf.compare_time_features_job(spark, sf001)
    assert scored.columns == ["user_id", "churned", *tf.TIME_FEATURES, "base_score", "extended_score"]
    base = forward_churn_model_job(spark, sf001)
    assert scored.count() == base.count() == scored.join(base, ["user_id", "churned"]).where("abs(score - base_score) < 1e-6").count()
    assert scored.where("extended_score IS NULL OR extended_score = base_score").count() == 0
    assert auc(scored, "extended_score", "churned") > 0.5


def test_unknown_ages_are_scored(spark, sf001, scratch_dir):
    events = clean_history(spark, sf001).withColumn("registration", F.lit(None).cast("long"))
    cutoff = events.agg(F.max("ts")).first()[0] - tf.FORWARD_HORIZON_MS
    users = tf.forward_churn_dataset(events, cutoff).join(tf.time_features(events, cutoff), "user_id").cache()
    scored = tf.compare_time_features(users, scratch_dir)
    assert scored.count() == tf.test_rows(users).count() > 0
    assert scored.where("account_age_days IS NOT NULL OR extended_score IS NULL").count() == 0
