"""Rebalanced classes, near neighbours and scores of current users. All rows
are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.modeling import balancing, scoring, selection
from tests.test_modeling import _planted


def test_treatments_balance_the_fitting_rows_only(spark):
    stored = _planted(spark, 1200)
    rows = {r.treatment: r for r in balancing.compare_class_balancing(stored).collect()}
    assert list(rows) == ["none", "upsample", "downsample", "smote"]
    train = selection.train_rows(stored)
    churners = train.where("churned = 1").count()
    assert (rows["none"].n_churners, rows["none"].n_nonchurners) == (2 * churners, 2 * (train.count() - churners))
    for name in ("upsample", "downsample", "smote"):
        assert rows[name].n_churners == pytest.approx(rows[name].n_nonchurners, rel=0.15)
        assert rows[name].recall >= rows["none"].recall and rows[name].cv_auc > 0.9
    assert rows["smote"].n_nonchurners == rows["none"].n_nonchurners == rows["upsample"].n_nonchurners
    assert rows["downsample"].n_churners == rows["none"].n_churners


def test_new_rows_lie_between_a_row_and_a_near_one(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(centre, 0.1, (60, 4)) for centre in (0, 5, 10)])
    rows = spark.createDataFrame([(f"u{i}", v.tolist()) for i, v in enumerate(x)], "user_id string, x array<double>").repartition(3)
    found = balancing.near_neighbours(rows, 4).collect()
    assert len(found) == len(x) and all(1 <= len(r.near) <= 5 for r in found)
    distances = np.linalg.norm(x[:, None] - x, axis=2)
    near = [np.linalg.norm(np.array(r.near) - r.x, axis=1).mean() for r in found]
    assert np.mean(near) < distances[distances < 2].mean()  # closer than any row of the same cluster
    new = np.array([r.x for r in balancing.synthetic_rows(rows, 2.5, 4).collect()])
    assert len(new) == pytest.approx(2.5 * len(x), rel=0.1)
    assert (np.abs(new[:, None] - np.array([0, 5, 10])[:, None]).max(axis=2).min(axis=1) < 0.6).all()
    assert not (np.abs(new[:, None] - x).max(axis=2) == 0).any()


def test_one_churner_has_no_neighbour_to_make_rows_with(spark):
    rows = spark.createDataFrame([("u", [1.0, 2.0])], "user_id string, x array<double>")
    assert balancing.synthetic_rows(rows, 3.0, 2).count() == 0


def test_active_users_are_scored_and_unknown_genders_keep_their_row(spark, scratch_dir):
    stored = _planted(spark)
    scoring.store_churn_model(selection.train_rows(stored), f"{scratch_dir}/model")
    users = stored.withColumn("gender", F.when(F.col("user_id").isin("u1", "u2"), None).when(F.col("user_id") == "u3", "X").otherwise(F.col("gender")))
    scored = {r.user_id: r for r in scoring.score_active_users(users, f"{scratch_dir}/model").collect()}
    assert set(scored) == {r.user_id for r in stored.where("churned = 0").collect()}
    assert {u for u, r in scored.items() if r.probability is None} == {"u1", "u2", "u3"} == {u for u, r in scored.items() if r.prediction is None}
    assert all(r.prediction == (r.probability > 0.3) for r in scored.values() if r.probability is not None)
    alone = scoring.score_active_users(users.where("user_id = 'u5'"), f"{scratch_dir}/model").first()
    assert alone.probability == pytest.approx(scored["u5"].probability, abs=1e-12)
