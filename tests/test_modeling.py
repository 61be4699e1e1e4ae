"""Modeling: preprocessing rules, exactness of the linear and Bayes fits
against closed forms, AUC against pair counting, grid and fold laws, and
quality on a planted signal."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.modeling import evaluation, prepare, selection
from churnscope.modeling.classifiers import MODEL_TYPES, Classifier

STORED_COLUMNS = S.FEATURE_MATRIX_COLUMNS


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "churn_features.parquet")).cache()


def _matrix(df):
    rows = df.select(vector_to_array("features").alias("x"), "label").collect()
    return np.array([r.x for r in rows]), np.array([r.label for r in rows])


def _newton_logistic(x, y, reg=0.0, scale=None, iters=100):
    """Minimiser of mean log-loss + reg/2 * sum((b_j * s_j)^2), intercept free."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    s = np.zeros(d + 1)
    if scale is not None:
        s[1:] = scale
    b = np.zeros(d + 1)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ b))
        grad = xa.T @ (p - y) / n + reg * s**2 * b
        hess = (xa.T * (p * (1 - p))) @ xa / n + np.diag(reg * s**2)
        step = np.linalg.solve(hess, grad)
        b -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def _close(a, b, rel=0.02, abs_small=0.02):
    return abs(a - b) <= (abs_small if abs(b) < 1 else rel * abs(b))


def test_preprocessing_fits_on_train_only(spark, stored):
    out = prepare.preprocess_features(stored)
    assert out.columns == ["user_id", "split", "features", "label"]
    rows = out.collect()
    tr = np.array([r.features for r in rows if r.split == "train"])
    # Train values span exactly [0, 1] per scaled column unless constant.
    for j in range(18):
        col = tr[:, j]
        assert col.min() == pytest.approx(0.0) or col.min() == pytest.approx(0.5)
        assert col.max() == pytest.approx(1.0) or col.max() == pytest.approx(0.5)
    assert all(r.label in (0.0, 1.0) for r in rows)
    kept_genders = stored.where(F.col("gender").isNotNull()).count()
    assert len(rows) == kept_genders


def test_gender_index_by_frequency_then_value(spark):
    # Made-up stored rows for the test: three genders with a frequency tie.
    base = {c: 0.0 for c in S.AVG_FEATURES} | {c: 0 for c in S.COUNT_FEATURES}
    rows = []
    genders = ["M"] * 3 + ["F"] * 3 + ["X"] * 1
    for i, g in enumerate(genders):
        rows.append({"user_id": f"u{i}", "churned": 0, **base, "gender": g})
    df = spark.createDataFrame(rows).select(*STORED_COLUMNS)
    model = prepare.fit_preprocessing(df)
    labels = model.stages[2].labels
    assert labels == ["F", "M", "X"]


def test_unpenalised_logistic_is_the_likelihood_maximiser(spark, stored):
    train_in, _, _ = prepare.prepared_splits(stored)
    x, y = _matrix(train_in)
    want = _newton_logistic(x, y)
    got = {r.term: r.coefficient for r in selection.logistic_coefficients(stored).collect()}
    assert list(got) == ["intercept"] + prepare.FEATURE_NAMES
    for term, w in zip(["intercept"] + prepare.FEATURE_NAMES, want):
        assert _close(got[term], w), (term, got[term], w)


def test_penalised_logistic_matches_its_objective(spark, stored):
    train_in, test_in, _ = prepare.prepared_splits(stored)
    x, y = _matrix(train_in)
    s = x.std(axis=0, ddof=1)
    want = _newton_logistic(x, y, reg=0.01, scale=s)
    got = {r.feature: r.coefficient for r in selection.ranked_coefficients(stored).collect()}
    for name, w in zip(prepare.FEATURE_NAMES, want[1:]):
        assert _close(got[name], w), (name, got[name], w)
    ranks = sorted(selection.ranked_coefficients(stored).collect(), key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, 20))
    assert all(abs(a.coefficient) >= abs(b.coefficient) for a, b in zip(ranks, ranks[1:]))
    xt, _ = _matrix(test_in)
    p_want = 1 / (1 + np.exp(-(want[0] + xt @ want[1:])))
    scored = selection.scored_test_rows(stored, "logistic", selection.FINAL_LOGISTIC).collect()
    p_got = np.array([r.probability for r in scored])
    assert np.max(np.abs(np.sort(p_got) - np.sort(p_want))) < 0.01
    assert all(r.prediction == int(r.probability > 0.3) for r in scored)


def test_naive_bayes_closed_form(spark, stored):
    train_in, test_in, _ = prepare.prepared_splits(stored)
    x, y = _matrix(train_in)
    x = np.maximum(x, 0)
    n = len(y)
    scores = []
    for c in (0, 1):
        nc = (y == c).sum()
        sc = x[y == c].sum(axis=0)
        prior = math.log((nc + 1) / (n + 2))
        scores.append((prior, np.log((sc + 1) / (sc.sum() + 19))))
    scored = {r.user_id: r for r in selection.scored_test_rows(stored, "naive_bayes").collect()}
    for r in test_in.select("user_id", vector_to_array("features").alias("x")).collect():
        xt = np.maximum(np.array(r.x), 0)
        s0 = scores[0][0] + xt @ scores[0][1]
        s1 = scores[1][0] + xt @ scores[1][1]
        p = 1 / (1 + math.exp(s0 - s1))
        assert scored[r.user_id].probability == pytest.approx(p, abs=1e-9)
        assert scored[r.user_id].prediction == int(p > 0.5)


def _pair_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    # Made-up scores for the test, with ties across classes.
    data = [(0.1, 0.0), (0.4, 1.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0), (0.2, 0.0), (0.9, 0.0), (0.5, 1.0)]
    df = spark.createDataFrame(data, "score double, label double")
    want = _pair_auc([d[0] for d in data], [d[1] for d in data])
    assert evaluation.auc(df, "score") == pytest.approx(want)
    grouped = evaluation.grouped_auc(df.withColumn("g", F.lit("a")), ["g"], "score", "label").first()
    assert grouped.auc == pytest.approx(want)
    one_class = spark.createDataFrame([(0.1, 1.0), (0.3, 1.0)], "score double, label double")
    assert evaluation.auc(one_class, "score") is None


def test_feature_auc_matches_pair_counting(spark, stored):
    got = {r.feature: r.auc for r in selection.feature_auc(stored).collect()}
    rows = stored.collect()
    for f in ("avg_adverts", "n_level_changes", "avg_songs"):
        want = _pair_auc([r[f] for r in rows], [r.churned for r in rows])
        assert got[f] == pytest.approx(want)
    assert set(got) == set(S.MODEL_NUMERIC_FEATURES)


def test_cross_validation_folds(spark, stored):
    rows = selection.cross_validate_logistic(stored).collect()
    assert [r.fold for r in rows] == [0, 1, 2]
    n_eval = sum(r.n_eval for r in rows)
    assert all(r.n_fit + r.n_eval == n_eval for r in rows)
    train_kept = selection.train_rows(stored).where(F.col("gender").isNotNull()).count()
    assert n_eval <= train_kept


def test_grid_threshold_does_not_change_auc(spark, stored):
    cache = selection._Cache()
    try:
        folds = selection.build_folds(selection.train_rows(stored), cache)
        result = selection.grid_search_logistic_folds(folds, (100, 200), (0.01, 1.0), (0.3, 0.5))
    finally:
        cache.release()
    assert len(result.rows) == 8
    assert sum(r[4] for r in result.rows) == 1
    by_point = {}
    for cap, reg, t, auc, _ in result.rows:
        by_point.setdefault((cap, reg), set()).add(round(auc, 12))
    assert all(len(v) == 1 for v in by_point.values())


def _planted(spark, n=400, seed=7):
    """Made-up feature rows for the test: a quarter churners, who see more
    adverts and give fewer thumbs up."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        churned = int(i % 4 == 0)
        row = {c: float(round(rng.uniform(0, 3), 2)) for c in S.AVG_FEATURES}
        row |= {c: int(rng.integers(0, 3)) for c in S.COUNT_FEATURES}
        row["avg_adverts"] = float(round(rng.normal(6 if churned else 2, 1.0) % 10, 2))
        row["avg_thumbs_up"] = float(round(rng.normal(1 if churned else 4, 1.0) % 10, 2))
        rows.append({"user_id": f"u{i}", "churned": churned, **row, "gender": "MF"[i % 2]})
    return spark.createDataFrame(rows).select(*STORED_COLUMNS)


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_models_find_a_planted_signal(spark, kind):
    stored = _planted(spark)
    _, scored = selection.fit_and_score(stored, Classifier(kind))
    auc = evaluation.auc(scored, "score")
    assert auc is not None and auc > 0.9, (kind, auc)


def test_churn_label_is_always_one_for_churners(spark):
    """Even when churners are the majority, label 1.0 means churner."""
    stored = _planted(spark).withColumn("churned", 1 - F.col("churned"))
    out = prepare.preprocess_features(stored)
    joined = out.join(stored.select("user_id", "churned"), "user_id")
    assert joined.where(F.col("label") != F.col("churned").cast("double")).count() == 0


def test_scaling_uses_training_bounds_and_drops_unknown_genders(spark):
    # Made-up stored rows for the test: a constant column, a test value below
    # the training minimum, a NULL gender and a gender never seen in training.
    base = {c: 1.0 for c in S.AVG_FEATURES} | {c: 0 for c in S.COUNT_FEATURES}
    users = [f"u{i}" for i in range(200)]
    split = {r.user_id: r.split for r in prepare.with_split(
        spark.createDataFrame([(u,) for u in users], "user_id string")).collect()}
    train = [u for u in users if split[u] == "train"]
    test = [u for u in users if split[u] == "test"]
    rows = []
    for i, u in enumerate(train):
        rows.append({"user_id": u, "churned": i % 2, **base, "avg_adverts": 2.0 + i, "gender": "MF"[i % 2]})
    rows.append({"user_id": test[0], "churned": 0, **base, "avg_adverts": 0.0, "gender": "M"})
    rows.append({"user_id": test[1], "churned": 1, **base, "avg_adverts": 3.0, "gender": None})
    rows.append({"user_id": test[2], "churned": 1, **base, "avg_adverts": 3.0, "gender": "X"})
    df = spark.createDataFrame(rows).select(*STORED_COLUMNS)
    out = {r.user_id: r for r in prepare.preprocess_features(df).collect()}
    assert test[1] not in out and test[2] not in out
    adverts = S.MODEL_NUMERIC_FEATURES.index("avg_adverts")
    songs = S.MODEL_NUMERIC_FEATURES.index("avg_songs")
    assert out[test[0]].features[adverts] < 0
    assert out[test[0]].features[songs] == 0.5
    assert all(0.0 <= r.features[adverts] <= 1.0 for u, r in out.items() if split[u] == "train")


def test_users_without_a_known_gender_get_the_most_common_one(spark):
    rows = [(str(i), "F" if i % 3 else "M") for i in range(60)] + [("a", None), ("b", "X")]  # made-up users
    per_user = spark.createDataFrame(rows, "user_id string, gender string")
    train = {r.user_id for r in selection.train_rows(per_user).collect()}
    found = {r.user_id: r.gender for r in selection.with_known_gender(per_user).collect()}
    assert len(found) == 62 and found["a"] == "F"
    assert found["b"] == ("X" if "b" in train else "F")


def test_holdout_auc_and_comparison_have_the_values_of_plain_code(spark):
    """The AUC of the held-out users by counting pairs, and the best of the
    models by the AUCs that are reported."""
    stored = _planted(spark)
    summary = selection.holdout_summary(selection.scored_test_rows(stored, "logistic", selection.FINAL_LOGISTIC)).first()
    train, test, _ = prepare.prepared_splits(stored)
    (x, y), (x_test, y_test) = _matrix(train), _matrix(test)
    fitted = _newton_logistic(x, y, reg=0.01, scale=x.std(axis=0, ddof=1))
    score = x_test @ fitted[1:]
    wins = [(a > b) + 0.5 * (a == b) for a in score[y_test == 1] for b in score[y_test == 0]]
    assert (summary.n_test, summary.n_churners) == (len(y_test), int(y_test.sum()))
    assert summary.auc == pytest.approx(np.mean(wins), abs=0.002)

    rows = {r.model: r for r in selection.compare_models(stored).collect()}
    assert set(rows) == set(MODEL_TYPES)
    by_fold = [r.auc for r in selection.cross_validate_logistic(stored).collect()]
    assert rows["logistic"].cv_auc == pytest.approx(np.mean(by_fold), abs=1e-9)
    assert all(r.cv_auc > 0.9 and r.train_auc > 0.9 for r in rows.values())
    assert [m for m, r in rows.items() if r.is_best] == [max(rows, key=lambda m: rows[m].cv_auc)]


def test_modeling_job_scores_the_test_users_with_the_chosen_model(spark, monkeypatch):
    monkeypatch.setattr(selection, "compare", lambda *a, **k: selection.Leaderboard([("decision_tree", 0.9, 0.9, True)]))
    stored = _planted(spark)
    result = selection.churn_modeling(stored)
    assert result.best_model == "decision_tree" and result.best_params in selection._grid_points(selection.OTHER_GRIDS["decision_tree"])
    scores = {r.user_id: r for r in result.scores.collect()}
    assert set(scores) == {r.user_id for r in selection.test_rows(stored).collect()}
    assert np.mean([r.prediction == r.churned for r in scores.values()]) > 0.9
