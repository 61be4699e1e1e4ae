"""The forward churn model: stored as a whole, and able to score everyone."""

from __future__ import annotations

from churnscope import schema as S
from churnscope.modeling import forward
from churnscope.modeling.evaluation import auc


def _users(spark, genders):
    """Made-up feature rows in which users who see many adverts cancel."""
    rows = []
    for i in range(200):
        row = {c: float(i % 7) for c in S.AVG_FEATURES} | {c: i % 5 for c in S.COUNT_FEATURES}
        churned = int(i % 4 == 0)
        row |= {"user_id": f"u{i}", "churned": churned, "gender": genders[i % len(genders)], "avg_adverts": 3.0 * churned + i % 3}
        rows.append(tuple(row[c] for c in S.FEATURE_MATRIX_COLUMNS))
    types = {"user_id": "string", "gender": "string", "churned": "int"} | {c: "double" for c in S.AVG_FEATURES}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'long')}" for c in S.FEATURE_MATRIX_COLUMNS))


def test_stored_model_scores_every_user(spark, scratch_dir):
    path = f"{scratch_dir}/model"
    forward.store_model(_users(spark, ["F", "M"]), path)
    scored = forward.score_users(_users(spark, ["F", None, "unseen"]), path)
    assert scored.columns == ["user_id", "churned", "score", "prediction"]
    assert scored.count() == 200
    assert scored.where("score is null or score < 0 or score > 1 or prediction != int(score > 0.3)").count() == 0
    assert auc(scored, "score", "churned") > 0.9


def test_test_users_of_the_history_are_scored_better_than_chance(spark, sf001):
    scored = forward.forward_churn_model_job(spark, sf001).cache()
    assert scored.count() == scored.select("user_id").distinct().count() > 0
    assert auc(scored, "score", "churned") > 0.5
