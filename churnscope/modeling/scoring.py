"""Scoring current users with a stored churn model after each log drop."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.modeling.prepare import FEATURES, LABEL, preprocessing_pipeline, stored_features, with_label
from churnscope.modeling.selection import FINAL_LOGISTIC, train_rows
from churnscope.plans.history import refresh_user_features_job
from churnscope.sources.tables import new_work_dir


def store_churn_model(train: DataFrame, path: str) -> None:
    """Fit scaling, gender index and the logistic model on rows of the feature
    matrix, and store them at ``path`` as one model. Rows without a gender are
    not learned from."""
    classifier = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, **(FINAL_LOGISTIC | {"tol": 1e-9}))
    Pipeline(stages=[*preprocessing_pipeline().getStages(), classifier]).fit(with_label(train)).save(path)


def score_active_users(users: DataFrame, path: str) -> DataFrame:
    """user_id, probability of churn and prediction for the rows of ``users``
    that have not churned, by the model stored at ``path``. Users whose gender
    the model does not know keep their row, with NULLs."""
    model = PipelineModel.load(path)
    genders = next(list(stage.labels) for stage in model.stages if isinstance(stage, StringIndexerModel))
    active = users.where("churned = 0")
    known = F.coalesce(F.col(S.GENDER).isin(genders), F.lit(False))
    scored = model.transform(active.where(known))
    scored = scored.select(S.USER, vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction"))
    return scored.union(active.where(~known).select(S.USER, F.lit(None).cast("double"), F.lit(None).cast("int")))


def score_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring the feature table up to date with the new log drop, and write the
    scores of all users who have not cancelled as a table. Without any stored
    training rows there is no model, and all scores are NULL."""
    work = new_work_dir(spark, "user-scores")
    users = refresh_user_features_job(spark, root)
    train = train_rows(stored_features(spark, root))
    if train.isEmpty():
        scores = users.where("churned = 0").select(S.USER, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    else:
        store_churn_model(train, f"{work}/model")
        scores = score_active_users(users, f"{work}/model")
    scores.write.parquet(f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")
