"""Predicting who will cancel in the coming weeks.

The model learns from what users did before a cutoff and whether they
cancelled after it. Preprocessing and classifier are one fitted pipeline. It is
stored, so that new users can be scored later without fitting again.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.modeling.evaluation import auc
from churnscope.modeling.prepare import FEATURES, LABEL, preprocessing_pipeline, with_label
from churnscope.modeling.selection import FINAL_LOGISTIC, test_rows, train_rows
from churnscope.operators.features import forward_churn_dataset_job
from churnscope.sources.tables import new_work_dir

log = logging.getLogger(__name__)


def store_model(train: DataFrame, path: str, numeric: list[str] | None = None) -> None:
    """Fit the model on rows of the feature matrix and store it at ``path``,
    which must not exist. ``numeric`` names the numeric inputs, by default those
    of the matrix. Users without a gender, or with one that no training
    user has, count as a gender of their own."""
    classifier = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, **FINAL_LOGISTIC)
    stages = [*preprocessing_pipeline(numeric, handle_invalid="keep").getStages(), classifier]
    Pipeline(stages=stages).fit(with_label(train)).save(path)


def score_users(users: DataFrame, path: str) -> DataFrame:
    """user_id, churned, score (the likelihood of a cancellation) and
    prediction of every row of ``users``, by the model stored at ``path``."""
    scored = PipelineModel.load(path).transform(users)
    return scored.select(S.USER, "churned", vector_to_array("probability")[1].alias("score"), F.col("prediction").cast("int").alias("prediction"))


def forward_churn_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test users for the last 28 days of the history, by a
    model fitted on the training users. Without training users there is no
    model and no row."""
    work = new_work_dir(spark, "forward-churn")
    forward_churn_dataset_job(spark, root).write.parquet(f"{work}/dataset")
    users = spark.read.parquet(f"{work}/dataset")
    train = train_rows(users)
    if train.isEmpty():
        return spark.createDataFrame([], f"{S.USER} string, churned int, score double, prediction int")
    store_model(train, f"{work}/model")
    scored = score_users(test_rows(users), f"{work}/model")
    log.info("AUC on the test users: %s", auc(scored, "score", "churned"))
    return scored
