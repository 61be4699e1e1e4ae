"""The six churn model types, their parameters and how each is scored.

Every model is an MLlib estimator trained with distributed aggregation over
the input rows. ``score`` is the column used for ranking (the churn
probability, or the signed margin for the linear SVM); ``prediction`` is 1
for a predicted churner.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.modeling.prepare import FEATURES, LABEL

MODEL_TYPES = ("logistic", "random_forest", "gbt", "linear_svc", "decision_tree", "naive_bayes")

# Default parameters of each model type.
DEFAULT_PARAMS: dict[str, dict[str, Any]] = {
    # Unpenalised maximum likelihood, iterated to convergence.
    "logistic": {"maxIter": 1000, "regParam": 0.0, "tol": 1e-10, "threshold": 0.5},
    "random_forest": {"numTrees": 20, "maxDepth": 5, "impurity": "gini", "seed": 42},
    "gbt": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "logistic", "seed": 42},
    "linear_svc": {"maxIter": 100, "regParam": 0.0},
    "decision_tree": {"maxDepth": 5, "impurity": "gini", "seed": 42},
    "naive_bayes": {"modelType": "multinomial", "smoothing": 1.0},
}

_ESTIMATORS = {
    "logistic": LogisticRegression,
    "random_forest": RandomForestClassifier,
    "gbt": GBTClassifier,
    "linear_svc": LinearSVC,
    "decision_tree": DecisionTreeClassifier,
    "naive_bayes": NaiveBayes,
}

_NONNEGATIVE = "_features_nonneg"


def _clip_negative(df: DataFrame) -> DataFrame:
    """Feature values below 0 set to 0 (multinomial naive Bayes needs
    non-negative inputs; scaled test values can fall below the training
    minimum)."""
    clipped = F.transform(vector_to_array(F.col(FEATURES)), lambda x: F.greatest(x, F.lit(0.0)))
    return df.withColumn(_NONNEGATIVE, array_to_vector(clipped))


@dataclass
class Classifier:
    """A model type with its parameters; ``fit`` returns a fitted model."""

    kind: str
    params: dict[str, Any] = field(default_factory=dict)

    def full_params(self) -> dict[str, Any]:
        p = dict(DEFAULT_PARAMS[self.kind])
        p.update(self.params)
        return p

    def estimator(self):
        cls = _ESTIMATORS[self.kind]
        features = _NONNEGATIVE if self.kind == "naive_bayes" else FEATURES
        return cls(featuresCol=features, labelCol=LABEL, **self.full_params())

    def fit(self, rows: DataFrame) -> "FittedClassifier":
        data = _clip_negative(rows) if self.kind == "naive_bayes" else rows
        return FittedClassifier(self, self.estimator().fit(data))


@dataclass
class FittedClassifier:
    spec: Classifier
    model: Any

    def transform(self, rows: DataFrame) -> DataFrame:
        """Rows plus score (ranking value), probability (NULL for the SVM),
        margin (SVM and logistic) and prediction (int)."""
        data = _clip_negative(rows) if self.spec.kind == "naive_bayes" else rows
        out = self.model.transform(data)
        if self.spec.kind == "linear_svc":
            margin = vector_to_array(F.col("rawPrediction"))[1]
            prob = F.lit(None).cast("double")
            score = margin
        else:
            prob = vector_to_array(F.col("probability"))[1]
            margin = (
                vector_to_array(F.col("rawPrediction"))[1] if self.spec.kind == "logistic" else F.lit(None).cast("double")
            )
            score = prob
        return out.select(
            *rows.columns,
            score.alias("score"),
            prob.alias("probability"),
            margin.alias("margin"),
            F.col("prediction").cast("int").alias("prediction"),
        )

    def coefficients(self) -> tuple[float, list[float]]:
        """(intercept, coefficients) of a linear model."""
        return float(self.model.intercept), [float(x) for x in self.model.coefficients.toArray()]
