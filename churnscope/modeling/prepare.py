"""Model inputs from stored feature rows.

Scaling bounds and the gender vocabulary are learnt on the fitting rows
only (training users, or the training folds inside cross-validation) and
applied unchanged to the other rows, whose scaled values may leave [0, 1].
Rows whose gender is NULL or not seen while fitting are dropped. The label
is ``churned`` as a double, so 1.0 always means churner.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.hashing import hash_mod, split_of
from churnscope.sources.tables import CHURN_FEATURES, read_table

FEATURES = "features"
LABEL = "label"
# Names of the model's input vector, in order.
FEATURE_NAMES = S.MODEL_NUMERIC_FEATURES + ["gender_index"]


def preprocessing_pipeline(
    numeric: list[str] | None = None, category: str = S.GENDER, handle_invalid: str = "skip"
) -> Pipeline:
    """Assemble numerics, min-max scale them, index the category by
    frequency (ties by value) and append its index. ``handle_invalid`` says
    what becomes of a NULL or unseen category: "skip" drops the row, "keep"
    gives it an index of its own."""
    numeric = numeric or S.MODEL_NUMERIC_FEATURES
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=numeric, outputCol="_numeric"),
            MinMaxScaler(inputCol="_numeric", outputCol="_scaled"),
            StringIndexer(
                inputCol=category,
                outputCol=f"{category}_index",
                handleInvalid=handle_invalid,
                stringOrderType="frequencyDesc",
            ),
            VectorAssembler(inputCols=["_scaled", f"{category}_index"], outputCol=FEATURES),
        ]
    )


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col("churned").cast("double"))


def fit_preprocessing(fit_rows: DataFrame) -> PipelineModel:
    return preprocessing_pipeline().fit(fit_rows)


def apply_preprocessing(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Model input rows: user_id, any ``keep`` columns, features, label."""
    keep = keep or []
    out = model.transform(with_label(rows))
    return out.select(S.USER, *keep, FEATURES, LABEL)


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_of(S.USER))


def with_fold(df: DataFrame, n_folds: int = 3) -> DataFrame:
    return df.withColumn("fold", hash_mod(S.USER, n_folds))


def one_row_per_user(df: DataFrame) -> DataFrame:
    """Stored rows that differ only in gender, reduced to one per user with
    the greatest non-NULL gender."""
    numeric = [c for c in df.columns if c not in (S.USER, S.GENDER)]
    return df.groupBy(S.USER).agg(
        *[F.max(c).alias(c) for c in numeric], F.max(S.GENDER).alias(S.GENDER)
    ).select(*df.columns)


def prepared_splits(stored: DataFrame) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """(train inputs, test inputs, fitted preprocessing) of stored rows."""
    rows = with_split(stored)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fit_preprocessing(train)
    return apply_preprocessing(model, train, ["split"]), apply_preprocessing(model, test, ["split"]), model


def preprocess_features(stored: DataFrame) -> DataFrame:
    """user_id, split, features (18 scaled numerics then the gender index,
    as an array of doubles), label."""
    rows = with_split(stored)
    model = fit_preprocessing(rows.where(F.col("split") == "train"))
    out = apply_preprocessing(model, rows, ["split"])
    return out.select(S.USER, "split", vector_to_array(F.col(FEATURES)).alias(FEATURES), LABEL)


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHURN_FEATURES)


def preprocess_features_job(spark: SparkSession, root: str) -> DataFrame:
    return preprocess_features(stored_features(spark, root))
