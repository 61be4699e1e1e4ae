"""Churner versus non-churner comparisons of per-user statistics.

A statistic is paired with each user's cohort, then summarised per cohort
as box statistics: quartiles (linear interpolation), whiskers at 1.5 IQR
and the number of outliers. Quartiles come from Spark's exact
``percentile`` (or ``percentile_approx`` for large groups); the fences are
joined back from a frame with one row per (feature, cohort) group, whose
size is fixed by the number of features and cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.hashing import hash_fraction_below
from churnscope.operators.events import clean_history
from churnscope.operators.features import avg_per_session, feature_matrix
from churnscope.operators.labels import user_labels
from churnscope.sources.tables import CHURN_FEATURES, read_table


def cohort_name(churned_col: str = "churned"):
    return F.when(F.col(churned_col) == 1, F.lit("churner")).otherwise(F.lit("non-churner"))


def cohort_values(labels: DataFrame, stat: DataFrame, value_col: str) -> DataFrame:
    """One row per labelled user: user_id, cohort, value (0 when the user
    has no value)."""
    return labels.join(stat, S.USER, "left").select(
        S.USER,
        cohort_name().alias("cohort"),
        F.coalesce(F.col(value_col).cast("double"), F.lit(0.0)).alias("value"),
    )


def box_stats(values: DataFrame, group_cols: list[str], value_col: str = "value", with_mean: bool = False) -> DataFrame:
    """Per group: n, q1, median, q3, lower/upper whisker (most extreme value
    inside the 1.5 IQR fences), n_outliers; optionally the mean."""
    v = F.col(value_col)
    quartiles = values.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        *([F.avg(v).alias("mean")] if with_mean else []),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
    )
    fences = quartiles.select(
        *group_cols,
        *(["mean"] if with_mean else []),
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # One row per group: a broadcast of bounded size.
    joined = values.join(F.broadcast(fences.select(*group_cols, "_lo", "_hi")), group_cols, "inner")
    whiskers = joined.groupBy(*group_cols).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    cols = [*group_cols, *(["mean"] if with_mean else []), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    return fences.join(whiskers, group_cols, "inner").select(*cols)


def feature_cohort_summary(matrix: DataFrame, features: list[str]) -> DataFrame:
    """Box statistics and mean of each feature per cohort."""
    long = matrix.select(
        cohort_name().alias("cohort"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    )
    return box_stats(long, ["feature", "cohort"], with_mean=True)


def approx_quartiles(matrix: DataFrame, features: list[str], label_col: str = "churned", accuracy: int = 10000) -> DataFrame:
    """Per feature and label: approximate quartiles, each an actual value
    whose rank is within n / accuracy of the exact one. Memory per group is
    bounded by ``accuracy``, whatever the group size."""
    long = matrix.select(
        F.col(label_col),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    )
    q = long.groupBy("feature", label_col).agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("feature", label_col, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


# Jobs over the stored tables.


def advert_cohort_values_job(spark: SparkSession, root: str) -> DataFrame:
    events = clean_history(spark, root)
    return cohort_values(user_labels(events), avg_per_session(events, "Roll Advert", "avg_adverts"), "avg_adverts")


def advert_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(advert_cohort_values_job(spark, root), ["cohort"])


def train_feature_cohort_summary_job(spark: SparkSession, root: str) -> DataFrame:
    matrix = feature_matrix(clean_history(spark, root))
    train = matrix.where(hash_fraction_below(S.USER, 0.8))
    return feature_cohort_summary(train, S.MODEL_NUMERIC_FEATURES)


def approx_cohort_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, CHURN_FEATURES)
    return approx_quartiles(stored, S.MODEL_NUMERIC_FEATURES)
