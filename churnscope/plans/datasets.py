"""Dataset jobs: the labelled, split feature matrices; a lossless CSV
export of the history; checks of a stored matrix before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.hashing import split_of
from churnscope.operators.events import clean_events
from churnscope.operators.features import feature_matrix
from churnscope.sources.files import read_csv, sink_parquet, write_csv
from churnscope.sources.tables import CHURN_FEATURES, LISTEN_EVENTS, new_work_dir, read_table

SPLIT_MATRIX_COLUMNS = ["user_id", "split"] + S.FEATURE_MATRIX_COLUMNS[1:]


def build_churn_dataset(events: DataFrame, out_dir: str) -> DataFrame:
    """Drop rows without a real user, label churners, build the feature
    matrix, split users 80/20 by hash and write ``train`` and ``test``
    Parquet outputs under ``out_dir``. Fails if either output exists.
    Returns both matrices, read back, with their split."""
    matrix = feature_matrix(clean_events(events)).withColumn("split", split_of(S.USER))
    matrix = matrix.select(*SPLIT_MATRIX_COLUMNS)
    spark = events.sparkSession
    # The matrix is written once and both outputs are cut from the written
    # copy, so the events are aggregated a single time.
    staged = f"{out_dir.rstrip('/')}/_staged"
    matrix.write.mode("errorifexists").parquet(staged)
    stored = spark.read.parquet(staged)
    for split in ("train", "test"):
        sink_parquet(stored.where(F.col("split") == split).drop("split"), f"{out_dir.rstrip('/')}/{split}")
    return stored


def export_events_csv(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the events as CSV files with a header and read them back with
    the event schema; the result equals the input as a multiset."""
    write_csv(events, out_dir)
    return read_csv(events.sparkSession, out_dir, events.schema)


def check_stored_matrix(matrix: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns, n_users, n_churners, n_nonchurners,
    n_repeated_users, null_cells, null_gender_rows."""
    nulls = sum((F.col(c).isNull().cast("int") for c in matrix.columns), F.lit(0))
    per_user = matrix.groupBy(S.USER).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("churned") == 1).cast("int")).alias("_c1"),
        F.max((F.col("churned") == 0).cast("int")).alias("_c0"),
        F.sum(nulls).alias("_nulls"),
        F.count_if(F.col(S.GENDER).isNull()).alias("_null_gender"),
    )
    return per_user.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.lit(len(matrix.columns)).cast("int").alias("n_columns"),
        F.count(S.USER).alias("n_users"),
        F.count_if(F.col("_c1") == 1).alias("n_churners"),
        F.count_if(F.col("_c0") == 1).alias("n_nonchurners"),
        F.count_if(F.col("_rows") > 1).alias("n_repeated_users"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum("_null_gender"), F.lit(0)).cast("bigint").alias("null_gender_rows"),
    )


# Jobs over the stored tables.


def build_churn_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return build_churn_dataset(read_table(spark, root, LISTEN_EVENTS), new_work_dir(spark, "churn-dataset"))


def export_events_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_events_csv(read_table(spark, root, LISTEN_EVENTS), new_work_dir(spark, "events-csv"))


def check_stored_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return check_stored_matrix(read_table(spark, root, CHURN_FEATURES))


CHECK_STORED_MATRIX_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(21 AS INTEGER) AS n_columns, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, "
    "CAST(count(DISTINCT user_id) FILTER (WHERE churned = 1) AS BIGINT) AS n_churners, "
    "CAST(count(DISTINCT user_id) FILTER (WHERE churned = 0) AS BIGINT) AS n_nonchurners, "
    "CAST((SELECT count(*) FROM (SELECT user_id FROM churn_features GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS n_repeated_users, "
    "CAST(count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_cells, "
    "CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_gender_rows FROM churn_features"
)
