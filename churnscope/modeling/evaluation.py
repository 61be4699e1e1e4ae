"""Area under the ROC curve: the chance that a random churner scores above
a random non-churner, ties counting half."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float | None:
    """Exact AUC of one scored frame; None when a class is missing.

    The evaluator sorts scores with a distributed sort and sums the curve
    per partition; ``numBins=0`` keeps every distinct score, so tied scores
    form one step and count half.
    """
    counts = scored.agg(
        F.count_if(F.col(label_col) == 1).alias("p"), F.count_if(F.col(label_col) == 0).alias("n")
    ).first()
    if counts["p"] == 0 or counts["n"] == 0:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))
    return float(evaluator.evaluate(data))


def grouped_auc(scored: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """Exact AUC per group in one pass: group_cols..., auc (NULL when a
    class is missing in the group).

    Rows are first counted per (group, score), so each group's window runs
    over its distinct scores only; suited to scores with a bounded number of
    distinct values, such as rounded features.
    """
    y = F.col(label_col)
    per_score = scored.groupBy(*group_cols, F.col(score_col).alias("_s")).agg(
        F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n")
    )
    below = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    )
    wins = per_score.select(
        *group_cols, "_p", "_n", (F.col("_p") * (F.coalesce(below, F.lit(0)) + F.col("_n") * 0.5)).alias("_w")
    )
    totals = wins.groupBy(*group_cols).agg(
        F.sum("_w").alias("_w"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n")
    )
    return totals.select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )
