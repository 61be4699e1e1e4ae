"""Whether current users still look like those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import clean_history
from churnscope.operators.features import FEATURE_MATRIX_SQL, feature_matrix
from churnscope.operators.ordering import running_sums
from churnscope.sources.tables import CHURN_FEATURES, read_table


def feature_drift(stored: DataFrame, current: DataFrame, features: list[str] | None = None) -> DataFrame:
    """How far each feature moved from the ``stored`` to the ``current`` rows:
    feature, both means, and ``shift``, the largest distance between the two
    cumulative distributions (the Kolmogorov-Smirnov statistic), from 0 for
    equal ones to 1 if one side lies wholly below the other. NULLs and the rows
    of an empty side have no share; without one there is no mean or shift.

    Rows are first counted per distinct value, so all rows with one value enter
    together, and the values of a feature are summed up range by range."""
    features = features or S.MODEL_NUMERIC_FEATURES
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    rows = [side.select(each).where("value IS NOT NULL").withColumn("_stored", F.lit(is_stored)) for side, is_stored in ((stored, True), (current, False))]
    counts = rows[0].union(rows[1]).groupBy("feature", "value").agg(F.count_if("_stored").alias("old"), F.count_if(~F.col("_stored")).alias("new"))
    sums = running_sums(counts.withColumns({"n_old": F.col("old"), "n_new": F.col("new")}), "feature", "value", ("old", "new"))
    totals = sums.groupBy("feature").agg(
        F.sum("n_old").alias("_all_old"),
        F.sum("n_new").alias("_all_new"),
        *[(F.sum(F.col("value") * F.col(n)) / F.nullif(F.sum(n), F.lit(0))).alias(c) for c, n in (("stored_mean", "n_old"), ("current_mean", "n_new"))],
    )
    distance = F.abs(F.col("old") / F.nullif("_all_old", F.lit(0)) - F.col("new") / F.nullif("_all_new", F.lit(0)))
    shifts = sums.join(F.broadcast(totals), "feature").groupBy("feature", "stored_mean", "current_mean")  # one row per feature
    return shifts.agg(F.max(distance).alias("shift"))


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift of all model features between the stored training matrix and the
    users of the event history."""
    return feature_drift(read_table(spark, root, CHURN_FEATURES), feature_matrix(clean_history(spark, root)))


_SIDES = ", ".join(S.MODEL_NUMERIC_FEATURES)
FEATURE_DRIFT_SQL = f"""
WITH stored AS (UNPIVOT (SELECT {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in S.MODEL_NUMERIC_FEATURES)} FROM churn_features) ON {_SIDES} INTO NAME feature VALUE v),
current AS (UNPIVOT (SELECT {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in S.MODEL_NUMERIC_FEATURES)} FROM ({FEATURE_MATRIX_SQL})) ON {_SIDES} INTO NAME feature VALUE v),
counts AS (
  SELECT feature, v, count(*) FILTER (WHERE old) AS a, count(*) FILTER (WHERE NOT old) AS b
  FROM (SELECT *, TRUE AS old FROM stored UNION ALL SELECT *, FALSE FROM current) GROUP BY feature, v),
shares AS (
  SELECT feature, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS x, sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS y
  FROM counts WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, (SELECT avg(v) FROM stored s WHERE s.feature = shares.feature) AS stored_mean,
  (SELECT avg(v) FROM current c WHERE c.feature = shares.feature) AS current_mean, max(abs(x - y)) AS shift
FROM shares GROUP BY feature
"""
