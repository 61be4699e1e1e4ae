"""Whether rebalancing the classes helps the churn model with its rare
churners."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.modeling.classifiers import Classifier
from churnscope.modeling.evaluation import auc
from churnscope.modeling.prepare import FEATURES, LABEL, stored_features
from churnscope.modeling.selection import FINAL_LOGISTIC, Fold, _Cache, _mean, _pool, build_folds, train_rows

NEIGHBOURS = 5
_DIRECTIONS, _REACH = 4, 3


def _draw(*of: str | Column) -> Column:
    """A number from 0 to 1, drawn from the hash of some columns."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / F.lit(float(1 << 30))


def repeat_at_random(rows: DataFrame, rate: float) -> DataFrame:
    """Each row ``rate`` times on average: as often as the whole number below,
    and once more by chance. ``copy`` numbers the repetitions."""
    copies = F.floor(F.lit(rate) + _draw(F.lit("copies"), S.USER, "x")).cast("int")
    return rows.withColumn("copy", copies).where("copy > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def near_neighbours(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (user_id and ``x``, an array of ``size`` numbers) with
    ``near``, up to five of the other rows nearest to each.

    The search is approximate: the rows are sorted along a few random
    directions, where close rows stand close together, and each is compared
    with those next to it. So the work grows with the rows, however many of
    them are alike."""
    axes = np.random.default_rng(0).standard_normal((_DIRECTIONS, size))
    keyed = rows.withColumn("_id", F.xxhash64(S.USER, "x"))
    met = []
    for axis in axes.tolist():
        along = F.aggregate(F.zip_with("x", F.array(*map(F.lit, axis)), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
        ranges = keyed.withColumn("_along", along).repartitionByRange("_along", "_id").withColumn("_range", F.spark_partition_id())
        order = Window.partitionBy("_range").orderBy("_along", "_id")
        others = F.array(*[f("x", step).over(order) for f in (F.lag, F.lead) for step in range(1, _REACH + 1)])
        met.append(ranges.select("_id", S.USER, "x", others.alias("other")).withColumn("other", F.explode("other")).where("other IS NOT NULL"))
    pairs = met[0]
    for more in met[1:]:
        pairs = pairs.union(more)
    squared = F.aggregate(F.zip_with("x", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, v: total + v)
    # At most _DIRECTIONS * 2 * _REACH rows meet each row.
    nearest = F.slice(F.sort_array(F.collect_set(F.struct(squared.alias("distance"), "other"))), 1, NEIGHBOURS)
    return pairs.groupBy("_id", S.USER, "x").agg(F.transform(nearest, lambda p: p["other"]).alias("near")).drop("_id")


def synthetic_rows(rows: DataFrame, rate: float, size: int) -> DataFrame:
    """New rows, ``rate`` for each of ``rows``, each at a random point between
    a row and one of its nearest neighbours (SMOTE)."""
    drawn = repeat_at_random(near_neighbours(rows, size), rate)
    chosen = F.col("near")[F.floor(_draw(F.lit("neighbour"), S.USER, "x", "copy") * F.size("near")).cast("int")]
    share = _draw(F.lit("share"), S.USER, "x", "copy")
    between = F.zip_with("x", "other", lambda a, b: a + (b - a) * F.col("share"))
    return drawn.withColumns({"other": chosen, "share": share}).select(S.USER, between.alias("x"))


def _balanced(rows: DataFrame, n_churners: int, n_others: int, size: int) -> dict[str, Callable[[], DataFrame]]:
    """The fitting rows after each treatment. Rows are added to the churners or
    taken from the others only as far as churners are the rarer ones."""
    churners, others = (rows.where(F.col(LABEL) == label).drop(LABEL) for label in (1.0, 0.0))
    rate = max(1.0, n_others / n_churners) if n_churners and n_others else 1.0

    def both(churning: DataFrame, staying: DataFrame) -> DataFrame:
        parts = [part.select("x", F.lit(label).alias(LABEL)) for part, label in ((churning, 1.0), (staying, 0.0))]
        return parts[0].union(parts[1])

    return {
        "none": lambda: both(churners, others),
        "upsample": lambda: both(repeat_at_random(churners, rate), others),
        "downsample": lambda: both(churners, repeat_at_random(others, 1 / rate)),
        "smote": lambda: both(churners.union(synthetic_rows(churners, rate - 1, size)) if rate > 1 else churners, others),
    }


def compare_class_balancing(stored: DataFrame) -> DataFrame:
    """One row per treatment of the fitting rows: none, upsample, downsample
    and smote. ``n_churners`` and ``n_nonchurners`` are the rows fitted on over
    all folds; ``cv_auc`` the mean over the folds; ``recall`` and ``precision``
    those of a churn probability above 0.3 on all held-out rows, which are
    never rebalanced."""
    cache = _Cache()
    spec = Classifier("logistic", FINAL_LOGISTIC)

    def one(task: tuple[Fold, str, Callable[[], DataFrame]]) -> tuple:
        fold, name, rows = task
        fitting = cache.keep(rows().select(array_to_vector("x").alias(FEATURES), LABEL))
        counts = dict(fitting.groupBy(LABEL).count().collect())  # two rows
        scored = spec.fit(fitting).transform(fold.eval_rows)
        flagged, churned = F.col("probability") > FINAL_LOGISTIC["threshold"], F.col(LABEL) == 1
        hits = scored.agg(F.count_if(flagged & churned), F.count_if(churned), F.count_if(flagged)).first()
        return name, counts.get(1.0, 0), counts.get(0.0, 0), auc(scored, "score"), *hits

    try:
        tasks = []
        for fold in build_folds(train_rows(stored), cache):
            rows = cache.keep(fold.fit_rows.select(S.USER, vector_to_array(FEATURES).alias("x"), LABEL))
            n_churners, n_others, size = rows.agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0), F.max(F.size("x"))).first()
            if n_churners and n_others:
                tasks += [(fold, name, rows) for name, rows in _balanced(rows, n_churners, n_others, size).items()]
        results = _pool(tasks, one)
    finally:
        cache.release()
    out = []
    for name in dict.fromkeys(r[0] for r in results):
        own = [r[1:] for r in results if r[0] == name]
        churners, others, _, hits, churned, flagged = (sum(v or 0 for v in column) for column in zip(*own, strict=True))
        out.append((name, churners, others, _mean([r[2] for r in own]), hits / churned if churned else None, hits / flagged if flagged else None))
    schema = "treatment string, n_churners bigint, n_nonchurners bigint, cv_auc double, recall double, precision double"
    return stored.sparkSession.createDataFrame(out, schema)


def compare_class_balancing_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_class_balancing(stored_features(spark, root))
