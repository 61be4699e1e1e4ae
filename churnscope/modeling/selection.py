"""Cross-validation, model comparison, grid search and held-out scoring.

Folds are a hash of the user id (salt 'cv'), so they are reproducible and
independent of the train/test split. Preprocessing is fitted inside each
fold on that fold's fitting rows only. Independent fits run concurrently
from a small thread pool; each fit is itself a distributed MLlib job over
cached inputs.
"""

from __future__ import annotations

import itertools
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schema as S
from churnscope.modeling.classifiers import MODEL_TYPES, Classifier, FittedClassifier
from churnscope.modeling.evaluation import auc, grouped_auc
from churnscope.modeling.prepare import (
    FEATURE_NAMES,
    LABEL,
    apply_preprocessing,
    fit_preprocessing,
    one_row_per_user,
    stored_features,
    with_fold,
    with_split,
)
from churnscope.sources.tables import new_work_dir

log = logging.getLogger(__name__)

N_FOLDS = 3
PARALLEL_FITS = 8

# Logistic tuning grid: iteration caps, penalty strengths and thresholds.
LOGISTIC_MAX_ITER = (100, 200, 300)
LOGISTIC_REG_PARAM = (0.001, 0.01, 0.1, 1.0, 3.0, 5.0)
LOGISTIC_THRESHOLD = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)

# Parameters of the final logistic model; overridable.
FINAL_LOGISTIC = {"maxIter": 100, "regParam": 0.01, "threshold": 0.3, "tol": 1e-6}

# Small grids for tuning the other model types when one of them wins.
OTHER_GRIDS: dict[str, dict[str, tuple]] = {
    "random_forest": {"numTrees": (20, 50), "maxDepth": (5, 8)},
    "gbt": {"maxIter": (20, 50), "maxDepth": (3, 5)},
    "linear_svc": {"regParam": (0.0, 0.01, 0.1)},
    "decision_tree": {"maxDepth": (3, 5, 8)},
    "naive_bayes": {"smoothing": (0.5, 1.0, 2.0)},
}


# Rows per partition of cached model inputs. Iterative fits run one job per
# iteration; sizing partitions by rows keeps small inputs in one task per job
# and large ones spread over many.
ROWS_PER_PARTITION = 100_000


def _sized(df: DataFrame, n_rows: int) -> DataFrame:
    """``df`` coalesced (no shuffle) to about ROWS_PER_PARTITION rows per
    partition, when that means fewer partitions."""
    wanted = max(1, -(-n_rows // ROWS_PER_PARTITION))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


class _Cache:
    """Frames persisted for iterative fitting, released together."""

    def __init__(self) -> None:
        self.frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(df)
        return df

    def keep_sized(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Persist, count, and return a view sized to the row count."""
        kept = self.keep(df)
        n = kept.count()
        return _sized(kept, n), n

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()


@dataclass
class Fold:
    fold: int
    fit_rows: DataFrame
    eval_rows: DataFrame
    n_fit: int
    n_eval: int


def build_folds(train_stored: DataFrame, cache: _Cache, n_folds: int = N_FOLDS) -> list[Fold]:
    """Per fold: preprocessing fitted on the other folds, applied to both."""
    rows = cache.keep(with_fold(train_stored, n_folds))
    folds = []
    for k in range(n_folds):
        fit_raw = rows.where(F.col("fold") != k)
        eval_raw = rows.where(F.col("fold") == k)
        pre = fit_preprocessing(fit_raw)
        fit_in, n_fit = cache.keep_sized(apply_preprocessing(pre, fit_raw))
        eval_in, n_eval = cache.keep_sized(apply_preprocessing(pre, eval_raw))
        folds.append(Fold(k, fit_in, eval_in, n_fit, n_eval))
    return folds


def _pool(tasks, fn):
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as ex:
        return list(ex.map(fn, tasks))


def _mean(values: list[float | None]) -> float | None:
    kept = [v for v in values if v is not None]
    return sum(kept) / len(kept) if kept else None


def cross_validate(spec: Classifier, folds: list[Fold]) -> list[tuple[int, int, int, float | None]]:
    """(fold, n_fit, n_eval, auc) per fold."""

    def one(fold: Fold):
        fitted = spec.fit(fold.fit_rows)
        return fold.fold, fold.n_fit, fold.n_eval, auc(fitted.transform(fold.eval_rows), "score")

    return _pool(folds, one)


def train_rows(stored: DataFrame) -> DataFrame:
    return with_split(stored).where(F.col("split") == "train").drop("split")


def test_rows(stored: DataFrame) -> DataFrame:
    return with_split(stored).where(F.col("split") == "test").drop("split")


def cross_validate_logistic(stored: DataFrame) -> DataFrame:
    """fold, n_fit, n_eval, auc of the unpenalised logistic model."""
    cache = _Cache()
    try:
        folds = build_folds(train_rows(stored), cache)
        rows = cross_validate(Classifier("logistic"), folds)
    finally:
        cache.release()
    schema = "fold int, n_fit bigint, n_eval bigint, auc double"
    return stored.sparkSession.createDataFrame(rows, schema)


@dataclass
class Leaderboard:
    rows: list[tuple[str, float | None, float | None, bool]]

    @property
    def best(self) -> str:
        return next(r[0] for r in self.rows if r[3])


def _pick_best(scores: dict[str, float | None], order: list[str]) -> str:
    best, best_v = order[0], None
    for name in order:
        v = scores[name]
        if v is not None and (best_v is None or v > best_v):
            best, best_v = name, v
    return best


def compare(
    train_stored: DataFrame,
    cache: _Cache,
    kinds: tuple[str, ...] = MODEL_TYPES,
    folds: list[Fold] | None = None,
) -> Leaderboard:
    """CV AUC and training AUC of each model type; best by CV AUC."""
    folds = folds if folds is not None else build_folds(train_stored, cache)
    pre = fit_preprocessing(train_stored)
    full, _ = cache.keep_sized(apply_preprocessing(pre, train_stored))
    tasks = [(kind, fold) for kind in kinds for fold in folds] + [(kind, None) for kind in kinds]

    def one(task):
        kind, fold = task
        spec = Classifier(kind)
        if fold is None:
            return kind, None, auc(spec.fit(full).transform(full), "score")
        return kind, fold.fold, auc(spec.fit(fold.fit_rows).transform(fold.eval_rows), "score")

    results = _pool(tasks, one)
    cv = {k: _mean([a for kind, f, a in results if kind == k and f is not None]) for k in kinds}
    tr = {k: next(a for kind, f, a in results if kind == k and f is None) for k in kinds}
    best = _pick_best(cv, list(kinds))
    return Leaderboard([(k, cv[k], tr[k], k == best) for k in kinds])


def compare_models(stored: DataFrame) -> DataFrame:
    """model, cv_auc, train_auc, is_best for the six model types."""
    cache = _Cache()
    try:
        board = compare(train_rows(stored), cache)
    finally:
        cache.release()
    schema = "model string, cv_auc double, train_auc double, is_best boolean"
    return stored.sparkSession.createDataFrame(board.rows, schema)


def _f1_by_threshold(scored: DataFrame, thresholds: tuple[float, ...]) -> dict[float, float]:
    y = F.col(LABEL)
    p = F.col("probability")
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [
            F.count_if((p > t) & (y == 1)).alias(f"tp{i}"),
            F.count_if((p > t) & (y == 0)).alias(f"fp{i}"),
            F.count_if((p <= t) & (y == 1)).alias(f"fn{i}"),
        ]
    r = scored.agg(*aggs).first()
    out = {}
    for i, t in enumerate(thresholds):
        den = 2 * r[f"tp{i}"] + r[f"fp{i}"] + r[f"fn{i}"]
        out[t] = (2 * r[f"tp{i}"] / den) if den else 0.0
    return out


@dataclass
class GridResult:
    rows: list[tuple[int, float, float, float | None, bool]]
    best_params: dict[str, Any] = field(default_factory=dict)


def grid_search_logistic_folds(
    folds: list[Fold],
    max_iters: tuple[int, ...] = LOGISTIC_MAX_ITER,
    reg_params: tuple[float, ...] = LOGISTIC_REG_PARAM,
    thresholds: tuple[float, ...] = LOGISTIC_THRESHOLD,
) -> GridResult:
    """CV AUC of every grid point. The threshold cannot change a ranking,
    so one fit serves all thresholds; and when the run with the largest
    iteration cap converges before a smaller cap, the smaller caps would
    follow the same path, so that one fit serves them too."""
    caps = sorted(max_iters)

    def one(task):
        reg, fold = task
        spec = Classifier("logistic", {"maxIter": caps[-1], "regParam": reg, "tol": 1e-6})
        fitted = spec.fit(fold.fit_rows)
        iters = fitted.model.summary.totalIterations
        results = {}
        for cap in caps:
            model = fitted
            if iters >= cap and cap != caps[-1]:
                model = Classifier("logistic", {"maxIter": cap, "regParam": reg, "tol": 1e-6}).fit(fold.fit_rows)
            scored = model.transform(fold.eval_rows)
            results[cap] = (auc(scored, "score"), _f1_by_threshold(scored, thresholds))
        return reg, fold.fold, results

    raw = _pool([(reg, fold) for reg in reg_params for fold in folds], one)
    points = []
    for cap, reg in itertools.product(caps, reg_params):
        per_fold = [res[cap] for r, _, res in raw if r == reg]
        cv_auc = _mean([a for a, _ in per_fold])
        for t in thresholds:
            cv_f1 = _mean([f1[t] for _, f1 in per_fold])
            points.append((cap, reg, t, cv_auc, cv_f1))
    # Best: highest CV AUC; among equal AUCs (thresholds, converged caps),
    # the best mean F1, then the smallest cap and penalty.
    ranked = sorted(
        points,
        key=lambda p: (-(p[3] if p[3] is not None else -1.0), -(p[4] or 0.0), p[0], p[1], p[2]),
    )
    best = ranked[0]
    rows = [(p[0], p[1], p[2], p[3], p == best) for p in points]
    return GridResult(rows, {"maxIter": best[0], "regParam": best[1], "threshold": best[2]})


def grid_search_logistic(stored: DataFrame) -> DataFrame:
    """max_iter, reg_param, threshold, cv_auc, is_best for the 108 points."""
    cache = _Cache()
    try:
        result = grid_search_logistic_folds(build_folds(train_rows(stored), cache))
    finally:
        cache.release()
    schema = "max_iter int, reg_param double, threshold double, cv_auc double, is_best boolean"
    return stored.sparkSession.createDataFrame(result.rows, schema)


def _grid_points(grid: dict[str, tuple]) -> list[dict[str, Any]]:
    keys = sorted(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def tune(kind: str, folds: list[Fold]) -> dict[str, Any]:
    """Best parameters of one model type by CV AUC."""
    if kind == "logistic":
        return grid_search_logistic_folds(folds).best_params
    points = _grid_points(OTHER_GRIDS.get(kind, {})) or [{}]

    def one(task):
        i, fold = task
        spec = Classifier(kind, points[i])
        return i, auc(spec.fit(fold.fit_rows).transform(fold.eval_rows), "score")

    raw = _pool([(i, f) for i in range(len(points)) for f in folds], one)
    scores = {str(i): _mean([a for j, a in raw if j == i]) for i in range(len(points))}
    return points[int(_pick_best(scores, [str(i) for i in range(len(points))]))]


# Fits on all training rows, scored on held-out rows.


def fit_and_score(stored: DataFrame, spec: Classifier) -> tuple[FittedClassifier, DataFrame]:
    """Fit preprocessing and the model on training rows; score test rows."""
    train = train_rows(stored)
    pre = fit_preprocessing(train)
    cache = _Cache()
    try:
        train_in, _ = cache.keep_sized(apply_preprocessing(pre, train))
        fitted = spec.fit(train_in)
    finally:
        cache.release()
    return fitted, fitted.transform(apply_preprocessing(pre, test_rows(stored)))


def scored_test_rows(stored: DataFrame, kind: str, params: dict[str, Any] | None = None) -> DataFrame:
    """user_id, label, probability (or margin for the SVM), prediction."""
    _, scored = fit_and_score(stored, Classifier(kind, params or {}))
    value = "margin" if kind == "linear_svc" else "probability"
    return scored.select(S.USER, LABEL, value, "prediction")


def logistic_coefficients(stored: DataFrame, params: dict[str, Any] | None = None) -> DataFrame:
    """term ('intercept', then the input features) and coefficient."""
    fitted, _ = fit_and_score(stored, Classifier("logistic", params or {}))
    intercept, coefs = fitted.coefficients()
    rows = [("intercept", intercept)] + list(zip(FEATURE_NAMES, coefs))
    return stored.sparkSession.createDataFrame(rows, "term string, coefficient double")


def ranked_coefficients(stored: DataFrame, params: dict[str, Any] | None = None) -> DataFrame:
    """feature, coefficient, rank (1 = largest absolute value)."""
    fitted, _ = fit_and_score(stored, Classifier("logistic", params or FINAL_LOGISTIC))
    _, coefs = fitted.coefficients()
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), FEATURE_NAMES[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(FEATURE_NAMES[i], coefs[i], rank[i]) for i in range(len(coefs))]
    return stored.sparkSession.createDataFrame(rows, "feature string, coefficient double, rank int")


def holdout_summary(scored: DataFrame, score_col: str = "probability") -> DataFrame:
    """n_test, n_churners and AUC of scored held-out rows."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col(LABEL) == 1).alias("n_churners")
    ).first()
    value = auc(scored, score_col)
    schema = T.StructType(
        [
            T.StructField("n_test", T.LongType()),
            T.StructField("n_churners", T.LongType()),
            T.StructField("auc", T.DoubleType()),
        ]
    )
    return scored.sparkSession.createDataFrame([(counts["n_test"], counts["n_churners"], value)], schema)


def feature_auc(stored: DataFrame, features: list[str] | None = None) -> DataFrame:
    """AUC of each raw feature as a churn score, over all stored rows."""
    features = features or S.MODEL_NUMERIC_FEATURES
    long = stored.select(
        F.col("churned"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    )
    return grouped_auc(long, ["feature"], "value", "churned")


@dataclass
class ModelingResult:
    leaderboard: Leaderboard
    best_model: str
    best_params: dict[str, Any]
    scores: DataFrame


def with_known_gender(per_user: DataFrame) -> DataFrame:
    """A gender that is NULL or that no training user has becomes the most
    common one of the training users, so that every user can be scored."""
    known = train_rows(per_user).where(F.col(S.GENDER).isNotNull()).groupBy(S.GENDER).count()
    genders = [r[S.GENDER] for r in known.orderBy(F.desc("count"), S.GENDER).collect()]  # a few values
    if not genders:
        return per_user.withColumn(S.GENDER, F.lit("unknown"))
    return per_user.withColumn(S.GENDER, F.when(F.col(S.GENDER).isin(genders), F.col(S.GENDER)).otherwise(F.lit(genders[0])))


def churn_modeling(stored: DataFrame) -> ModelingResult:
    """Compare the six model types by CV AUC on training users, tune the
    best, refit it on all training users and score the test users."""
    per_user = with_known_gender(one_row_per_user(stored))
    train = train_rows(per_user)
    cache = _Cache()
    try:
        folds = build_folds(train, cache)
        board = compare(train, cache, folds=folds)
        best = board.best
        params = tune(best, folds)
    finally:
        cache.release()
    log.info("model comparison (model, cv_auc, train_auc, is_best): %s", board.rows)
    log.info("chosen model %s with parameters %s", best, params)
    _, scored = fit_and_score(per_user, Classifier(best, params))
    scores = scored.select(
        S.USER, F.col(LABEL).cast("int").alias("churned"), F.col("score"), F.col("prediction")
    )
    return ModelingResult(board, best, params, scores)


# Jobs over the stored tables.


def fit_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    return logistic_coefficients(stored_features(spark, root))


def fit_random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "random_forest")


def fit_gbt_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "gbt")


def fit_linear_svc_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "linear_svc")


def fit_decision_tree_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "decision_tree")


def fit_naive_bayes_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "naive_bayes")


def feature_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_auc(stored_features(spark, root))


def cross_validate_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_validate_logistic(stored_features(spark, root))


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_models(stored_features(spark, root))


def grid_search_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_search_logistic(stored_features(spark, root))


def feature_coefficients_job(spark: SparkSession, root: str) -> DataFrame:
    return ranked_coefficients(stored_features(spark, root))


def predict_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(stored_features(spark, root), "logistic", FINAL_LOGISTIC)


def holdout_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_summary(predict_churn_job(spark, root))


def store_report(result: ModelingResult, path: str) -> None:
    """Write the model comparison and the chosen parameters as Parquet."""
    spark = result.scores.sparkSession
    spark.createDataFrame(
        result.leaderboard.rows, "model string, cv_auc double, train_auc double, is_best boolean"
    ).coalesce(1).write.mode("errorifexists").parquet(f"{path}/model_comparison")
    params = [(result.best_model, k, str(v)) for k, v in sorted(result.best_params.items())]
    spark.createDataFrame(params, "model string, parameter string, value string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{path}/chosen_parameters")


def churn_modeling_job(spark: SparkSession, root: str) -> DataFrame:
    """Select, tune and fit the churn model; store its report; return the
    scores of the test users."""
    result = churn_modeling(stored_features(spark, root))
    store_report(result, new_work_dir(spark, "churn-model"))
    return result.scores
