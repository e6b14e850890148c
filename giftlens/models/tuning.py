"""Adaptive tuning grids, cross-validated grid search and probability calibration."""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.models.boosting import BLOCK_ROWS, NO_FOLD, Fit, Trainer
from giftlens.models.linear_search import cross_validate
from giftlens.models.pipeline import BOOSTED, FeatureSpec, estimator, label_spread, preprocessing_stages, score
from giftlens.models.tasks import RARE_PREVALENCE, SMALL_COHORT, SPARSE_NONZERO
from giftlens.session import checkpoint_dir

c = F.col
SEED = 42
FOLDS = 5

# Boosting grids by data profile: small cohorts get shallow, strongly
# regularised trees; rare positives and sparse revenue get more, slower trees.
BOOSTING_GRIDS: dict[str, dict[str, list]] = {
    "small": {"maxIter": [50, 100], "maxDepth": [2, 3], "stepSize": [0.05, 0.1], "minInstancesPerNode": [20]},
    "rare": {"maxIter": [100, 200], "maxDepth": [3, 4], "stepSize": [0.03, 0.05], "minInstancesPerNode": [50]},
    "sparse": {"maxIter": [100, 200], "maxDepth": [3, 4], "stepSize": [0.03, 0.05], "minInstancesPerNode": [50]},
    "default": {"maxIter": [100, 200], "maxDepth": [3, 4, 5], "stepSize": [0.03, 0.1], "minInstancesPerNode": [100]},
}
BOOSTING_DEFAULTS = {"maxIter": 1000, "maxDepth": 4, "stepSize": 0.03, "minInstancesPerNode": 20}
LINEAR_GRIDS: dict[str, dict[str, list]] = {
    "logreg": {"regParam": [0.0001, 0.001, 0.01, 0.1]},
    "ridge": {"regParam": [0.0001, 0.001, 0.01, 0.1]},
    "tweedie": {"regParam": [0.0001, 0.001, 0.01, 0.1, 1.0]},
}


def data_profile(df: DataFrame, label: str, task: str) -> tuple[str, int, float]:
    """('small' | 'rare' | 'sparse' | 'default', rows, prevalence or non-zero share) in one aggregate."""
    y = c(label).cast("double")
    share = F.avg(y) if task == "classification" else F.avg(F.when(y != 0, 1.0).otherwise(0.0))
    row = df.where(y.isNotNull()).agg(F.count(F.lit(1)).alias("n"), share.alias("s")).first()
    n, s = int(row["n"]), float(row["s"] or 0.0)
    if n < SMALL_COHORT:
        return "small", n, s
    if task == "classification" and s < RARE_PREVALENCE:
        return "rare", n, s
    if task == "regression" and s < SPARSE_NONZERO:
        return "sparse", n, s
    return "default", n, s


def adaptive_grid(kind: str, profile: str) -> dict[str, list]:
    if kind in ("lgbm", "lgbm_regressor"):
        return BOOSTING_GRIDS[profile]
    return LINEAR_GRIDS.get(kind, {})


def fold_column(df: DataFrame, key: str = "donor_id", folds: int = FOLDS, seed: int = SEED, out: str = "fold") -> DataFrame:
    """Shuffled, unstratified fold of each row from a seeded hash of its key (stable across runs)."""
    return df.withColumn(out, F.pmod(F.xxhash64(c(key), F.lit(seed)), F.lit(folds)).cast("int"))


def fit_model(train: DataFrame, spec: FeatureSpec, label: str, kind: str, params: dict | None = None,
              weight_col: str | None = None) -> PipelineModel:
    """Fit one model with given settings; rows without a label are left out.

    Boosted trees on many rows are left to MLlib, which shares the rows of a single model out better than the joint trainer.
    """
    data = train.where(c(label).isNotNull()).withColumn(label, c(label).cast("double"))
    steps = Pipeline(stages=preprocessing_stages(spec)).fit(data)
    columns = [c(x) for x in ("donor_id", label, weight_col) if x]
    # kept, as every step of an estimator reads them again; without the slots' names, all features are numbers
    prepared = steps.transform(data).select(*columns, c("features").alias("features", metadata={})).persist()
    try:
        rows = prepared.count()
        if kind in BOOSTED:
            params = BOOSTING_DEFAULTS | (params or {})
            if rows <= BLOCK_ROWS:
                fit = _tree_fit(label, "regression" if kind == "lgbm_regressor" else "classification", params, weight_col)
                with Trainer(prepared, [label], [weight_col] if weight_col else []) as trainer:
                    return PipelineModel([*steps.stages, trainer.model(fit, trainer.fit([fit])[0])])
            checkpoint_dir(train.sparkSession)  # cuts the lineage of many trees
        last = estimator(kind, label, rows, params, weight_col, label_spread(kind, prepared, label))
        return PipelineModel([*steps.stages, last.fit(prepared)])
    finally:
        prepared.unpersist()


@dataclass
class SearchResult:
    """The best settings with their mean scores over the folds, and models fitted with them.

    ``model`` is fitted on all rows. ``without_first`` is fitted on all rows outside fold 0, for calibration on that fold.
    Each is None unless it was asked for.
    """

    best_params: dict
    cv_scores: list[tuple[dict, float]]
    model: PipelineModel | None = None
    without_first: PipelineModel | None = None


def grid_points(grid: dict[str, list], n_iter: int | None = None) -> list[dict]:
    """All combinations of a grid, or ``n_iter`` of them drawn with a fixed seed."""
    points = [dict(zip(grid, v)) for v in itertools.product(*grid.values())]
    return random.Random(SEED).sample(points, n_iter) if n_iter is not None and n_iter < len(points) else points


def run_cv_grid_search(train: DataFrame, spec: FeatureSpec, label: str, kind: str, task: str,
                       grid: dict[str, list] | None = None, n_iter: int | None = None, folds: int = FOLDS,
                       weight_col: str | None = None, refit: bool = True, hold_out: bool = False) -> SearchResult:
    """Five-fold CV (seeded hash folds) over the grid by AUC or -MSE, all folds and points together.

    Rows are prepared once, with fills and scales of all training rows. With ``refit`` the best settings are fitted
    on all rows, with ``hold_out`` also on those outside fold 0.
    """
    grid = grid if grid is not None else adaptive_grid(kind, data_profile(train, label, task)[0])
    points = grid_points(grid, n_iter)
    data = fold_column(train.where(c(label).isNotNull()), folds=folds).withColumn(label, c(label).cast("double"))
    steps = Pipeline(stages=preprocessing_stages(spec)).fit(data)
    columns = [x for x in ("donor_id", label, "fold", weight_col) if x]
    prepared = steps.transform(data).select(*columns, "features").persist()
    wanted = {"model": NO_FOLD} if refit else {}
    wanted |= {"without_first": 0} if hold_out else {}
    try:
        if kind in BOOSTED:
            return _search_trees(prepared, steps, label, task, points, folds, weight_col, wanted)
        scores = cross_validate(prepared, label, kind, [p["regParam"] for p in points], folds)
        best = _best(points, scores)
        fitted = {}
        for name, without in wanted.items():
            rows = prepared.where(c("fold") != without)
            last = estimator(kind, label, rows.count(), best, label_std=label_spread(kind, rows, label))
            fitted[name] = PipelineModel([*steps.stages, last.fit(rows)])
        return SearchResult(best, list(zip(points, scores)), **fitted)
    finally:
        prepared.unpersist()


def _best(points: list[dict], scores: list[float]) -> dict:
    return points[max(range(len(points)), key=lambda i: (scores[i] == scores[i], scores[i]))]


def _tree_fit(label: str, task: str, p: dict, weight_col: str | None, without: int = NO_FOLD) -> Fit:
    return Fit(label, task == "classification", p["maxIter"], p["maxDepth"], p["stepSize"], p["minInstancesPerNode"], weight_col, without)


def _search_trees(prepared: DataFrame, steps: PipelineModel, label: str, task: str, points: list[dict], folds: int,
                  weight_col: str | None, wanted: dict[str, int]) -> SearchResult:
    """Points that differ only in the number of trees share one model, judged after each of these numbers."""
    shared: dict[tuple, list[int]] = {}
    for p in points:
        shared.setdefault((p["maxDepth"], p["stepSize"], p["minInstancesPerNode"]), []).append(p["maxIter"])
    settings = [(dict(zip(("maxDepth", "stepSize", "minInstancesPerNode"), k)), stops, f) for k, stops in shared.items() for f in range(folds)]
    fits = [_tree_fit(label, task, p | {"maxIter": max(stops)}, weight_col, f) for p, stops, f in settings]
    with Trainer(prepared, [label], [weight_col] if weight_col else [], "fold") as trainer:
        forests = trainer.fit(fits)
        by_point: dict[tuple, list[float]] = {}
        for (p, stops, _), values in zip(settings, trainer.held_out_scores(fits, forests, [stops for _, stops, _ in settings])):
            for stop, value in zip(stops, values):
                by_point.setdefault((*p.values(), stop), []).append(value)
        mean = lambda v: sum(v) / len(v)
        scores = [mean(by_point[p["maxDepth"], p["stepSize"], p["minInstancesPerNode"], p["maxIter"]]) for p in points]
        best = _best(points, scores)
        fitted = {}
        for name, without in wanted.items():
            fit = _tree_fit(label, task, best, weight_col, without)
            # the search has grown these trees already if they leave a fold out
            same = [forest for f, forest in zip(fits, forests) if (f.depth, f.step, f.min_rows, f.without) == (fit.depth, fit.step, fit.min_rows, without)]
            fitted[name] = PipelineModel([*steps.stages, trainer.model(fit, same[0] if same else trainer.fit([fit])[0])])
    return SearchResult(best, list(zip(points, scores)), **fitted)


# ---------------------------------------------------------------- calibration

@dataclass
class Calibrator:
    """A fitted score -> probability map (isotonic or sigmoid)."""

    method: str
    model: object

    def apply(self, df: DataFrame, score_col: str = "predicted", out: str = "calibrated") -> DataFrame:
        if self.method == "isotonic":
            return self.model.setFeaturesCol(score_col).setPredictionCol(out).transform(df)
        feat = VectorAssembler(inputCols=["_logit"], outputCol="_cal_x")
        p = F.least(F.greatest(c(score_col), F.lit(1e-6)), F.lit(1 - 1e-6))
        x = feat.transform(df.withColumn("_logit", F.log(p / (1 - p))))
        y = self.model.setFeaturesCol("_cal_x").setProbabilityCol("_cal_p").setPredictionCol("_cal_pred") \
            .setRawPredictionCol("_cal_raw").transform(x)
        return y.withColumn(out, vector_to_array(c("_cal_p"))[1]).drop("_logit", "_cal_x", "_cal_p", "_cal_pred", "_cal_raw")

    def save(self, path: str) -> None:
        PipelineModel([self.model]).save(path)


def load_calibrator(path: str) -> Calibrator:
    """A calibrator written by :meth:`Calibrator.save`."""
    model = PipelineModel.load(path).stages[0]
    return Calibrator("isotonic" if isinstance(model, IsotonicRegressionModel) else "sigmoid", model)


def fit_calibrator(scored: DataFrame, label: str, method: str = "isotonic", score_col: str = "predicted") -> Calibrator:
    """Isotonic (default) or sigmoid calibration fitted on held-out scored rows."""
    data = scored.select(c(score_col).cast("double").alias(score_col), c(label).cast("double").alias(label))
    if method == "isotonic":
        m = IsotonicRegression(featuresCol=score_col, labelCol=label, isotonic=True).fit(data)
        return Calibrator("isotonic", m)
    p = F.least(F.greatest(c(score_col), F.lit(1e-6)), F.lit(1 - 1e-6))
    x = VectorAssembler(inputCols=["_logit"], outputCol="_cal_x").transform(data.withColumn("_logit", F.log(p / (1 - p))))
    m = LogisticRegression(featuresCol="_cal_x", labelCol=label, regParam=0.0).fit(x)
    return Calibrator("sigmoid", m)


def calibrate_model(train: DataFrame, spec: FeatureSpec, label: str, kind: str, params: dict | None = None,
                    method: str = "isotonic", holdout_fold: int = 0, weight_col: str | None = None):
    """Fit on the training rows outside one fold and calibrate on that held-out fold."""
    data = fold_column(train).withColumn(label, c(label).cast("double"))
    fit_rows, cal_rows = data.where(c("fold") != holdout_fold), data.where(c("fold") == holdout_fold)
    model = fit_model(fit_rows, spec, label, kind, params, weight_col)
    cal = fit_calibrator(score(model, cal_rows, "classification"), label, method)
    return model, cal


def cross_validated_calibration(train: DataFrame, apply_to: DataFrame, spec: FeatureSpec, label: str, kind: str,
                                params: dict | None = None, folds: int = 3, weight_col: str | None = None) -> DataFrame:
    """Average of ``folds`` model + isotonic pairs, each fitted on all but one fold and calibrated on it."""
    data = fold_column(train, folds=folds).withColumn(label, c(label).cast("double"))
    out = apply_to.select("donor_id", c(label).cast("double").alias("actual"), *spec.all)
    cols = []
    for k in range(folds):
        fit_rows, cal_rows = data.where(c("fold") != k), data.where(c("fold") == k)
        model = fit_model(fit_rows, spec, label, kind, params, weight_col)
        cal = fit_calibrator(score(model, cal_rows, "classification"), label)
        scored = score(model, out, "classification", f"_raw{k}")
        scored = cal.apply(scored, f"_raw{k}", f"_cal{k}")
        out = scored.select(*out.columns, f"_raw{k}", f"_cal{k}")
        cols.append(k)
    uncal = sum((c(f"_raw{k}") for k in cols), F.lit(0.0)) / len(cols)
    calibrated = sum((c(f"_cal{k}") for k in cols), F.lit(0.0)) / len(cols)
    return out.select("donor_id", "actual", uncal.alias("uncalibrated"), calibrated.alias("calibrated"))
