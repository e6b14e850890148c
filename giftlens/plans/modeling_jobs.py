"""Modeling jobs over a folder of source tables: each takes ``(spark, tables_dir)``.

The training (2024-01-01) and out-of-time (2024-12-31) snapshots are written
once per application below the shared checkpoint folder and read from there,
one date at a time; fitted models are kept for the rest of the
application, so the jobs below share them instead of refitting.
Models and predictions are written under that folder as well.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.models import ensemble as ens
from giftlens.models import explain as xp
from giftlens.models import tuning
from giftlens.models.pipeline import FeatureSpec, balanced_weights, feature_names, score, split_features
from giftlens.models.selection import SelectionConfig, drop_empty, importance_cut, run_feature_selection, tree_importances
from giftlens.models.training import (
    ENSEMBLE,
    TrainConfig,
    batch_score,
    cohort_pivot,
    cohort_summary,
    predictions,
    run_report,
    save_feature_list,
    train_cohort_models,
)
from giftlens.operators import cohorts as co
from giftlens.operators import evaluation as ev
from giftlens.plans import snapshot as sn
from giftlens.plans.jobs import OOT_AS_OF, TRAIN_AS_OF, train_oot_snapshots
from giftlens.session import scratch_path

c = F.col

PROPENSITY_LABEL = "label_will_give_next_365d"
REVENUE_LABEL = "label_grand_revenue_next_365d"
EXPLAIN_SAMPLE = 500
SEED = 42

_SNAPSHOTS: dict[tuple, DataFrame] = {}
_MODELS: dict[tuple, tuple] = {}


def _key(spark: SparkSession, root: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, os.path.abspath(root), *extra)


def modeling_snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, out-of-time rows), materialized once per application."""
    key = _key(spark, root)
    if key not in _SNAPSHOTS:
        _SNAPSHOTS[key] = train_oot_snapshots(spark, root)
    both = _SNAPSHOTS[key]
    return both.where(c("as_of") == F.lit(TRAIN_AS_OF)), both.where(c("as_of") == F.lit(OOT_AS_OF))


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which model features changed between the training and the out-of-time snapshot."""
    return sn.feature_drift(*modeling_snapshots(spark, root))


def _spec(train: DataFrame) -> FeatureSpec:
    return drop_empty(train, split_features(train))


def _model_dir(spark: SparkSession, root: str, name: str) -> str:
    tag = os.path.basename(os.path.abspath(root))
    return scratch_path(spark, os.path.join("models", tag, name))


def _fit(spark: SparkSession, root: str, kind: str, label: str, params: dict | None = None,
         weighted: bool = False) -> tuple[PipelineModel, FeatureSpec, DataFrame, DataFrame]:
    key = _key(spark, root, kind, label, tuple(sorted((params or {}).items())), weighted)
    if key not in _MODELS:
        train, oot = modeling_snapshots(spark, root)
        spec = _spec(train)
        data, wcol = (balanced_weights(train, label), "class_weight") if weighted else (train, None)
        model = tuning.fit_model(data, spec, label, kind, params, wcol)
        _MODELS[key] = (model, spec, train, oot)
    return _MODELS[key]


def _task(kind: str) -> str:
    return "classification" if kind in ("logreg", "lgbm") else "regression"


def _saved_roundtrip(spark: SparkSession, root: str, name: str, model: PipelineModel) -> PipelineModel:
    """Save the fitted pipeline and load it back; scores come from the reloaded copy."""
    path = _model_dir(spark, root, name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _oot_predictions(spark: SparkSession, root: str, kind: str, label: str, params: dict | None = None,
                     weighted: bool = False, name: str | None = None) -> DataFrame:
    model, spec, train, oot = _fit(spark, root, kind, label, params, weighted)
    name = name or f"{kind}_{label}"
    reloaded = _saved_roundtrip(spark, root, name, model)
    pred = predictions(reloaded, oot, label, _task(kind))
    out = pred.select("donor_id", c("actual").cast("int" if _task(kind) == "classification" else "double").alias("actual"),
                      "predicted")
    out.withColumn("label", F.lit(label)).withColumn("cohort", F.lit("all")).withColumn("model", F.lit(kind)) \
        .withColumn("split", F.lit("oot")).write.mode("overwrite") \
        .partitionBy("label", "cohort", "model", "split").parquet(_model_dir(spark, root, name + "_predictions"))
    return out


# ---------------------------------------------------------------- single models

def propensity_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression for giving in the next year, scored on the out-of-time snapshot."""
    return _oot_predictions(spark, root, "logreg", PROPENSITY_LABEL)


BOOSTED_SETTINGS = {"maxIter": 1000, "maxDepth": 4, "stepSize": 0.03, "minInstancesPerNode": 20}
# A lighter boosted model shared by the explanations.
EXPLAIN_TREES = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "minInstancesPerNode": 20}


def propensity_boosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (1,000 of depth 4, rate 0.03, leaves of 20 rows or more, balanced class weights)."""
    out = _oot_predictions(spark, root, "lgbm", PROPENSITY_LABEL, BOOSTED_SETTINGS, weighted=True)
    model, spec, _, _ = _fit(spark, root, "lgbm", PROPENSITY_LABEL, BOOSTED_SETTINGS, True)
    names = feature_names(model, spec)
    imp = model.stages[-1].featureImportances.toArray()
    xp.importance_table(spark, names, imp, top=len(names)).write.mode("overwrite").parquet(
        _model_dir(spark, root, "lgbm_importances"))
    return out


def ridge_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    return _oot_predictions(spark, root, "ridge", REVENUE_LABEL, {"alpha": 1.0})


def boosted_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    return _oot_predictions(spark, root, "lgbm_regressor", REVENUE_LABEL, {"maxIter": 100, "stepSize": 0.1})


def tweedie_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    return _oot_predictions(spark, root, "tweedie", REVENUE_LABEL, {"alpha": 0.1})


# ---------------------------------------------------------------- selection and tuning

def _ranked_importances(spark: SparkSession, root: str, cfg: SelectionConfig) -> list[tuple[str, float]]:
    key = _key(spark, root, "importances", cfg.importance_trees, cfg.importance_depth)
    if key not in _MODELS:
        train, _ = modeling_snapshots(spark, root)
        _MODELS[key] = tree_importances(train, _spec(train), PROPENSITY_LABEL, "classification",
                                        cfg.importance_trees, cfg.importance_depth)
    return _MODELS[key]


def tree_importance_selection(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by a 100-tree depth-3 boosted model; kept = within the selection cut."""
    cfg = SelectionConfig()
    ranked = _ranked_importances(spark, root, cfg)
    kept = set(importance_cut(ranked, cfg))
    rows = [(i + 1, n, v, 1 if n in kept else 0) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double, kept int")


def feature_selection_stages(spark: SparkSession, root: str) -> DataFrame:
    """Stage-by-stage feature counts (correlation off, importance, variance) and the final list."""
    train, _ = modeling_snapshots(spark, root)
    cfg = SelectionConfig()
    result = run_feature_selection(train, split_features(train), PROPENSITY_LABEL, "classification", cfg,
                                   ranked=_ranked_importances(spark, root, cfg))
    rows = [(i, stage, n) for i, (stage, n) in enumerate(result.stages)]
    stages = spark.createDataFrame(rows, "step int, stage string, n_features int")
    return stages.withColumn("kept_features", F.when(c("stage") == rows[-1][1], F.lit(result.spec.all)))


def cv_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold seeded CV of the boosted model over the grid of its data profile, scored by AUC; best refit on all rows."""
    train, oot = modeling_snapshots(spark, root)
    spec = _spec(train)
    search = tuning.run_cv_grid_search(train, spec, PROPENSITY_LABEL, "lgbm", "classification")
    rows = [(str(sorted(p.items())), float(s), 1 if p == search.best_params else 0) for p, s in search.cv_scores]
    return spark.createDataFrame(rows, "params string, mean_cv_auc double, is_best int")


def cross_validated_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Average of three fold-wise logistic + isotonic pairs, applied to the out-of-time rows."""
    train, oot = modeling_snapshots(spark, root)
    spec = _spec(train)
    return tuning.cross_validated_calibration(train, oot, spec, PROPENSITY_LABEL, "logreg", folds=3)


def _model_metrics(spark: SparkSession, root: str, task: str) -> DataFrame:
    """Scores of all models that the cohort run fitted for ``task``."""
    single = c("error").isNull() & (c("model") != ENSEMBLE)
    return _cohort_run(spark, root).where((c("task") == task) & single).select(
        "cohort", "label", "model", "task", "train_score", "oot_score", "oot_roc_auc", "oot_r2")


def ensemble_decision_and_weights(spark: SparkSession, root: str) -> DataFrame:
    """Whether to combine the models of each cohort and label, and their weights."""
    decide = lambda task: ens.ensemble_decision(_model_metrics(spark, root, task), task)
    return decide("classification").unionByName(decide("regression"))


def best_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """The best model of each cohort and label: highest AUC, or highest R², which is the lowest RMSE on the same rows."""
    def choose(task: str) -> DataFrame:
        metrics = _model_metrics(spark, root, task)
        best = ens.select_best_model(metrics, task)
        return metrics.join(best, ["cohort", "label"], "left").withColumn("is_best", c("model").eqNullSafe(c("best_model")))

    return choose("classification").unionByName(choose("regression"))


# ---------------------------------------------------------------- cohort training, scoring, summaries

def _cohort_run(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every default cohort, label and model kind, each tuned over its whole grid, and of their ensembles."""
    key = _key(spark, root, "cohort_run")
    if key not in _MODELS:
        train, oot = modeling_snapshots(spark, root)
        labels = {PROPENSITY_LABEL: "classification", REVENUE_LABEL: "regression"}
        _MODELS[key] = train_cohort_models(spark, train, oot, labels, co.DEFAULT_COHORTS, TrainConfig())
    return _MODELS[key]


def train_cohort_models_job(spark: SparkSession, root: str) -> DataFrame:
    """The models of every cohort and label with their scores and where each is saved."""
    return _cohort_run(spark, root)


MODEL_NAMES = {"logreg": "logistic", "lgbm": "boosted", "lgbm_regressor": "boosted"}


def cohort_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Which model to use for each cohort and label, and from which score on a donor is worth contacting."""
    report = run_report(_cohort_run(spark, root), modeling_snapshots(spark, root)[1], co.DEFAULT_COHORTS)
    return report.replace(MODEL_NAMES, subset=["model"])


def cohort_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Metrics and best model per cohort and label, with each model's AUC or R² in all cohorts."""
    metrics = _cohort_run(spark, root)
    parts = []
    for task in ("classification", "regression"):
        rows = metrics.where(c("task") == task)
        pivot = cohort_pivot(rows, task)
        cohorts = [x for x in pivot.columns if x not in ("label", "model")]
        scores = F.to_json(F.struct(*cohorts)) if cohorts else F.lit("{}")
        pivot = pivot.select("label", "model", scores.alias("oot_auc_or_r2_by_cohort"))
        parts.append(cohort_summary(rows, task).join(pivot, ["label", "model"], "left"))
    return parts[0].unionByName(parts[1])


def batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Save a fitted model and its feature list, then score the out-of-time snapshot from disk."""
    model, spec, _, oot = _fit(spark, root, "logreg", PROPENSITY_LABEL)
    model_path = _model_dir(spark, root, "scoring_model")
    features_path = _model_dir(spark, root, "scoring_features")
    model.write().overwrite().save(model_path)
    save_feature_list(spark, spec, features_path)
    return batch_score(spark, model_path, features_path, oot, "classification")


# ---------------------------------------------------------------- explanations

def _sample(oot: DataFrame) -> DataFrame:
    return ev.seeded_sample(oot, EXPLAIN_SAMPLE, SEED)


def tree_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """TreeSHAP contributions of the boosted propensity model for every out-of-time donor."""
    model, spec, _, oot = _fit(spark, root, "lgbm", PROPENSITY_LABEL, EXPLAIN_TREES, True)
    path = _model_dir(spark, root, "explain_trees")
    model.stages[-1].write().overwrite().save(path)
    trees = xp.load_trees(spark, path)
    assembled = PipelineModel(stages=model.stages[:-1]).transform(oot)
    return xp.tree_shap_values(assembled, trees, feature_names(model, spec))


def linear_shap_explanations(spark: SparkSession, root: str) -> DataFrame:
    """coefficient x (x - training mean) of the logistic model for up to 500 sampled donors."""
    model, spec, train, oot = _fit(spark, root, "logreg", PROPENSITY_LABEL)
    prep = PipelineModel(stages=model.stages[:-1])
    lr = model.stages[-1]
    return xp.linear_contributions(prep.transform(train), prep.transform(_sample(oot)),
                                   lr.coefficients.toArray(), lr.intercept, feature_names(model, spec))


def shap_direction_summary(spark: SparkSession, root: str) -> DataFrame:
    return xp.shap_direction_summary(tree_shap_values(spark, root), top=20)


def logistic_coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    model, spec, train, _ = _fit(spark, root, "logreg", PROPENSITY_LABEL)
    names = feature_names(model, spec)
    scaler = next(s for s in model.stages if s.__class__.__name__ == "StandardScalerModel")
    stds = list(scaler.std.toArray()) + [float("nan")] * (len(names) - len(spec.numeric))
    coef = model.stages[-1].coefficients.toArray()
    # coefficients act on z-scores, so one raw standard deviation moves the logit by the coefficient
    mean_p = score(model, train, "classification").agg(F.avg("predicted")).first()[0]
    return xp.logistic_coefficient_table(spark, names, coef, stds, float(mean_p), top=None)


def feature_importance_table(spark: SparkSession, root: str) -> DataFrame:
    gbt, gspec, _, _ = _fit(spark, root, "lgbm", PROPENSITY_LABEL, EXPLAIN_TREES, True)
    lr, lspec, _, _ = _fit(spark, root, "logreg", PROPENSITY_LABEL)
    trees = xp.importance_table(spark, feature_names(gbt, gspec), gbt.stages[-1].featureImportances.toArray(),
                                20, "tree_importance").withColumn("model", F.lit("lgbm"))
    coefs = xp.importance_table(spark, feature_names(lr, lspec), np.abs(lr.stages[-1].coefficients.toArray()),
                                20, "abs_coefficient").withColumn("model", F.lit("logreg"))
    return trees.unionByName(coefs)
