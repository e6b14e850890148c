"""Per-cohort model training: select, tune, fit, calibrate, score, compare, combine, choose and save.

Snapshots arrive as DataFrames (training and out-of-time). A run writes each model below its folder as soon as it is
done: the fitted model with its calibrator and feature list, the predictions of both snapshots and, last, a row with its
outcome. A run that was stopped and started again with the same folder goes on with the models that have no outcome yet.
Only fitted models, per-feature statistics and metric rows reach Spark's driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.models import explain, tuning
from giftlens.models.ensemble import ensemble_decision, select_best_model
from giftlens.models.pipeline import FeatureSpec, balanced_weights, feature_names, score, split_features
from giftlens.models.selection import SelectionConfig, run_feature_selection
from giftlens.operators import cohorts as co
from giftlens.operators import evaluation as ev
from giftlens.session import scratch_path

c = F.col

ENSEMBLE = "ensemble"
#: A regression whose error is so many times that of predicting the mean has not converged.
DIVERGED = 10.0


@dataclass
class TrainConfig:
    """Settings of a run. ``grids`` replaces the tuning grid of a model kind; ``run_dir`` is a new folder if None."""

    classifiers: Sequence[str] = ("logreg", "lgbm")
    regressors: Sequence[str] = ("ridge", "lgbm_regressor", "tweedie")
    n_iter: int | None = None  # grid points tried at random; None tries all
    calibrate: bool = True
    calibration_method: str = "isotonic"
    selection: SelectionConfig = field(default_factory=SelectionConfig)
    grids: Mapping[str, dict[str, list]] = field(default_factory=dict)
    class_weights: bool = True
    run_dir: str | None = None
    parallelism: int = 8  # cohorts and labels trained at the same time


OUTCOME = (
    "cohort string, label string, model string, task string, n_features int, n_train bigint, n_oot bigint, "
    "train_score double, oot_score double, oot_n bigint, oot_roc_auc double, oot_pr_auc double, oot_brier double, "
    "oot_log_loss double, oot_base_rate double, oot_rmse double, oot_r2 double, params string, path string, error string"
)


def metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [x.split()[0] for x in OUTCOME.split(", ")]
    return spark.createDataFrame([tuple(r.get(k) for k in names) for r in rows], OUTCOME)


def _metrics_row(pred: DataFrame, task: str) -> dict[str, Any]:
    if task == "classification":
        return ev.classification_metrics(pred, "predicted").first().asDict()
    m = ev.regression_metrics(pred).first()
    if m["rmse"] is not None and m["rmse"] > DIVERGED * m["baseline_rmse"] > 0:
        raise ValueError(f"the fit diverged: its error is {m['rmse'] / m['baseline_rmse']:.3g} times that of a constant")
    return {"n": m["n"], "rmse": m["rmse"], "r2": m["r2"]}


def predictions(model: PipelineModel, df: DataFrame, label: str, task: str, calibrator=None) -> DataFrame:
    """donor_id, actual, predicted (calibrated when a calibrator is given)."""
    scored = score(model, df, task)
    if calibrator is not None:
        scored = calibrator.apply(scored, "predicted", "_cal").withColumn("predicted", c("_cal"))
    return scored.select("donor_id", c(label).cast("double").alias("actual"), c("predicted").cast("double"))


def _judged(spark: SparkSession, path: str, task: str) -> dict[str, Any]:
    """Scores of written predictions; undefined ones (as with a single class) raise an error."""
    by_split = {s: _metrics_row(spark.read.parquet(f"{path}/predictions/split={s}"), task) for s in ("train", "oot")}
    key = "roc_auc" if task == "classification" else "rmse"
    found = {"train_score": by_split["train"][key], "oot_score": by_split["oot"][key]}
    if None in found.values():
        raise ValueError(f"{key} is undefined: " + ", ".join(k for k, v in found.items() if v is None))
    return found | {f"oot_{k}": v for k, v in by_split["oot"].items()}


def _write_predictions(path: str, train: DataFrame, oot: DataFrame) -> None:
    for split, rows in (("train", train), ("oot", oot)):
        rows.write.parquet(f"{path}/predictions/split={split}")


def fit_one(train: DataFrame, oot: DataFrame, spec: FeatureSpec, label: str, kind: str, task: str, cfg: TrainConfig, path: str) -> dict:
    """Tune and fit a model, calibrate classifiers on a held-out fold, save everything below ``path`` and judge it.

    The written predictions come from the reloaded model.
    """
    spark, data, weights = train.sparkSession, train, None
    if kind == "lgbm" and cfg.class_weights:
        data, weights = balanced_weights(train, label), "class_weight"
    hold_out = task == "classification" and cfg.calibrate
    found = tuning.run_cv_grid_search(data, spec, label, kind, task, cfg.grids.get(kind), cfg.n_iter, weight_col=weights,
                                      refit=not hold_out, hold_out=hold_out)
    (found.without_first if hold_out else found.model).save(f"{path}/model")
    save_feature_list(spark, spec, f"{path}/features")
    model, calibrator = PipelineModel.load(f"{path}/model"), None
    if hold_out:
        held = tuning.fold_column(train).where("fold = 0")
        tuning.fit_calibrator(score(model, held, task), label, cfg.calibration_method).save(f"{path}/calibrator")
        calibrator = tuning.load_calibrator(f"{path}/calibrator")
    _write_predictions(path, *(predictions(model, rows, label, task, calibrator) for rows in (train, oot)))
    return {"params": json.dumps(found.best_params), "n_features": len(spec.all), **_judged(spark, path, task)}


def _combine(spark: SparkSession, rows: list[dict], task: str, path: str) -> dict | None:
    """The models' weighted mean, if at least two were fitted and score alike."""
    fitted = [r for r in rows if r.get("error") is None]
    if len(fitted) < 2:
        return None
    decided = ensemble_decision(metrics_frame(spark, fitted), task).collect()
    if not decided[0]["create_ensemble"]:
        return None
    weight = {r["model"]: r["score_weight"] for r in decided}

    def mean(split: str) -> DataFrame:
        parts = [spark.read.parquet(f"{r['path']}/predictions/split={split}").withColumn("w", F.lit(weight[r["model"]])) for r in fitted]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        return every.groupBy("donor_id").agg(F.first("actual").alias("actual"), F.sum(c("w") * c("predicted")).alias("predicted"))

    _write_predictions(path, mean("train"), mean("oot"))
    return {"params": json.dumps(weight), "n_features": max(r["n_features"] for r in fitted), **_judged(spark, path, task)}


def finished(spark: SparkSession, run_dir: str) -> list[dict]:
    """The outcomes that a run has written so far."""
    try:
        return [r.asDict() for r in spark.read.schema(OUTCOME).parquet(f"{run_dir}/*/*/*/outcome").collect()]
    except AnalysisException as nothing:
        if nothing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _train_label(train: DataFrame, oot: DataFrame, cohort: str, label: str, task: str, cfg: TrainConfig, run_dir: str, done: list[dict]) -> list[dict]:
    """All models of a cohort and label, then their ensemble. A failing model is recorded and the rest go on."""
    spark = train.sparkSession
    rows = {r["model"]: r for r in done if (r["cohort"], r["label"]) == (cohort, label)}
    kinds = list(cfg.classifiers if task == "classification" else cfg.regressors)
    if all(k in rows for k in [*kinds, ENSEMBLE]):
        return list(rows.values())
    sizes = {"n_train": train.count(), "n_oot": oot.count()}
    spec: FeatureSpec | Exception | None = None
    for kind in [*kinds, ENSEMBLE]:
        if kind in rows:
            continue
        folder = f"{run_dir}/{cohort}/{label}/{kind}"
        path = f"{folder}/{uuid.uuid4().hex}"  # an attempt that was cut short leaves its own folder behind
        row = {"cohort": cohort, "label": label, "model": kind, "task": task, "path": path, **sizes}
        try:
            if kind == ENSEMBLE:
                result = _combine(spark, [rows[k] for k in kinds], task, path)
                if result is None:
                    continue
            else:
                if spec is None:
                    try:
                        spec = run_feature_selection(train, split_features(train), label, task, cfg.selection).spec
                    except Exception as error:  # such as a cohort without donors: no model can be fitted
                        spec = error
                if isinstance(spec, Exception):
                    raise spec
                result = fit_one(train, oot, spec, label, kind, task, cfg, path)
            row |= result
        except Exception as error:
            row["error"] = f"{type(error).__name__}: {error}"[:300]
        metrics_frame(spark, [row]).coalesce(1).write.parquet(f"{folder}/outcome")
        rows[kind] = row
    return list(rows.values())


def train_cohort_models(spark: SparkSession, train: DataFrame, oot: DataFrame, labels: Mapping[str, str],
                        cohorts: Mapping[str, Mapping[str, Any]], cfg: TrainConfig) -> DataFrame:
    """Train every model of every cohort and label; one row per model, and per ensemble where one was made."""
    run_dir = cfg.run_dir or scratch_path(spark, f"cohort-run-{uuid.uuid4().hex}")
    done = finished(spark, run_dir)

    def one(item: tuple[str, str]) -> list[dict]:
        cohort, label = item
        rows = [co.apply_cohort(df, cohorts[cohort]) for df in (train, oot)]
        return _train_label(*rows, cohort, label, labels[label], cfg, run_dir, done)

    with ThreadPoolExecutor(cfg.parallelism) as pool:
        found = list(pool.map(one, [(cohort, label) for cohort in cohorts for label in labels]))
    return metrics_frame(spark, [row for rows in found for row in rows])


def _explain(path: str, oot: DataFrame) -> None:
    """Write what drives a saved model: contributions of every feature for each row of ``oot``, or its coefficients."""
    spark = oot.sparkSession
    features = spark.read.parquet(f"{path}/features").collect()
    spec = FeatureSpec(*(tuple(r["feature"] for r in features if r["kind"] == kind) for kind in ("numeric", "categorical")))
    model = PipelineModel.load(f"{path}/model")
    names, last = feature_names(model, spec), model.stages[-1]
    if hasattr(last, "coefficients"):
        rows = [("(intercept)", float(last.intercept)), *zip(names, map(float, last.coefficients.toArray()))]
        spark.createDataFrame(rows, "feature string, coefficient double").coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
        return
    last.write().overwrite().save(f"{path}/trees")
    prepared = PipelineModel(model.stages[:-1]).transform(oot)
    explain.tree_shap_values(prepared, explain.load_trees(spark, f"{path}/trees"), names).write.mode("overwrite").parquet(f"{path}/contributions")


def run_report(metrics: DataFrame, oot: DataFrame, cohorts: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """A finished run as one row per model: scores, which model to use, and from which score on a donor is worth contacting.

    Next to a chosen classifier's predictions, its lift table and thresholds are written; next to any chosen single
    model, its coefficients or the contributions of each feature to the scores of the out-of-time rows.
    """
    spark = metrics.sparkSession
    fitted = metrics.where(c("error").isNull())
    chosen = {(r["cohort"], r["label"]): r["best_model"] for task in ("classification", "regression")
              for r in select_best_model(fitted.where(c("task") == task), task).collect()}
    rows = []
    for r in metrics.collect():
        best = chosen.get((r["cohort"], r["label"])) == r["model"] and r["error"] is None
        cuts: dict[str, float] = {}
        if best and r["task"] == "classification":
            scored = spark.read.parquet(f"{r['path']}/predictions/split=oot").withColumnRenamed("predicted", "score")
            ev.lift_table(scored).coalesce(1).write.mode("overwrite").parquet(f"{r['path']}/lift")
            thresholds = ev.optimize_thresholds(ev.threshold_curve(scored))
            thresholds.coalesce(1).write.mode("overwrite").parquet(f"{r['path']}/thresholds")
            cuts = {x["objective"]: x["threshold"] for x in thresholds.collect()}
        if best and r["model"] != ENSEMBLE:
            _explain(r["path"], co.apply_cohort(oot, cohorts[r["cohort"]]))
        failed = r["error"] is not None
        rows.append((r["cohort"], r["label"], r["model"], "failed" if failed else "fitted", r["n_train"], r["n_oot"],
                     None if failed else r["train_score"], None if failed else r["oot_score"], int(best), cuts.get("f1"), cuts.get("profit")))
    return spark.createDataFrame(rows, "cohort string, label string, model string, status string, n_train bigint, n_oot bigint, "
                                       "train_metric double, oot_metric double, is_best int, f1_threshold double, profit_threshold double")


def batch_score(spark: SparkSession, model_path: str, features_path: str, snapshot: DataFrame, task: str,
                calibrator_path: str | None = None) -> DataFrame:
    """Score a snapshot with a saved model, its feature list and, if given, its calibrator: one score per donor."""
    model = PipelineModel.load(model_path)
    names = [r["feature"] for r in spark.read.parquet(features_path).collect()]
    missing = [n for n in names if n not in snapshot.columns]
    if missing:
        raise ValueError(f"snapshot lacks model features: {missing[:5]}")
    scored = score(model, snapshot, task)
    if calibrator_path:
        scored = tuning.load_calibrator(calibrator_path).apply(scored, "predicted", "_cal").withColumn("predicted", c("_cal"))
    return scored.select("donor_id", c("predicted").alias("score"))


def save_feature_list(spark: SparkSession, spec: FeatureSpec, path: str) -> None:
    rows = [(n, "numeric") for n in spec.numeric] + [(n, "categorical") for n in spec.categorical]
    spark.createDataFrame(rows, "feature string, kind string").coalesce(1).write.mode("overwrite").parquet(path)


def cohort_summary(metrics: DataFrame, task: str) -> DataFrame:
    """Metrics per cohort and model, flagged with the best model per cohort (OOT AUC or R²)."""
    ok = metrics.where(c("error").isNull())
    value = c("oot_roc_auc") if task == "classification" else c("oot_r2")
    best = ok.groupBy("cohort", "label").agg(F.max_by("model", value).alias("best_model"))
    return ok.join(best, ["cohort", "label"], "left").withColumn("is_best", c("model") == c("best_model"))


def cohort_pivot(metrics: DataFrame, task: str) -> DataFrame:
    """Cross-cohort view: one row per (label, model), one column per cohort."""
    value = "oot_roc_auc" if task == "classification" else "oot_r2"
    return metrics.where(c("error").isNull()).groupBy("label", "model").pivot("cohort").agg(F.first(value))
