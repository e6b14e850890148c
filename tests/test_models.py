"""Model behaviour: planted signal, persistence, TreeSHAP additivity and exactness, cohorts."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from giftlens.models import training, tuning
from giftlens.models.pipeline import FeatureSpec, build_model_pipeline, feature_names, score
from giftlens.models.selection import SelectionConfig
from giftlens.operators import evaluation as ev
from giftlens.plans import modeling_jobs


@pytest.fixture(scope="module")
def planted(spark):
    # made-up donors: the label depends on x1 and the category, x2 is noise
    rng = random.Random(3)
    rows = []
    for i in range(400):
        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        cat = rng.choice(["a", "b", None])
        logit = 2.5 * x1 + (1.0 if cat == "a" else 0.0)
        y = int(rng.random() < 1 / (1 + math.exp(-logit)))
        rows.append((i, x1 if i % 17 else None, x2, cat, y))
    return spark.createDataFrame(rows, "donor_id long, x1 double, x2 double, cat string, y int")


def test_logistic_learns_planted_signal_and_survives_save(spark, planted, tmp_path):
    spec = FeatureSpec(("x1", "x2"), ("cat",))
    data = planted.withColumn("y", F.col("y").cast("double"))
    model = build_model_pipeline("logreg", spec, "y", 400).fit(data)
    pred = score(model, data, "classification").select("donor_id", F.col("predicted").alias("score"), F.col("y").alias("actual"))
    assert ev.classification_metrics(pred).first().roc_auc > 0.8
    model.write().overwrite().save(str(tmp_path / "m"))
    again = score(PipelineModel.load(str(tmp_path / "m")), data, "classification")
    a = {r.donor_id: r.predicted for r in score(model, data, "classification").collect()}
    b = {r.donor_id: r.predicted for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert len(feature_names(model, spec)) == len(model.transform(data.limit(1)).first().features)


@pytest.mark.parametrize("method", ["isotonic", "sigmoid"])
def test_saved_model_and_calibrator_give_the_written_predictions(spark, planted, tmp_path, method):
    spec = FeatureSpec(("x1", "x2"), ("cat",))
    cfg = training.TrainConfig(calibration_method=method, grids={"logreg": {"regParam": [0.01]}})
    path = str(tmp_path / "run")
    row = training.fit_one(planted, planted, spec, "y", "logreg", "classification", cfg, path)
    again = training.batch_score(spark, f"{path}/model", f"{path}/features", planted, "classification", f"{path}/calibrator")
    written = {r.donor_id: r.predicted for r in spark.read.parquet(f"{path}/predictions/split=oot").collect()}
    assert {r.donor_id: r.score for r in again.collect()} == pytest.approx(written)
    assert row["train_score"] == row["oot_score"] > 0.8


def test_unseen_level_encodes_as_zeros(spark, planted):
    spec = FeatureSpec(("x1",), ("cat",))
    data = planted.withColumn("y", F.col("y").cast("double"))
    model = build_model_pipeline("logreg", spec, "y", 400).fit(data)
    new = spark.createDataFrame([(1, 0.5, 0.0, "zzz", 0)], "donor_id long, x1 double, x2 double, cat string, y int")
    vec = model.transform(new).first().features.toArray()
    assert np.all(vec[1:] == 0)


def test_ridge_equals_the_closed_form(spark):
    """The penalty is alpha times the squared coefficients, whatever the label's scale."""
    import numpy as np
    from pyspark.ml.linalg import Vectors

    from giftlens.models.pipeline import estimator, label_spread

    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 3))
    y = x @ [30.0, -20.0, 5.0] + rng.normal(size=80) * 10 + 7
    data = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "y"])
    fitted = estimator("ridge", "y", 80, {"alpha": 25.0}, label_std=label_spread("ridge", data, "y")).fit(data)
    centred = x - x.mean(axis=0)
    expect = np.linalg.solve(centred.T @ centred + 25 * np.eye(3), centred.T @ (y - y.mean()))
    assert np.allclose(fitted.coefficients.toArray(), expect, rtol=1e-4)


def _metric_rows(cohorts):
    """Made-up scores: per cohort the second classifier and the first regressor are better."""
    rows = []
    for cohort in cohorts:
        for model, auc in (("logreg", 0.70), ("lgbm", 0.71)):
            rows.append({"cohort": cohort, "label": modeling_jobs.PROPENSITY_LABEL, "model": model, "task": "classification",
                         "train_score": auc, "oot_score": auc, "oot_roc_auc": auc})
        for model, rmse, r2 in (("ridge", 10.0, 0.5), ("lgbm_regressor", 12.0, 0.28), ("tweedie", 20.0, -1.0)):
            rows.append({"cohort": cohort, "label": modeling_jobs.REVENUE_LABEL, "model": model, "task": "regression",
                         "train_score": rmse, "oot_score": rmse, "oot_rmse": rmse, "oot_r2": r2})
    return rows


@pytest.fixture
def cohort_run(spark, planted, monkeypatch):
    """Replaces the fits of a cohort run; holds what it was asked to train."""
    asked = {}

    def train(spark, train, oot, labels, cohorts, cfg):
        asked.update(labels=labels, cohorts=cohorts, cfg=cfg)
        return training.metrics_frame(spark, _metric_rows(cohorts))

    monkeypatch.setattr(modeling_jobs, "_MODELS", {})
    monkeypatch.setattr(modeling_jobs, "modeling_snapshots", lambda spark, root: (planted, planted))
    monkeypatch.setattr(modeling_jobs, "train_cohort_models", train)
    return asked


def test_a_cohort_without_donors_is_recorded(spark, planted):
    labels, cohorts = {"y": "classification"}, {"nobody": {"x1": {"operator": ">", "value": 1e9}}}
    metrics = training.train_cohort_models(spark, planted, planted, labels, cohorts, training.TrainConfig())
    assert [(r.model, r.error is not None) for r in metrics.collect()] == [("logreg", True), ("lgbm", True)]
    report = training.run_report(metrics, planted, cohorts).collect()
    assert [(r.status, r.n_train, r.oot_metric, r.is_best) for r in report] == [("failed", 0, None, 0)] * 2


SMALL_RUN = {  # one point for each kind keeps the test short
    "logreg": {"regParam": [0.001]}, "ridge": {"regParam": [0.001]}, "tweedie": {"regParam": [0.1]},
    "lgbm": {"maxIter": [10], "maxDepth": [2], "stepSize": [0.1], "minInstancesPerNode": [20]},
    "lgbm_regressor": {"maxIter": [10], "maxDepth": [2], "stepSize": [0.1], "minInstancesPerNode": [20]},
}


def test_a_stopped_run_goes_on_without_fitting_a_model_twice(spark, planted, tmp_path, monkeypatch):
    revenue = (F.col("y") * 10 + F.coalesce("x1", F.lit(0.0)) + 5).alias("label_revenue")
    train = planted.select("donor_id", "x1", "x2", "cat", F.col("y").alias("label_y"), revenue)
    cfg = training.TrainConfig(grids=SMALL_RUN, run_dir=str(tmp_path / "run"), parallelism=1,
                               selection=SelectionConfig(importance_trees=5, min_features=2))
    run = lambda: training.train_cohort_models(
        spark, train, train, {"label_y": "classification", "label_revenue": "regression"}, {"all": {}}, cfg).collect()
    fit_one, fitted = training.fit_one, []

    def stopping(*args):
        fitted.append(args[3:5])
        if len(fitted) == 3:
            raise KeyboardInterrupt  # as when the run is cancelled
        return fit_one(*args)

    monkeypatch.setattr(training, "fit_one", stopping)
    with pytest.raises(KeyboardInterrupt):
        run()
    rows = {(r.label, r.model): r for r in run()}
    kinds = [("label_y", "logreg"), ("label_y", "lgbm"), *(("label_revenue", k) for k in ("ridge", "lgbm_regressor", "tweedie"))]
    assert sorted(fitted) == sorted([*kinds, fitted[2]])  # only the interrupted model was started again
    assert set(kinds) <= set(rows) and not any(r.error for r in rows.values())
    assert run() and len(fitted) == 6
    report = training.run_report(training.metrics_frame(spark, [r.asDict() for r in rows.values()]), train, {"all": {}}).collect()
    best = {r.label: r for r in report if r.is_best}
    assert len(best) == 2 and best["label_y"].oot_metric > 0.8
    assert best["label_y"].f1_threshold is not None and best["label_revenue"].profit_threshold is None
    lift = spark.read.parquet(rows["label_y", best["label_y"].model].path + "/lift")
    assert lift.agg(F.sum("n")).first()[0] == 400
    for r in best.values():
        path = rows[r.label, r.model].path
        if r.model in ("lgbm", "lgbm_regressor"):
            assert spark.read.parquet(f"{path}/contributions").select("donor_id").distinct().count() == 400
        elif r.model != "ensemble":
            assert {"(intercept)", "x1"} <= {x.feature for x in spark.read.parquet(f"{path}/coefficients").collect()}


def test_grid_search_tries_the_whole_grid_of_the_data_profile(spark, planted, monkeypatch):
    train = planted.withColumnRenamed("y", modeling_jobs.PROPENSITY_LABEL)
    monkeypatch.setattr(modeling_jobs, "modeling_snapshots", lambda spark, root: (train, train))
    monkeypatch.setattr(modeling_jobs, "_spec", lambda train: FeatureSpec(("x1", "x2"), ("cat",)))
    tried = modeling_jobs.cv_grid_search(spark, "made-up").collect()
    grid = tuning.BOOSTING_GRIDS["small"]
    assert {r.params for r in tried} == {str(sorted(zip(grid, values))) for values in itertools.product(*grid.values())}
    assert sum(r.is_best for r in tried) == 1 and max(r.mean_cv_auc for r in tried) > 0.8


def test_explained_model_has_a_hundred_trees(spark, planted, monkeypatch):
    asked = []
    monkeypatch.setattr(modeling_jobs, "_fit", lambda spark, root, kind, label, params=None, weighted=False: asked.append(params) or 1 / 0)
    for job in (modeling_jobs.tree_shap_values, modeling_jobs.shap_direction_summary, modeling_jobs.feature_importance_table):
        with pytest.raises(ZeroDivisionError):
            job(spark, "made-up")
    assert [params["maxIter"] for params in asked] == [100, 100, 100]


@pytest.mark.parametrize("kind", ["lgbm", "lgbm_regressor", "tweedie"])
def test_a_single_model_reads_its_prepared_rows_from_memory(spark, planted, monkeypatch, kind):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression

    kept = []
    for estimator in (GBTClassifier, GBTRegressor, GeneralizedLinearRegression):
        monkeypatch.setattr(estimator, "fit", lambda self, rows, fit=estimator.fit: kept.append(rows.is_cached) or fit(self, rows))
    monkeypatch.setattr(tuning, "BLOCK_ROWS", 100)
    tuning.fit_model(planted, FeatureSpec(("x1", "x2"), ("cat",)), "y", kind, {} if kind == "tweedie" else {"maxIter": 3})
    assert kept == [True]
