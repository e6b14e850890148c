"""Jointly grown boosted trees against MLlib's, and the two ways of growing them against each other."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from giftlens.models.boosting import Block, Fit, Trainer, _sums


@pytest.fixture(scope="module")
def prepared(spark):
    """1,200 made-up rows: ``will_give`` depends on x0 and x1, ``revenue`` on x2, and the rest is noise."""
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(1200, 5)) / 0.3) * 0.3  # few enough values for bins that don't depend on the rows
    give = (x[:, 0] + 0.5 * x[:, 1] ** 2 + rng.normal(scale=0.7, size=1200) > 0.4).astype(float)
    revenue = np.where(x[:, 2] > 0.5, 80.0, 5.0) + rng.normal(size=1200)
    rows = [(i, *map(float, r), float(g), float(v) if i % 50 else None, 1.0 + i % 2, i % 3)
            for i, (r, g, v) in enumerate(zip(x, give, revenue))]
    df = spark.createDataFrame(rows, "donor_id long, x0 double, x1 double, x2 double, x3 double, x4 double, "
                                     "will_give double, revenue double, weight double, fold int")
    return VectorAssembler(inputCols=[f"x{i}" for i in range(5)], outputCol="features").transform(df).cache()


FITS = [
    Fit("will_give", True, trees=12, depth=3, step=0.1),
    Fit("will_give", True, trees=8, depth=2, step=0.3, weight="weight", without=0),
    Fit("revenue", False, trees=10, depth=2, step=0.1, without=1),
]


def _scores(model, df, classify):
    scored = model.transform(df).orderBy("donor_id")
    column = vector_to_array("probability")[1] if classify else F.col("prediction")
    return np.array([r[0] for r in scored.select(column).collect()])


def test_models_agree_with_mllib(prepared):
    with Trainer(prepared, ["will_give", "revenue"], ["weight"], "fold") as trainer:
        forests = trainer.fit(FITS)
        models = [trainer.model(f, t) for f, t in zip(FITS, forests)]
    for fit, model in zip(FITS, models):
        kind = GBTClassifier if fit.classify else GBTRegressor
        rows = prepared.where((F.col("fold") != fit.without) & F.col(fit.label).isNotNull()).withColumn("one", F.lit(1.0))
        expected = kind(labelCol=fit.label, maxIter=fit.trees, maxDepth=fit.depth, stepSize=fit.step, minInstancesPerNode=20,
                        weightCol=fit.weight or "one").fit(rows)
        ours, theirs = _scores(model, prepared, fit.classify), _scores(expected, prepared, fit.classify)
        assert np.corrcoef(ours, theirs)[0, 1] > 0.999
        assert np.abs(ours - theirs).mean() < 0.002 * (1 if fit.classify else 80)
        assert model.featureImportances.toArray().argmax() == expected.featureImportances.toArray().argmax()


def test_rows_in_many_blocks_give_the_same_trees(prepared):
    columns = (["will_give", "revenue"], ["weight"], "fold")
    with Trainer(prepared, *columns) as whole, Trainer(prepared, *columns, block_rows=300) as cut:
        assert (whole.n_blocks, cut.n_blocks) == (1, 4)
        one, many = whole.fit(FITS), cut.fit(FITS)
        for a, b in zip(one, many):
            np.testing.assert_array_equal(a.feature, b.feature)
            np.testing.assert_allclose(a.value, b.value, atol=1e-9)
        stops = [[5, 12], [8], [10]]
        np.testing.assert_allclose(np.concatenate(whole.held_out_scores(FITS, one, stops)),
                                   np.concatenate(cut.held_out_scores(FITS, many, stops)))


def test_held_out_scores(prepared):
    with Trainer(prepared, ["will_give", "revenue"], ["weight"], "fold") as trainer:
        forests = trainer.fit(FITS)
        (_,), (auc,), (error,) = trainer.held_out_scores(FITS, forests, [[12], [8], [10]])
        models = [trainer.model(f, t) for f, t in zip(FITS, forests)]
    held = prepared.where("fold = 0")
    p, y = _scores(models[1], held, True), np.array([r.will_give for r in held.orderBy("donor_id").collect()])
    pairs = p[y == 1][:, None] - p[y == 0][None, :]
    assert auc == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), abs=1e-3)
    held = prepared.where("fold = 1 and revenue is not null")
    y = np.array([r.revenue for r in held.orderBy("donor_id").collect()])
    assert error == pytest.approx(-np.square(y - _scores(models[2], held, False)).mean())


def test_labels_of_one_class_and_empty_tables(prepared):
    constant = prepared.withColumn("will_give", F.lit(1.0))
    fit = Fit("will_give", True, trees=3, depth=2, step=0.1)
    with Trainer(constant, ["will_give"]) as trainer:
        assert (_scores(trainer.model(fit, trainer.fit([fit])[0]), prepared, True) > 0.5).all()
    with Trainer(prepared.limit(0), ["will_give"]) as trainer, pytest.raises(ValueError, match="no rows"):
        trainer.fit([fit])


def test_tasks_share_the_rows_of_each_level(prepared):
    columns = (["will_give", "revenue"], ["weight"], "fold")
    with Trainer(prepared, *columns) as whole, Trainer(prepared, *columns, block_rows=300, whole_blocks=1) as cut:
        for a, b in zip(whole.fit(FITS), cut.fit(FITS)):
            np.testing.assert_array_equal(a.feature, b.feature)
            np.testing.assert_array_equal(a.bin, b.bin)
            np.testing.assert_array_equal(a.rows, b.rows)
            np.testing.assert_allclose(a.value, b.value, atol=1e-9)


def test_usual_values_are_not_added_up():
    bins = np.zeros((1000, 3), np.uint8)
    bins[:10, 1], bins[:, 2] = 4, np.arange(1000) % 2
    target, group = np.arange(1000.0), np.arange(1000) % 3 - 1
    block = Block(bins, {}, np.zeros(1000))
    assert len(block.cells()[0]) == 510
    count, weight, total = _sums(block, group, 2, target, np.full(1000, 2.0))
    for g in (0, 1):
        for feature in range(3):
            rows = np.bincount(bins[group == g, feature], minlength=32)
            np.testing.assert_array_equal(count[g, feature], rows)
            np.testing.assert_array_equal(weight[g, feature], 2 * rows)
            np.testing.assert_allclose(total[g, feature], np.bincount(bins[group == g, feature], 2 * target[group == g], 32))
