"""Model pipelines: feature preparation, preprocessing and the supported estimators.

Preprocessing is part of the saved ``PipelineModel`` so scoring a new
snapshot applies exactly the fitted fills, scales and levels:

* numeric: cast to double, median fill (``Imputer``), z-score
  (``StandardScaler`` with mean and std);
* categorical: NULL -> 'missing', frequency-ordered ``StringIndexer``
  whose extra last index holds unseen levels, and ``OneHotEncoder`` that
  drops that last slot, so an unseen level encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

CLASSIFIERS = ("logreg", "lgbm")
REGRESSORS = ("ridge", "lgbm_regressor", "tweedie")
BOOSTED = ("lgbm", "lgbm_regressor")
MISSING_LEVEL = "missing"
BLANK_LEVEL = "(blank)"  # empty text is a level of its own; encoders need non-empty level names


@dataclass(frozen=True)
class FeatureSpec:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def all(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


def split_features(snapshot: DataFrame, exclude: Sequence[str] = ()) -> FeatureSpec:
    """Numeric and string feature columns of a snapshot: not ids, the two date columns or labels."""
    skip = {"donor_id", "as_of", "first_donation_date", "last_donation_date", *exclude}
    num, cat = [], []
    for name, dtype in snapshot.dtypes:
        if name in skip or name.startswith("label_") or dtype in ("date", "timestamp"):
            continue
        (cat if dtype == "string" else num).append(name)
    return FeatureSpec(tuple(num), tuple(cat))


def _safe(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def preprocessing_stages(spec: FeatureSpec, out: str = "features") -> list:
    """Stages turning raw snapshot columns into one scaled feature vector."""
    casts = [f"CAST({_safe(n)} AS DOUBLE) AS {_safe('n__' + n)}" for n in spec.numeric]
    fills = [
        f"CASE WHEN {_safe(n)} IS NULL THEN '{MISSING_LEVEL}' WHEN CAST({_safe(n)} AS STRING) = '' THEN '{BLANK_LEVEL}' "
        f"ELSE CAST({_safe(n)} AS STRING) END AS {_safe('c__' + n)}"
        for n in spec.categorical
    ]
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(casts + fills)} FROM __THIS__")]
    vec_inputs = []
    if spec.numeric:
        raw = [f"n__{n}" for n in spec.numeric]
        filled = [f"f__{n}" for n in spec.numeric]
        stages += [
            Imputer(inputCols=raw, outputCols=filled, strategy="median", relativeError=0.0001),
            VectorAssembler(inputCols=filled, outputCol="_num_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_num_raw", outputCol="_num_scaled", withMean=True, withStd=True),
        ]
        vec_inputs.append("_num_scaled")
    if spec.categorical:
        idx = [f"i__{n}" for n in spec.categorical]
        hot = [f"h__{n}" for n in spec.categorical]
        stages += [
            StringIndexer(inputCols=[f"c__{n}" for n in spec.categorical], outputCols=idx, handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True),
        ]
        vec_inputs += hot
    stages.append(VectorAssembler(inputCols=vec_inputs, outputCol=out))
    return stages


def estimator(kind: str, label: str, n_train: int, params: dict | None = None, weight_col: str | None = None,
              label_std: float = 1.0):
    """The estimator for a model name.

    Logistic and ridge L2 strengths are per row (``1 / (C n)`` and ``alpha / n``), the
    scikit-learn convention. MLlib divides ridge's strength by the label's standard deviation, so
    that is multiplied in (see ``label_spread``). The log-link Tweedie model takes ``alpha`` as is, since
    heavy-tailed revenue needs a fixed amount of shrinkage to keep IRLS stable.
    """
    p = dict(params or {})
    n = max(n_train, 1)
    if kind == "logreg":
        c_inv = p.pop("C", 1.0)
        est = LogisticRegression(labelCol=label, featuresCol="features", maxIter=p.pop("maxIter", 1000),
                                 regParam=1.0 / (c_inv * n), elasticNetParam=0.0, standardization=False,
                                 family="binomial", tol=p.pop("tol", 1e-4))
    elif kind == "lgbm":
        est = GBTClassifier(labelCol=label, featuresCol="features", maxIter=p.pop("maxIter", 1000),
                            maxDepth=p.pop("maxDepth", 4), stepSize=p.pop("stepSize", 0.03),
                            minInstancesPerNode=p.pop("minInstancesPerNode", 20), seed=42)
    elif kind == "ridge":
        est = LinearRegression(labelCol=label, featuresCol="features", regParam=p.pop("alpha", 1.0) * label_std / n,
                               elasticNetParam=0.0, standardization=False)
    elif kind == "lgbm_regressor":
        est = GBTRegressor(labelCol=label, featuresCol="features", maxIter=p.pop("maxIter", 300),
                           maxDepth=p.pop("maxDepth", 4), stepSize=p.pop("stepSize", 0.03),
                           minInstancesPerNode=p.pop("minInstancesPerNode", 20), seed=42)
    elif kind == "tweedie":
        est = GeneralizedLinearRegression(labelCol=label, featuresCol="features", family="tweedie",
                                          variancePower=p.pop("variancePower", 1.5), linkPower=0.0,
                                          regParam=p.pop("alpha", 0.1), maxIter=p.pop("maxIter", 100))
    else:
        raise ValueError(f"unknown model {kind!r}")
    for name, value in p.items():
        est.set(est.getParam(name), value)
    if weight_col:
        est.set(est.getParam("weightCol"), weight_col)
    return est


def build_model_pipeline(kind: str, spec: FeatureSpec, label: str, n_train: int, params: dict | None = None,
                         weight_col: str | None = None, label_std: float = 1.0) -> Pipeline:
    return Pipeline(stages=preprocessing_stages(spec) + [
        estimator(kind, label, n_train, params, weight_col, label_std)])


def label_spread(kind: str, data: DataFrame, label: str) -> float:
    """The label's standard deviation where the model's penalty needs it, else 1."""
    return (data.agg(F.stddev_pop(label)).first()[0] or 1.0) if kind == "ridge" else 1.0


def balanced_weights(df: DataFrame, label: str, out: str = "class_weight") -> DataFrame:
    """Weights inversely proportional to class frequency: n / (2 * n_class)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    mapping = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(n / (len(counts) * v)))])
    return df.withColumn(out, mapping[c(label)])


def probability_of_one(scored: DataFrame, out: str = "predicted") -> DataFrame:
    """P(class 1) from MLlib's probability vector."""
    return scored.withColumn(out, vector_to_array(c("probability"))[1])


def score(model: PipelineModel, df: DataFrame, task: str, out: str = "predicted") -> DataFrame:
    scored = model.transform(df)
    if task == "classification":
        return probability_of_one(scored, out)
    return scored.withColumn(out, c("prediction"))


def feature_names(model: PipelineModel, spec: FeatureSpec, sample: DataFrame | None = None) -> list[str]:
    """Names of the assembled vector's slots, read from the vector's attribute metadata.

    Numeric slots carry the feature name; one-hot slots read ``feature=level``.
    """
    names = list(spec.numeric)
    if not spec.categorical:
        return names
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    encoder = next(s for s in model.stages if s.__class__.__name__ == "OneHotEncoderModel")
    for n, levels, size in zip(spec.categorical, indexer.labelsArray, encoder.categorySizes):
        width = int(size) + (1 if encoder.getHandleInvalid() == "keep" else 0) - (1 if encoder.getDropLast() else 0)
        slots = [f"{n}={lv}" for lv in levels] + [f"{n}=(unseen)"] * max(0, width - len(levels))
        names += slots[:width]
    return names
