"""Feature selection stages: correlation filter, tree importance and low variance."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.models import feature_stats as fs
from giftlens.models.boosting import Fit, Trainer
from giftlens.models.pipeline import FeatureSpec

c = F.col
MISSING_CODE = -999.0


@dataclass
class SelectionConfig:
    use_correlation: bool = False
    correlation_threshold: float = 0.95
    use_importance: bool = True
    top_n: int | None = None
    cumulative_threshold: float = 0.95
    min_features: int = 20
    max_features: int = 100
    importance_trees: int = 100
    importance_depth: int = 3
    use_variance: bool = True
    variance_threshold: float = 0.01


@dataclass
class SelectionResult:
    spec: FeatureSpec
    stages: list[tuple[str, int]] = field(default_factory=list)
    importances: list[tuple[str, float]] = field(default_factory=list)


def drop_empty(df: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Remove numeric features that are NULL on every row (nothing to fit a fill value on)."""
    if not spec.numeric:
        return spec
    counts = df.agg(*[F.count(c(n)).alias(f"n{i}") for i, n in enumerate(spec.numeric)]).first()
    keep = tuple(n for i, n in enumerate(spec.numeric) if counts[f"n{i}"] > 0)
    return FeatureSpec(keep, spec.categorical)


def tree_importances(df: DataFrame, spec: FeatureSpec, label: str, task: str, trees: int = 100,
                     depth: int = 3) -> list[tuple[str, float]]:
    """Boosted-tree importance per feature: missing numbers -> -999, categories as codes."""
    fills = [f"coalesce(CAST(`{n}` AS DOUBLE), {MISSING_CODE}) AS `z__{n}`" for n in spec.numeric]
    cats = [f"coalesce(CAST(`{n}` AS STRING), 'missing') AS `s__{n}`" for n in spec.categorical]
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(fills + cats)} FROM __THIS__")]
    inputs = [f"z__{n}" for n in spec.numeric]
    if spec.categorical:
        stages.append(StringIndexer(inputCols=[f"s__{n}" for n in spec.categorical],
                                    outputCols=[f"k__{n}" for n in spec.categorical], handleInvalid="keep"))
        inputs += [f"k__{n}" for n in spec.categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    data = df.where(c(label).isNotNull())
    prepared = Pipeline(stages=stages).fit(data).transform(data)
    with Trainer(prepared, [label]) as trainer:
        fit = Fit(label, task == "classification", trees, depth, step=0.1, min_rows=1)
        imp = trainer.model(fit, trainer.fit([fit])[0]).featureImportances.toArray()
    names = list(spec.numeric) + list(spec.categorical)
    return sorted(zip(names, map(float, imp)), key=lambda x: (-x[1], x[0]))


def importance_cut(ranked: list[tuple[str, float]], cfg: SelectionConfig) -> list[str]:
    """Top n, or count(cumulative importance <= threshold) + 1 clamped to [min, max]."""
    if cfg.top_n:
        return [n for n, _ in ranked[: cfg.top_n]]
    total = sum(v for _, v in ranked) or 1.0
    running, within = 0.0, 0
    for _, v in ranked:
        running += v / total
        if running <= cfg.cumulative_threshold:
            within += 1
    k = max(cfg.min_features, min(cfg.max_features, within + 1))
    return [n for n, _ in ranked[:k]]


def run_feature_selection(df: DataFrame, spec: FeatureSpec, label: str, task: str,
                          cfg: SelectionConfig | None = None,
                          ranked: list[tuple[str, float]] | None = None) -> SelectionResult:
    """Correlation (optional) -> tree importance -> low variance, with the count after each stage.

    ``ranked`` reuses importances already computed for the same rows and features.
    """
    cfg = cfg or SelectionConfig()
    spec = drop_empty(df, spec)
    result = SelectionResult(spec, [("initial", len(spec.all))])
    if cfg.use_correlation and len(spec.numeric) > 1:
        corr = fs.correlated_feature_removal(df, list(spec.numeric), cfg.correlation_threshold)
        dropped = {r["feature"] for r in corr.where(c("dropped") == 1).select("feature").collect()}
        spec = FeatureSpec(tuple(n for n in spec.numeric if n not in dropped), spec.categorical)
        result.stages.append(("correlation", len(spec.all)))
    if cfg.use_importance and spec.all:
        names = set(spec.all)
        ranked = [x for x in ranked if x[0] in names] if ranked is not None else \
            tree_importances(df, spec, label, task, cfg.importance_trees, cfg.importance_depth)
        result.importances = ranked
        keep = set(importance_cut(ranked, cfg))
        spec = FeatureSpec(tuple(n for n in spec.numeric if n in keep), tuple(n for n in spec.categorical if n in keep))
        result.stages.append(("importance", len(spec.all)))
    if cfg.use_variance and spec.numeric:
        lv = fs.low_variance_features(df, list(spec.numeric), cfg.variance_threshold)
        kept = {r["feature"] for r in lv.where(c("kept") == 1).select("feature").collect()}
        spec = FeatureSpec(tuple(n for n in spec.numeric if n in kept), spec.categorical)
        result.stages.append(("variance", len(spec.all)))
    result.spec = spec
    return result
