"""Evaluation of scores against outcomes: ranking, calibration and threshold reports.

Inputs are scored tables with an id, a score and an outcome. Everything is
computed with aggregates over the whole table; rank-based reports use the
distributed rank from :mod:`giftlens.plans.ranking`, so no step funnels all
rows into one task. Only fixed-size results (100 thresholds, 20 buckets,
11 quantile edges) are ever combined in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.plans.ranking import global_rank, prefix_sums

c = F.col

N_THRESHOLDS = 100
LIFT_BUCKETS = 20
LIFT_AT_K = (1, 5, 10)
CONTACT_VALUE, CONTACT_COST = 50.0, 2.0
PROB_CLIP = 1e-15


def thresholds(n: int = N_THRESHOLDS, low: float = 0.01, high: float = 0.99) -> list[float]:
    """Evenly spaced cut-offs from ``low`` to ``high`` inclusive."""
    return [low + i * (high - low) / (n - 1) for i in range(n)]


def classification_metrics(scored: DataFrame, score: str = "score", label: str = "actual") -> DataFrame:
    """ROC AUC, average precision, Brier score, log loss and base rate (one row)."""
    s, y = c(score).cast("double"), c(label).cast("double")
    p = F.least(F.greatest(s, F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    base = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((s - y) * (s - y)).alias("brier"),
        (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(y).alias("base_rate"),
        F.sum(y).alias("_pos"),
    )
    per_score = scored.groupBy(s.alias("s")).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"), F.count(F.lit(1)).alias("cnt"))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_pos, n_neg = float(totals["P"] or 0), float(totals["N"] or 0)
    cum = prefix_sums(per_score, [c("s").desc()], ["pos", "neg", "cnt"])
    # negatives strictly below s = N - cumulative negatives from the top (which include s)
    auc_term = c("pos") * (F.lit(n_neg) - c("neg_cum") + 0.5 * c("neg"))
    ap_term = c("pos") * (c("pos_cum") / c("cnt_cum"))
    ranks = cum.agg(F.sum(auc_term).alias("_auc_num"), F.sum(ap_term).alias("_ap_num"))
    auc = F.lit(None).cast("double") if n_pos == 0 or n_neg == 0 else c("_auc_num") / F.lit(n_pos * n_neg)
    ap = F.lit(None).cast("double") if n_pos == 0 else c("_ap_num") / F.lit(n_pos)
    scalars = ranks.select(auc.alias("roc_auc"), ap.alias("pr_auc")).first()
    return base.select(
        c("n").cast("bigint"),
        F.lit(scalars["roc_auc"]).cast("double").alias("roc_auc"),
        F.lit(scalars["pr_auc"]).cast("double").alias("pr_auc"),
        "brier", "log_loss", "base_rate",
    )


def ranked_scores(scored: DataFrame, score: str = "score", key: str = "donor_id") -> DataFrame:
    """Scored rows with their 0-based rank by score descending, then key ascending."""
    return global_rank(scored, [c(score).desc(), c(key).asc()], "rank0")


def lift_table(scored: DataFrame, score: str = "score", label: str = "actual", key: str = "donor_id",
               buckets: int = LIFT_BUCKETS) -> DataFrame:
    """Rank-bucket lift table; bucket = max(1, ceil(i * q / (n - 1))) for 0-based rank i."""
    r = ranked_scores(scored, score, key)
    tot = r.agg(F.count(F.lit(1)).alias("n"), F.sum(c(label)).alias("events")).first()
    n_all, events = int(tot["n"]), float(tot["events"] or 0)
    if n_all <= 1:
        bucket = F.lit(1)
    else:
        bucket = F.greatest(F.lit(1), F.ceil(c("rank0") * buckets / F.lit(n_all - 1)).cast("int"))
    per = r.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(c(label)).cast("bigint").alias("n_events"),
        F.avg(c(score)).alias("avg_score"),
    ).withColumn("_base", F.lit(events / n_all if n_all else None)).withColumn("_events", F.lit(events))
    # the running sums span at most `buckets` rows
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    base = c("_base")
    out = per.withColumn("cum_n", F.sum("n").over(w)).withColumn("cum_n_events", F.sum("n_events").over(w))
    return out.select(
        c("bucket").cast("int"), c("n").cast("bigint"), "n_events", "avg_score",
        (c("n_events") / c("n")).alias("event_rate"),
        F.when(base != 0, c("n_events") / c("n") / base).alias("lift"),
        c("cum_n").cast("bigint"), c("cum_n_events").cast("bigint"),
        (c("cum_n_events") / c("cum_n")).alias("cum_event_rate"),
        F.when(base != 0, c("cum_n_events") / c("cum_n") / base).alias("cum_lift"),
        F.when(c("_events") > 0, c("cum_n_events") / c("_events")).alias("cum_pct_captured"),
    )


def lift_at_k(scored: DataFrame, score: str = "score", label: str = "actual", key: str = "donor_id",
              ks: Sequence[int] = LIFT_AT_K) -> DataFrame:
    """Precision, lift and capture among the top k percent (n_top = max(1, floor(n * k / 100)))."""
    r = ranked_scores(scored, score, key)
    tot = r.agg(F.count(F.lit(1)).alias("n"), F.sum(c(label)).alias("events")).first()
    n_all, events = int(tot["n"]), float(tot["events"] or 0)
    aggs = [F.lit(n_all).alias("_n"), F.lit(events).alias("_events")]
    for k in ks:
        n_top = max(1, (n_all * k) // 100)
        aggs.append(F.coalesce(F.sum(F.when(c("rank0") < n_top, c(label))), F.lit(0)).alias(f"_e{k}"))
    one = r.agg(*aggs[2:]).select(*aggs[:2], "*")
    rows = []
    for k in ks:
        n_top = F.greatest(F.lit(1), F.floor(c("_n") * k / 100)).cast("bigint")
        ev = c(f"_e{k}").cast("bigint")
        base = c("_events") / c("_n")
        prec = ev / n_top
        rows.append(one.select(
            F.lit(k).cast("int").alias("k_pct"), n_top.alias("n_top"), ev.alias("events_top"),
            prec.alias("precision_top"),
            F.when(base != 0, prec / base).alias("lift_top"),
            F.when(c("_events") > 0, ev / c("_events")).alias("capture_top"),
        ))
    out = rows[0]
    for x in rows[1:]:
        out = out.unionByName(x)
    return out


def lift_depth(lift: DataFrame, threshold: float = 2.0, buckets: int = 20) -> DataFrame:
    """The first bucket of a lift table whose cumulative lift is below ``threshold``: how deep to contact.

    One row: the bucket, its depth in percent of the ranked donors, and its ``cum_n`` and ``cum_lift``; all NULL if
    no bucket is below or lift is undefined.
    """
    below = lift.where(c("cum_lift") < threshold)
    first = below.agg(F.min(F.struct("bucket", "cum_n", "cum_lift")).alias("first"))
    return first.select(c("first.bucket").cast("int").alias("bucket"), (100.0 * c("first.bucket") / buckets).alias("top_pct"),
                        "first.cum_n", "first.cum_lift")


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """RMSE, MAE, R², MAPE (non-zero actuals), mean-baseline RMSE, means and population stds."""
    a, p = c(actual).cast("double"), c(predicted).cast("double")
    e = a - p
    one = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(a).alias("_var_a"),
        F.avg(F.when(a != 0, F.abs(e) / F.abs(a))).alias("mape"),
        F.avg(a).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
        F.stddev_pop(a).alias("std_actual"),
        F.stddev_pop(p).alias("std_predicted"),
    )
    sst = c("_var_a") * c("n")
    return one.select(
        c("n").cast("bigint"),
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(sst != 0, 1 - c("_sse") / sst).alias("r2"),
        "mape",
        F.sqrt("_var_a").alias("baseline_rmse"),
        "mean_actual", "mean_predicted", "std_actual", "std_predicted",
    )


def _threshold_bin(score: Column, cuts: list[float]) -> Column:
    """Index of the highest cut-off <= score (-1 below all), exact at the cut-offs."""
    arr = F.array(*[F.lit(t) for t in cuts])
    n = len(cuts)
    low, step = cuts[0], (cuts[-1] - cuts[0]) / (n - 1)
    guess = F.least(F.greatest(F.floor((score - low) / step), F.lit(-1)), F.lit(n - 1)).cast("int")

    def at(i: Column) -> Column:
        return F.element_at(arr, i + 1)

    down = F.when((guess >= 0) & (score < at(guess)), guess - 1).otherwise(guess)
    return F.when((down < n - 1) & (score >= at(down + 1)), down + 1).otherwise(down)


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "actual", n: int = N_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``n`` cut-offs (positive when score >= cut-off).

    Scores are histogrammed once into cut-off bins; counts at each cut-off
    are suffix sums over at most ``n + 1`` bins.
    """
    cuts = thresholds(n)
    spark = scored.sparkSession
    hist = scored.groupBy(_threshold_bin(c(score).cast("double"), cuts).alias("b")).agg(
        F.sum(c(label)).alias("pos"), F.count(F.lit(1)).alias("cnt"))
    grid = spark.createDataFrame([(i, t) for i, t in enumerate(cuts)], "threshold_index int, threshold double")
    tot = hist.agg(F.sum("pos").alias("P"), F.sum("cnt").alias("NN")).first()
    n_pos, n_all = int(tot["P"] or 0), int(tot["NN"] or 0)
    # rows with bin >= i are predicted positive at cut-off i
    j = grid.join(F.broadcast(hist), c("b") >= c("threshold_index"), "left")
    sums = j.groupBy("threshold_index", "threshold").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum(c("cnt") - c("pos")), F.lit(0)).alias("fp"))
    s = sums
    tp, fp = c("tp"), c("fp")
    fn = F.lit(n_pos) - tp
    tn = F.lit(n_all - n_pos) - fp
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    out = s.select("threshold_index", "threshold", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                   fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"), prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(c("precision") + c("recall") > 0,
                2 * c("precision") * c("recall") / (c("precision") + c("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def optimize_thresholds(curve: DataFrame, precision_target: float = 0.5) -> DataFrame:
    """Best cut-off by F1, by contact profit and closest to a precision target; lowest cut-off wins ties."""
    profit = CONTACT_VALUE * c("tp") - CONTACT_COST * (c("tp") + c("fp"))
    gap = F.abs(c("precision") - precision_target)
    one = curve.agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(c("f1"), -c("threshold"))).alias("f1"),
        F.max_by(F.struct(c("threshold"), profit.alias("v")), F.struct(profit, -c("threshold"))).alias("profit"),
        F.min_by(F.struct("threshold", "precision"), F.struct(gap, c("threshold"))).alias("pt"),
    )
    return (
        one.select(F.lit("f1").alias("objective"), c("f1.threshold").alias("threshold"), c("f1.f1").cast("double").alias("value"))
        .unionByName(one.select(F.lit("profit").alias("objective"), c("profit.threshold").alias("threshold"),
                                c("profit.v").cast("double").alias("value")))
        .unionByName(one.select(F.lit("precision_target").alias("objective"), c("pt.threshold").alias("threshold"),
                                c("pt.precision").cast("double").alias("value")))
    )


def calibration_table(scored: DataFrame, score: str = "score", label: str = "actual", bins: int = 10) -> DataFrame:
    """Equal-width reliability bins (a score of 1 falls in the last bin)."""
    b = F.least(F.floor(c(score) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"), F.avg(c(label).cast("double")).alias("event_rate"))


def score_histogram(scored: DataFrame, score: str = "score", bins: int = 50) -> DataFrame:
    b = F.least(F.floor(c(score) * bins), F.lit(bins - 1)).cast("int")
    out = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return out.select("bin", (c("bin") / bins).alias("bin_low"), ((c("bin") + 1) / bins).alias("bin_high"), "n")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float]:
    """Linear-interpolation quantiles at position p * (n - 1), using the distributed rank.

    Only the few rows at the needed ranks reach the driver.
    """
    r = global_rank(df.select(c(col).cast("double").alias("v")).where(c("v").isNotNull()), [c("v").asc()], "i")
    n = r.count()
    if n == 0:
        return []
    wanted = {}
    for p in probs:
        pos = p * (n - 1)
        lo = int(pos // 1)
        wanted[p] = (lo, min(lo + 1, n - 1), pos - lo)
    idx = sorted({i for lo, hi, _ in wanted.values() for i in (lo, hi)})
    vals = {int(r_["i"]): float(r_["v"]) for r_ in r.where(c("i").isin(idx)).select("i", "v").collect()}
    return [vals[lo] + (vals[hi] - vals[lo]) * frac for lo, hi, frac in (wanted[p] for p in probs)]


def score_deciles(scored: DataFrame, score: str = "score", label: str = "actual") -> DataFrame:
    """Value deciles with duplicate edges merged: count, event rate and mean score per decile."""
    spark = scored.sparkSession
    edges = exact_quantiles(scored, score, [i / 10 for i in range(11)])
    distinct = sorted(set(edges))
    if not distinct:
        return spark.createDataFrame([], "decile int, lower double, upper double, n bigint, event_rate double, mean_score double")
    s = c(score).cast("double")
    # decile j holds (e_{j-1}, e_j]; the first also holds e_0
    decile = sum((F.when(s > F.lit(e), 1).otherwise(0) for e in distinct[1:-1]), F.lit(1))
    if len(distinct) == 1:
        bounds = [(1, distinct[0], distinct[0])]
    else:
        bounds = [(j, distinct[j - 1], distinct[j]) for j in range(1, len(distinct))]
    edges_df = spark.createDataFrame(bounds, "decile int, lower double, upper double")
    per = scored.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(c(label).cast("double")).alias("event_rate"), F.avg(s).alias("mean_score"))
    return edges_df.join(per, "decile").select("decile", "lower", "upper", "n", "event_rate", "mean_score")


def top_bottom(scored: DataFrame, k: int = 20, score: str = "score", key: str = "donor_id", label: str = "actual") -> DataFrame:
    """The k highest and k lowest scores (distributed top-k; ties by key)."""

    def rank(order: list[Column]) -> Column:
        # numbers only the k rows kept by the distributed top-k
        return F.row_number().over(Window.orderBy(*order))

    top = scored.orderBy(c(score).desc(), c(key).asc()).limit(k)
    bottom = scored.orderBy(c(score).asc(), c(key).asc()).limit(k)
    cols = [key, score, label]
    return (
        top.select(F.lit("top").alias("side"), rank([c(score).desc(), c(key).asc()]).alias("rank"), *cols)
        .unionByName(bottom.select(F.lit("bottom").alias("side"), rank([c(score).asc(), c(key).asc()]).alias("rank"), *cols))
    )


def seeded_sample(df: DataFrame, n: int = 500, seed: int = 42, key: str = "donor_id") -> DataFrame:
    """At most n rows chosen by a seeded hash of the key: stable across reruns and partitionings."""
    h = F.xxhash64(c(key), F.lit(seed))
    return df.orderBy(h, c(key)).limit(n)


def isotonic_calibration(scored: DataFrame, score: str = "score", label: str = "actual") -> DataFrame:
    """Weighted isotonic least-squares fit of outcome on score, per distinct score (MLlib PAVA)."""
    per = scored.groupBy(c(score).cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(c(label).cast("double")).alias("event_rate"))
    model = IsotonicRegression(featuresCol="score", labelCol="event_rate", weightCol="w", predictionCol="calibrated",
                               isotonic=True).fit(per.withColumn("w", c("n").cast("double")))
    return model.transform(per).select("score", c("n").cast("bigint"), "event_rate", "calibrated")


def weighted_ensemble(df: DataFrame, score_cols: Sequence[str], weights: Sequence[float] | None = None,
                      out: str = "ensemble", cls: str = "predicted_class", cut: float = 0.5) -> DataFrame:
    """Weighted mean of model probabilities; class 1 when the mean exceeds ``cut``."""
    weights = list(weights) if weights is not None else [1.0 / len(score_cols)] * len(score_cols)
    total = sum(weights)
    expr = sum((F.lit(w / total) * c(s) for w, s in zip(weights, score_cols)), F.lit(0.0))
    return df.withColumn(out, expr).withColumn(cls, F.when(c(out) > cut, 1).otherwise(0))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Exact min / max and sketch quantiles (rank error at most n / accuracy)."""
    q = F.percentile_approx(c(col), list(probs), accuracy)
    one = df.agg(F.count(c(col)).alias("n"), F.min(col).alias("min_score"), q.alias("_q"), F.max(col).alias("max_score"))
    return one.select(
        c("n").cast("bigint"), c("min_score").cast("double"),
        *[c("_q")[i].cast("double").alias(f"q{int(p * 100)}") for i, p in enumerate(probs)],
        c("max_score").cast("double"),
    )
