"""Evaluation reports against brute-force computations on small made-up scored tables."""

import math
import random

import numpy as np
import pytest

from giftlens.operators import evaluation as ev


@pytest.fixture(scope="module")
def scored(spark):
    # made-up scores with ties and both classes
    rng = random.Random(7)
    rows = [(i, round(rng.random(), 2), int(rng.random() < 0.3)) for i in range(1, 301)]
    return spark.createDataFrame(rows, "donor_id long, score double, actual int"), rows


def brute_auc(rows):
    pos = [s for _, s, a in rows if a == 1]
    neg = [s for _, s, a in rows if a == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_ap(rows):
    n_pos = sum(a for _, _, a in rows)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        tp = sum(1 for _, s, a in rows if s >= t and a == 1)
        pp = sum(1 for _, s, _ in rows if s >= t)
        recall = tp / n_pos
        ap += (recall - prev_recall) * tp / pp
        prev_recall = recall
    return ap


def test_auc_and_average_precision(scored):
    df, rows = scored
    m = ev.classification_metrics(df).first()
    assert math.isclose(m.roc_auc, brute_auc(rows), rel_tol=1e-12)
    assert math.isclose(m.pr_auc, brute_ap(rows), rel_tol=1e-12)
    assert m.n == len(rows)


def test_lift_buckets_follow_rank_formula(scored):
    df, rows = scored
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    n = len(order)
    buckets = {}
    for i, (_, _, a) in enumerate(order):
        b = max(1, math.ceil(i * 20 / (n - 1)))
        buckets.setdefault(b, []).append(a)
    got = {r.bucket: (r.n, r.n_events) for r in ev.lift_table(df).collect()}
    assert got == {b: (len(v), sum(v)) for b, v in buckets.items()}


def test_threshold_curve_counts(scored):
    df, rows = scored
    curve = {r.threshold_index: r for r in ev.threshold_curve(df).collect()}
    for i, t in enumerate(ev.thresholds()):
        tp = sum(1 for _, s, a in rows if s >= t and a == 1)
        fp = sum(1 for _, s, a in rows if s >= t and a == 0)
        assert (curve[i].tp, curve[i].fp) == (tp, fp)


def pava(y, w):
    blocks = [[yi, wi, 1] for yi, wi in zip(y, w)]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            a, b = blocks[i], blocks[i + 1]
            wt = a[1] + b[1]
            blocks[i] = [(a[0] * a[1] + b[0] * b[1]) / wt, wt, a[2] + b[2]]
            del blocks[i + 1]
            i = max(i - 1, 0)
        else:
            i += 1
    out = []
    for v, _, k in blocks:
        out += [v] * k
    return out


def test_isotonic_matches_pava(scored):
    df, rows = scored
    by = {}
    for _, s, a in rows:
        by.setdefault(s, []).append(a)
    keys = sorted(by)
    expect = pava([np.mean(by[k]) for k in keys], [len(by[k]) for k in keys])
    got = {r.score: r.calibrated for r in ev.isotonic_calibration(df).collect()}
    for k, e in zip(keys, expect):
        assert math.isclose(got[k], e, abs_tol=1e-9)


def test_seeded_sample_ignores_partitioning(scored):
    df, _ = scored
    a = {r.donor_id for r in ev.seeded_sample(df, 50).collect()}
    b = {r.donor_id for r in ev.seeded_sample(df.repartition(9), 50).collect()}
    assert a == b and len(a) == 50


def test_exact_quantiles_match_numpy(scored):
    df, rows = scored
    probs = [0, 0.1, 0.5, 0.9, 1]
    got = ev.exact_quantiles(df, "score", probs)
    want = np.quantile([s for _, s, _ in rows], probs)
    assert np.allclose(got, want)


def test_approx_quantiles_within_rank_error(scored):
    df, rows = scored
    q = ev.approx_quantiles(df, "score").first()
    values = sorted(s for _, s, _ in rows)
    n = len(values)
    for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_lift_depth_is_first_bucket_below_threshold(scored):
    df, _ = scored
    table = ev.lift_table(df)
    rows = sorted(table.collect(), key=lambda r: r.bucket)
    expect = next((r.bucket for r in rows if r.cum_lift is not None and r.cum_lift < 1.2), None)
    assert ev.lift_depth(table, 1.2).first().bucket == expect
