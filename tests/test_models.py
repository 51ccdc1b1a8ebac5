"""Calibration against a brute-force isotonic fit, classifier held-out accuracy, hold-out split."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.operators import detection as dt
from uptake.operators import evaluation as ev
from uptake.operators import modeling as md
from uptake.sources.tables import read_table


def pava(x, y):
    """Least-squares non-decreasing fit at sorted distinct x (pool adjacent violators)."""
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y, dtype=float)[order]
    ux, inv = np.unique(xs, return_inverse=True)
    sums = np.bincount(inv, weights=ys)
    weights = np.bincount(inv).astype(float)
    blocks = []
    for s, w in zip(sums, weights):
        blocks.append([s, w, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s2, w2, n2 = blocks.pop()
            blocks[-1][0] += s2
            blocks[-1][1] += w2
            blocks[-1][2] += n2
    fitted = []
    for s, w, n in blocks:
        fitted += [s / w] * n
    return ux, np.array(fitted)


def test_calibration_matches_brute_force(spark, sf_dir):
    preds = read_table(spark, sf_dir, "predictions")
    pairs = ev.calibration_pairs(preds, read_table(spark, sf_dir, "verified_labels")).collect()
    model = ev.fit_calibration(ev.calibration_pairs(preds, read_table(spark, sf_dir, "verified_labels")))
    xs = [p.confidence for p in pairs for _ in range(p.w)]
    ys = [float(p.correct) for p in pairs for _ in range(p.w)]
    ux, fitted = pava(xs, ys)
    at_points = spark.createDataFrame([(float(v),) for v in ux], "confidence double")
    got = model.setFeaturesCol("confidence").setPredictionCol("c").transform(at_points).orderBy("confidence")
    assert np.allclose([r.c for r in got.collect()], fitted, atol=1e-9)


def test_calibrated_is_monotone_and_bounded(spark, sf_dir):
    preds = read_table(spark, sf_dir, "predictions")
    model = ev.fit_calibration(ev.calibration_pairs(preds, read_table(spark, sf_dir, "verified_labels")))
    rows = ev.apply_calibration(model, preds).orderBy("confidence").collect()
    cal = [r.calibrated for r in rows]
    assert all(0.0 <= c <= 1.0 for c in cal)
    assert all(a <= b + 1e-12 for a, b in zip(cal, cal[1:]))


def test_classifier_beats_majority_on_held_out_repositories(spark, sf_dir):
    tables = sf_dir.replace("sf0.01", "sf0.1")
    texts = dt.classifier_text(dt.latest_crawls(read_table(spark, tables, "repositories"))).cache()
    split = md.holdout_split(read_table(spark, tables, "verified_labels")).cache()
    pred = md.score_repositories(md.fit_classifier(texts, split), texts)
    test = split.where("split = 'test'").join(pred, "nwo")
    n = test.count()
    acc = test.where(F.col("predicted_naics") == F.col("true_naics")).count() / n
    majority = test.groupBy("true_naics").count().agg(F.max("count")).first()[0] / n
    assert acc > majority
    conf = pred.agg(F.min("confidence"), F.max("confidence")).first()
    assert 0.05 <= conf[0] <= conf[1] <= 1.0


def test_holdout_split_is_stable_and_near_its_fraction(spark):
    rows = [(f"o/r{i}", "54", "training" if i % 10 else "calibration") for i in range(22000)]
    labels = spark.createDataFrame(rows, "nwo string, true_naics string, label_set string")
    a = md.holdout_split(labels, seed=5)
    b = md.holdout_split(labels.repartition(9), seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts["calibration"] == 2200
    share = counts["test"] / (counts["test"] + counts["train"])
    assert abs(share - 1 / 11) < 0.02


@pytest.mark.parametrize("logits,expected", [
    ([0.0] * 20, ("11", 0.05, True)),
    ([5.0] + [0.0] * 19, ("11", None, False)),
    ([0.0] * 11 + [3.0] + [0.0] * 7 + [3.0], ("54", None, True)),
])
def test_softmax_scoring(spark, logits, expected):
    df = spark.createDataFrame([("r", "v1", None, logits)],
                               "nwo string, model_version string, scored_at timestamp, logits array<double>")
    scored, bad = md.score_confidence(df)
    row = scored.collect()[0]
    probs = np.exp(np.array(logits) - max(logits))
    probs /= probs.sum()
    assert row.predicted_naics == expected[0]
    assert row.confidence == pytest.approx(probs.max())
    assert row.needs_review == expected[2]
    assert bad.count() == 0


def test_malformed_scores_are_quarantined(spark):
    rows = [("a", "v1", None, None), ("b", "v1", None, [1.0] * 19), ("c", "v1", None, [float("nan")] * 20),
            ("d", "v2", None, [1.0] * 20)]
    df = spark.createDataFrame(rows, "nwo string, model_version string, scored_at timestamp, logits array<double>")
    scored, bad = md.score_confidence(df)
    assert [r.nwo for r in scored.collect()] == ["d"]
    assert sorted(r.nwo for r in bad.collect()) == ["a", "b", "c"]
