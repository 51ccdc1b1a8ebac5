"""Quality of the sector predictions against hand-checked labels.

Every metric starts from the confusion counts (agent, true, predicted, n),
a single aggregation over the prediction/label pairs; precision, recall
and F1 come from its margins, which are small, so no second pass over the
pairs is needed.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.text import strip_ws
from uptake.operators.reports import confidence_bin

THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9]


def labelled_pairs(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions with a non-null code whose nwo has a verified label, codes stripped.

    Repeated prediction rows are separate pairs; they are counted into a
    weight ``w`` before the join (a map-side combine), so a large group of
    identical rows is one row per task rather than a hot join partition.
    Labels are unique per nwo.
    """
    p = (
        predictions.where(F.col("predicted_naics").isNotNull() & F.col("nwo").isNotNull())
        .groupBy("agent", "nwo", strip_ws(F.col("predicted_naics")).alias("predicted"), "confidence")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    lab = labels.select("nwo", strip_ws(F.col("true_naics")).alias("actual"), "label_set")
    return p.join(lab, "nwo").withColumn("correct", F.col("predicted") == F.col("actual"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """(agent, true_naics, predicted_naics, n) over the pairs."""
    return pairs.groupBy("agent", F.col("actual").alias("true_naics"),
                         F.col("predicted").alias("predicted_naics")).agg(F.sum("w").alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def per_code_metrics(confusion: DataFrame) -> DataFrame:
    """Per agent and code: tp, predicted, actual, precision, recall, F1 (0 on a zero denominator)."""
    as_pred = confusion.select(
        "agent", F.col("predicted_naics").alias("code"),
        F.when(F.col("true_naics") == F.col("predicted_naics"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
        F.col("n").alias("predicted"), F.lit(0).cast("long").alias("actual"))
    as_true = confusion.select(
        "agent", F.col("true_naics").alias("code"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("predicted"), F.col("n").alias("actual"))
    m = as_pred.unionByName(as_true).groupBy("agent", "code").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("actual").alias("actual"))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("actual"))
    return m.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def classification_summary(metrics: DataFrame) -> DataFrame:
    """Per agent: pairs, accuracy, macro F1 and support-weighted F1."""
    return metrics.groupBy("agent").agg(
        F.sum("actual").alias("pairs"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("actual")) / F.sum("actual")).alias("weighted_f1"),
    )


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def threshold_coverage(pairs: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Per agent and threshold: pairs kept above it, coverage and accuracy (one pass)."""
    c = F.col("confidence")
    w = F.col("w")
    fin = pairs.where(_finite(c))
    aggs = [F.sum(w).alias("total")]
    for i, t in enumerate(thresholds):
        above = c > F.lit(float(t))
        aggs.append(F.coalesce(F.sum(F.when(above, w)), F.lit(0)).alias(f"k{i}"))
        aggs.append(F.coalesce(F.sum(F.when(above & F.col("correct"), w)), F.lit(0)).alias(f"r{i}"))
    wide = fin.groupBy("agent").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"k{i}").alias("kept"), F.col(f"r{i}").alias("right"))
        for i, t in enumerate(thresholds)]))
    return wide.select("agent", "total", rows.alias("t")).select(
        "agent", "t.threshold", "t.kept",
        (F.col("t.kept") / F.col("total")).alias("coverage"),
        F.try_divide(F.col("t.right").cast("double"), F.col("t.kept").cast("double")).alias("accuracy"),
    )


def reliability_bins(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Per confidence bin over all agents: pairs, mean confidence, observed accuracy."""
    c = F.col("confidence")
    w = F.col("w")
    inr = pairs.where(c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1))
    return inr.groupBy(confidence_bin(c, bins).cast("int").alias("bin")).agg(
        F.sum(w).alias("n"),
        (F.sum(c * w) / F.sum(w)).alias("mean_confidence"),
        (F.sum(F.when(F.col("correct"), w).otherwise(F.lit(0))) / F.sum(w)).alias("accuracy"),
    )


def calibration_pairs(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """(confidence, correct, w) of predictions with finite confidence whose nwo has a
    'calibration' label, all agents pooled; a null code counts as wrong.
    Identical rows are counted into the weight ``w`` before the join."""
    c = F.col("confidence")
    lab = labels.where(F.col("label_set") == "calibration").select(
        "nwo", strip_ws(F.col("true_naics")).alias("actual"))
    p = (predictions.where(_finite(c) & F.col("nwo").isNotNull())
         .groupBy("nwo", "confidence", strip_ws(F.col("predicted_naics")).alias("predicted"))
         .agg(F.count(F.lit(1)).alias("w")))
    return p.join(lab, "nwo").select(
        "confidence", F.coalesce(F.col("predicted") == F.col("actual"), F.lit(False)).alias("correct"), "w")


def fit_calibration(pairs: DataFrame) -> IsotonicRegressionModel:
    """Isotonic (non-decreasing weighted least-squares) map from confidence to correctness.

    MLlib pools adjacent violators per partition and then across partitions;
    prediction interpolates linearly between fitted points and clamps
    beyond them.
    """
    right = F.sum(F.when(F.col("correct"), F.col("w")).otherwise(0))
    # one weighted mean per confidence gives the same fit as all its pairs
    train = pairs.groupBy(F.col("confidence").alias("features")).agg(
        (right / F.sum("w")).alias("label"), F.sum("w").cast("double").alias("w"))
    return IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label",
                              weightCol="w").fit(train)


def apply_calibration(model: IsotonicRegressionModel, predictions: DataFrame) -> DataFrame:
    """(nwo, agent, confidence, calibrated) for every prediction with finite confidence."""
    c = F.col("confidence")
    rows = predictions.where(_finite(c)).select("nwo", "agent", c.alias("confidence"))
    scored = model.setFeaturesCol("confidence").setPredictionCol("calibrated").transform(rows)
    return scored.select("nwo", "agent", "confidence", "calibrated")
