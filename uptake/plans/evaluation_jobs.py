"""Prediction-quality and classifier jobs: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.text import strip_ws
from uptake.operators import detection as dt
from uptake.operators import evaluation as ev
from uptake.operators import modeling as md
from uptake.session import checkpointed, work_dir
from uptake.sources.sinks import materialize, save_model, write_csv, write_snapshot
from uptake.sources.tables import read_table


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.labelled_pairs(read_table(spark, tables_dir, "predictions"),
                             read_table(spark, tables_dir, "verified_labels"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and sector: tp, predicted, actual, precision, recall, F1."""
    return ev.per_code_metrics(ev.confusion_matrix(_pairs(spark, tables_dir)))


def classification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: pairs, accuracy, macro F1 and weighted F1."""
    return ev.classification_summary(ev.per_code_metrics(ev.confusion_matrix(_pairs(spark, tables_dir))))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: counts for each (labelled sector, predicted sector)."""
    return ev.confusion_matrix(_pairs(spark, tables_dir))


def threshold_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and threshold 0.5..0.9: kept pairs, coverage and accuracy."""
    return ev.threshold_coverage(_pairs(spark, tables_dir))


def reliability_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per confidence bin: pairs, mean confidence and observed accuracy."""
    return ev.reliability_bins(_pairs(spark, tables_dir), bins)


def confidence_calibration(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the isotonic calibration map, save it, and write calibrated confidences."""
    out = output_dir or work_dir(spark, "confidence_calibration")
    predictions = read_table(spark, tables_dir, "predictions")
    model = ev.fit_calibration(ev.calibration_pairs(predictions, read_table(spark, tables_dir, "verified_labels")))
    saved = IsotonicRegressionModel.load(save_model(spark, model, f"{out}/model"))
    return materialize(ev.apply_calibration(saved, predictions), f"{out}/calibrated")


def holdout_split(spark: SparkSession, tables_dir: str, test_fraction: float = md.TEST_FRACTION,
                  seed: int = 7) -> DataFrame:
    """Assign each labelled repository to train, test or calibration."""
    return md.holdout_split(read_table(spark, tables_dir, "verified_labels"), test_fraction, seed)


def industry_classification(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            seed: int = 7) -> DataFrame:
    """Train the sector classifier on the train split, save it, and write a
    prediction with confidence for every repository."""
    out = output_dir or work_dir(spark, "industry_classification")
    texts = dt.latest_classifier_text(read_table(spark, tables_dir, "repositories"))
    split = md.holdout_split(read_table(spark, tables_dir, "verified_labels"), seed=seed)
    texts = checkpointed(texts)
    if split.where("split = 'train'").join(texts, "nwo", "left_semi").limit(1).count() == 0:
        if texts.limit(1).count() == 0:
            return spark.createDataFrame([], "nwo STRING, predicted_naics STRING, confidence DOUBLE, "
                                             "needs_review BOOLEAN")
        raise ValueError("no labelled repository in the train split; the classifier cannot be fitted")
    model = md.fit_classifier(texts, split)
    saved = PipelineModel.load(save_model(spark, model, f"{out}/model"))
    return materialize(md.score_repositories(saved, texts), f"{out}/predictions")


def model_performance(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      seed: int = 7) -> DataFrame:
    """Precision, recall and F1 per sector of the sector classifier on held-out repositories.

    The classifier is fitted on the train split and its confidence calibrated on the calibration split;
    both are saved (``classifier``, ``calibration``). The test split alone gives the result, the
    ``summary`` (accuracy, macro and weighted F1) and the ``coverage`` above calibrated confidences.
    """
    out = output_dir or work_dir(spark, "model_performance")
    split = md.holdout_split(read_table(spark, tables_dir, "verified_labels"), seed=seed)
    # only labelled repositories have their READMEs read
    texts = dt.latest_classifier_text(read_table(spark, tables_dir, "repositories").join(
        split.select("nwo"), "nwo", "left_semi"))
    labelled = checkpointed(texts.join(split, "nwo"))
    found = {row.split for row in labelled.select("split").distinct().collect()}
    metrics = "code STRING, actual BIGINT, predicted BIGINT, tp BIGINT, precision DOUBLE, recall DOUBLE, f1 DOUBLE"
    if not found:
        return spark.createDataFrame([], metrics)
    if missing := {"train", "calibration"} - found:
        raise ValueError(f"no labelled repository in the split {' or '.join(sorted(missing))}")
    texts = labelled.select("nwo", "text")
    classifier = PipelineModel.load(save_model(spark, md.fit_classifier(texts, split), f"{out}/classifier"))
    actual = strip_ws(F.col("true_naics"))
    scored = checkpointed(md.score_repositories(classifier, texts).join(labelled.drop("text"), "nwo").select(
        "nwo", F.lit("all").alias("agent"), "split", "confidence", F.col("predicted_naics").alias("predicted"),
        actual.alias("actual"), (F.col("predicted_naics") == actual).alias("correct"), F.lit(1).cast("long").alias("w")))

    fitted = ev.fit_calibration(scored.where("split = 'calibration'"))
    calibration = IsotonicRegressionModel.load(save_model(spark, fitted, f"{out}/calibration"))
    test = scored.where("split = 'test'")
    calibrated = ev.apply_calibration(calibration, test).select("nwo", F.col("calibrated").alias("confidence"))
    write_snapshot(ev.threshold_coverage(test.drop("confidence").join(calibrated, "nwo")).drop("agent"), f"{out}/coverage")
    per_code = checkpointed(ev.per_code_metrics(ev.confusion_matrix(test)))
    write_snapshot(ev.classification_summary(per_code).drop("agent"), f"{out}/summary")
    return per_code.select("code", "actual", "predicted", "tp", "precision", "recall", "f1")


def score_confidence(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Softmax confidence, predicted sector and review flag from raw class scores;
    malformed score rows are quarantined."""
    out = output_dir or work_dir(spark, "score_confidence")
    scored, bad = md.score_confidence(read_table(spark, tables_dir, "class_scores"))
    write_snapshot(bad, f"{out}/quarantine")
    return materialize(scored, f"{out}/scored")


def review_band_export(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 20250101,
                       lo: float = 0.70, hi: float = 0.80, output_dir: str | None = None) -> DataFrame:
    """Write a seeded uniform sample of n borderline predictions per agent as CSV."""
    from uptake.functions.sampling import sample_rows
    out = output_dir or work_dir(spark, "review_band_export")
    c = F.col("confidence")
    band = read_table(spark, tables_dir, "predictions").where(
        c.isNotNull() & ~F.isnan(c) & (c >= F.lit(lo)) & (c <= F.lit(hi))
    ).select("nwo", "agent", "predicted_naics", "confidence", "repo_description")
    sample = checkpointed(sample_rows(band, ["agent"], n, seed))
    write_csv(sample, f"{out}/sample", {c: c for c in sample.columns}, partition_by=None,
              order_by=["agent", "nwo"])
    return sample
