"""A second run into the same folder, on other tables: what it returns and what readers find is its own."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from uptake.plans import evaluation_jobs, export_jobs
from uptake.sources.sinks import complete_versions, published
from uptake.sources.tables import read_table

TABLES = ["first_use", "predictions", "activity", "repositories", "detection_rules", "class_scores", "verified_labels"]


@pytest.fixture(scope="module")
def half_dir(spark, small_dir):
    """The smallest tables with about half of the repositories."""
    from uptake.session import work_dir
    folder = work_dir(spark, "half")
    for name in TABLES:
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if "nwo" in rows.columns:
            rows = rows.where((F.crc32(F.col("nwo").cast("binary")) % 2 == 0) | F.col("nwo").isNull())
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["cumulative_export", "adoption_from_activity"])
def test_documents_are_those_of_the_last_run(spark, small_dir, half_dir, scratch, name):
    job = getattr(export_jobs, name)
    place = "/documents" if name == "adoption_from_activity" else ""
    job(spark, half_dir, output_dir=scratch)
    before = rows_of(export_jobs.published_series(spark, scratch + place))
    again = rows_of(job(spark, small_dir, output_dir=scratch))
    after = rows_of(export_jobs.published_series(spark, scratch + place))
    assert again == rows_of(job(spark, small_dir)) and before != after
    assert after == rows_of(export_jobs.published_series(spark, _fresh(spark, job, small_dir) + place))


def _fresh(spark, job, tables):
    from uptake.session import work_dir
    folder = work_dir(spark, "fresh")
    job(spark, tables, output_dir=folder)
    return folder


def test_reports_are_those_of_the_last_run(spark, small_dir, half_dir, scratch):
    for tables in (half_dir, small_dir):
        overview = export_jobs.summary_statistics(spark, tables, output_dir=scratch)
        sample = evaluation_jobs.review_band_export(spark, tables, n=5, output_dir=scratch)
    written = spark.read.option("header", True).csv(published(spark, f"{scratch}/overview"))
    assert sorted((r["Agent"], int(r["Merged Repos"])) for r in written.collect()) == sorted(
        (r.agent, r.merged_rows) for r in overview.collect())
    assert overview.agg(F.sum("prediction_rows")).first()[0] == read_table(spark, small_dir, "predictions").count()
    picked = spark.read.option("header", True).csv(published(spark, f"{scratch}/sample"))
    assert sorted(r.nwo for r in picked.collect()) == sorted(r.nwo for r in sample.collect())


def test_models_are_those_of_the_last_run(spark, small_dir, half_dir, scratch):
    for tables in (half_dir, small_dir):
        sectors = evaluation_jobs.industry_classification(spark, tables, output_dir=f"{scratch}/a")
        calibrated = evaluation_jobs.confidence_calibration(spark, tables, output_dir=f"{scratch}/b")
    assert sorted(complete_versions(spark, f"{scratch}/a/model")) == [1, 2]
    from uptake.operators import detection, evaluation, modeling
    model = PipelineModel.load(published(spark, f"{scratch}/a/model"))
    texts = detection.latest_classifier_text(read_table(spark, small_dir, "repositories"))
    assert rows_of(modeling.score_repositories(model, texts)) == rows_of(sectors)
    curve = IsotonicRegressionModel.load(published(spark, f"{scratch}/b/model"))
    assert rows_of(evaluation.apply_calibration(curve, read_table(spark, small_dir, "predictions"))) == rows_of(calibrated)
