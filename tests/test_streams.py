"""Streaming jobs: the final table equals the batch job, and a restart resumes."""

import glob
import os
import shutil

import pytest
from oracle import spark_rows

from uptake.operators import detection as dt
from uptake.plans import detection_jobs, stream_jobs
from uptake.sources.schemas import ACTIVITY


@pytest.fixture(scope="module")
def delivery_dir(spark, sf_dir):
    """The activity table cut into six delivery files in ingested_at order, plus the rules."""
    from uptake.session import work_dir
    folder = work_dir(spark, "deliveries")
    act = spark.read.parquet(f"{sf_dir}/activity.parquet")
    # range partitions on ingested_at: file k holds the k-th sixth of the arrivals
    act.repartitionByRange(6, "ingested_at", "activity_id").write.parquet(f"{folder}/all")
    files = sorted(glob.glob(f"{folder}/all/part-*.parquet"))
    for part, path in enumerate(files, start=1):
        os.makedirs(f"{folder}/batch{part}")
        shutil.copy(path, f"{folder}/batch{part}/data.parquet")
    spark.read.parquet(f"{sf_dir}/detection_rules.parquet").write.parquet(f"{folder}/detection_rules.parquet")
    return folder


def _stream_from(spark, folder, parts, root, make):
    for p in parts:
        src = glob.glob(f"{folder}/batch{p}/*.parquet")[0]
        os.makedirs(f"{root}/in", exist_ok=True)
        shutil.copy(src, f"{root}/in/activity{p}.parquet")
    return make(f"{root}/in")


def test_dedup_stream_restarts(spark, sf_dir, delivery_dir, scratch):
    from uptake.streaming.activity_streams import dedup_stream

    def run(folder):
        return dedup_stream(spark, folder, f"{scratch}/table", files_per_batch=1)

    _stream_from(spark, delivery_dir, [1, 2, 3], scratch, run)
    final = _stream_from(spark, delivery_dir, [4, 5, 6], scratch, run)
    batch = dt.current_versions(spark.read.schema(ACTIVITY).parquet(f"{sf_dir}/activity.parquet"))
    assert spark_rows(final) == spark_rows(batch)
    # a rerun with nothing new changes nothing, and no delivery was taken twice
    assert spark_rows(run(f"{scratch}/in")) == spark_rows(batch)
    assert spark.read.parquet(f"{scratch}/table/deliveries").count() == spark.read.parquet(f"{sf_dir}/activity.parquet").count()


@pytest.mark.parametrize("name", ["detection_volume", "first_use", "usage_sessions"])
def test_detection_streams_restart(spark, sf_dir, delivery_dir, scratch, name):
    job = getattr(stream_jobs, f"{name}_stream")

    def run(folder):
        return job(spark, folder, f"{scratch}/work")

    os.makedirs(f"{scratch}/in")
    shutil.copytree(f"{delivery_dir}/detection_rules.parquet", f"{scratch}/in/detection_rules.parquet")
    # the newest deliveries come first
    early = spark_rows(_stream_from(spark, delivery_dir, [6, 5], scratch, run))
    out = spark_rows(_stream_from(spark, delivery_dir, [3, 4, 1, 2], scratch, run))
    assert out == spark_rows(job(spark, sf_dir)) != early
    batch = {"detection_volume": detection_jobs.detection_volume, "first_use": detection_jobs.first_use_derivation}
    if name in batch:
        assert out == spark_rows(batch[name](spark, sf_dir))


def test_sessions_end_after_a_gap(spark):
    from pyspark.sql import functions as F

    from uptake.operators.sessions import usage_sessions
    uses = [("x", "a", "2025-01-01T00:00:00Z", "p"), ("x", "a", "2025-01-08T00:00:00Z", "q"), ("x", "a", "2025-01-08T00:00:00Z", None),
            ("x", "a", "2025-01-15T00:00:00.000001Z", "p"), ("x", "a", "2025-01-16T00:00:00Z", "P"), ("x", "b", "2025-01-02T00:00:00Z", None),
            ("y", "a", "2025-01-02T00:00:00Z", "p"), ("x", "a", "2023-01-01T00:00:00Z", "p"), ("x", None, "2025-01-01T00:00:00Z", "p")]
    table = spark.createDataFrame(uses, "agent string, nwo string, ts string, author string").withColumn("ts", F.col("ts").cast("timestamp"))
    rows = usage_sessions(table).select("agent", "nwo", F.date_format("started_at", "MM-dd"), F.date_format("ended_at", "MM-dd"), "uses", "authors")
    assert sorted(map(tuple, rows.collect())) == [
        ("x", "a", "01-01", "01-08", 3, 2), ("x", "a", "01-15", "01-16", 2, 2), ("x", "b", "01-02", "01-02", 1, 0), ("y", "a", "01-02", "01-02", 1, 1)]


def test_monthly_adoption_stream_restarts(spark, sf_dir, scratch):
    from uptake.streaming.adoption_stream import monthly_adoption_stream
    fu = spark.read.parquet(f"{sf_dir}/first_use.parquet")
    halves = fu.randomSplit([0.5, 0.5], seed=4)
    predictions = spark.read.parquet(f"{sf_dir}/predictions.parquet")
    for name, half in zip(["a", "b"], halves):
        half.coalesce(1).write.parquet(f"{scratch}/parts/{name}")
    os.makedirs(f"{scratch}/in")

    def deliver(name):
        src = glob.glob(f"{scratch}/parts/{name}/part-*.parquet")[0]
        shutil.copy(src, f"{scratch}/in/first_use_{name}.parquet")

    deliver("a")
    first = monthly_adoption_stream(spark, f"{scratch}/in", predictions, scratch, f"{scratch}/ck",
                                    file_glob="first_use_*.parquet")
    assert first.count() > 0
    deliver("b")
    out = monthly_adoption_stream(spark, f"{scratch}/in", predictions, scratch, f"{scratch}/ck",
                                  file_glob="first_use_*.parquet")
    want = stream_jobs.monthly_adoption_stream(spark, sf_dir)
    assert spark_rows(out) == spark_rows(want)
