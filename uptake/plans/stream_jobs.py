"""Streaming jobs run to completion over the files present (available-now trigger).

``tables_dir`` is watched as a file stream (``activity*.parquet`` /
``first_use*.parquet`` by default, so new delivery files dropped beside the
first ones are picked up by the next run). Progress and tables live in
``work_root`` (a fresh folder under ``spark.checkpoint.dir`` by default);
rerunning with the same ``work_root`` resumes from the saved progress and
publishes the result as its next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import detection as dt
from uptake.operators import sessions
from uptake.session import work_dir
from uptake.sources.sinks import materialize
from uptake.sources.tables import read_table
from uptake.streaming import activity_streams as acs
from uptake.streaming.adoption_stream import monthly_adoption_stream as adoption_counts_stream


def activity_dedup_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                          file_glob: str = "activity*.parquet") -> DataFrame:
    """Current version of every commit and PR, maintained over the activity stream."""
    root = work_root or work_dir(spark, "activity_dedup_stream")
    return materialize(acs.dedup_stream(spark, tables_dir, root, file_glob), f"{root}/current")


def _detections(spark: SparkSession, tables_dir: str, root: str, file_glob: str, also: tuple[str, ...] = ()) -> DataFrame:
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return acs.detection_stream(spark, tables_dir, rules, root, file_glob, also=also)


def detection_volume_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                            file_glob: str = "activity*.parquet") -> DataFrame:
    """Running per-agent detection counts over the activity stream."""
    root = work_root or work_dir(spark, "detection_volume_stream")
    return materialize(dt.detection_volume(_detections(spark, tables_dir, root, file_glob)), f"{root}/detection_volume")


def first_use_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                     file_glob: str = "activity*.parquet") -> DataFrame:
    """First-use dates kept current over the activity stream."""
    root = work_root or work_dir(spark, "first_use_stream")
    return materialize(dt.derive_first_use(_detections(spark, tables_dir, root, file_glob)), f"{root}/first_use")


def usage_sessions_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                          file_glob: str = "activity*.parquet", gap_days: int = 7) -> DataFrame:
    """Bursts of agent use per repository, kept current over the activity stream."""
    root = work_root or work_dir(spark, "usage_sessions_stream")
    detections = _detections(spark, tables_dir, root, file_glob, also=("author",))
    return materialize(sessions.usage_sessions(detections, gap_days), f"{root}/sessions")


def monthly_adoption_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                            file_glob: str = "first_use*.parquet") -> DataFrame:
    """Monthly adoptions per agent and sector over the first-use stream."""
    root = work_root or work_dir(spark, "monthly_adoption_stream")
    predictions = read_table(spark, tables_dir, "predictions")
    return adoption_counts_stream(spark, tables_dir, predictions, root, f"{root}/checkpoint",
                                  file_glob=file_glob)
