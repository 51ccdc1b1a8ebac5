"""Detection jobs over activity and the rules table: (spark, tables_dir, ...) -> DataFrame.

Jobs whose purpose is a table (detections, first uses, current activity,
current repositories) write it as a new snapshot version under
``output_dir`` and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import detection as dt
from uptake.session import work_dir
from uptake.sources.sinks import read_snapshot, materialize, write_snapshot
from uptake.sources.tables import read_table


def _detections(spark: SparkSession, tables_dir: str, detections_path: str | None = None) -> DataFrame:
    """Detections from raw activity, or from a table ``attribution_detection`` wrote.

    Reading the written table lets a pipeline match the rules once and feed
    every downstream report from it.
    """
    if detections_path:
        return spark.read.parquet(detections_path).select(*dt.DETECTION_COLUMNS)
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return dt.detect(read_table(spark, tables_dir, "activity"), rules)


def activity_dedup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current version of every commit and pull request."""
    current = dt.current_versions(read_table(spark, tables_dir, "activity"))
    return materialize(current, output_dir or work_dir(spark, "activity_current"))


def attribution_detection(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the detections table: each current activity with every agent whose rule matches."""
    det = _detections(spark, tables_dir).select(*dt.DETECTION_COLUMNS)
    return materialize(det, output_dir or work_dir(spark, "detections"))


def first_use_derivation(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         start: str = dt.COLLECTION_START, end: str = dt.COLLECTION_END,
                         detections_path: str | None = None) -> DataFrame:
    """Write the derived first-use table, one partition per agent, as a new version."""
    derived = dt.derive_first_use(_detections(spark, tables_dir, detections_path), start, end)
    return materialize(derived, output_dir or work_dir(spark, "first_use"), partition_by=["agent"])


def detection_volume(spark: SparkSession, tables_dir: str, detections_path: str | None = None) -> DataFrame:
    """Per agent: attributed PRs, commits and distinct repositories."""
    return dt.detection_volume(_detections(spark, tables_dir, detections_path))


def monthly_detection_volume(spark: SparkSession, tables_dir: str,
                             detections_path: str | None = None) -> DataFrame:
    """Per agent, month and kind: detections and distinct repositories."""
    return dt.monthly_detection_volume(_detections(spark, tables_dir, detections_path))


def detection_review_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 20250101,
                            output_dir: str | None = None, detections_path: str | None = None) -> DataFrame:
    """Write a seeded uniform sample of n detections per agent for hand review.

    Sampling takes several passes, so detections not written yet are matched and written first.
    """
    detections = _detections(spark, tables_dir, detections_path)
    if not detections_path:
        detections = materialize(detections, work_dir(spark, "detections"))
    sample = dt.review_sample(detections, read_table(spark, tables_dir, "activity"), n, seed)
    return materialize(sample, output_dir or work_dir(spark, "detection_review_sample"))


def detection_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: share of hand-reviewed detections judged correct."""
    return dt.detection_precision(read_table(spark, tables_dir, "reviews"))


def repository_selection(spark: SparkSession, tables_dir: str,
                         start: str = dt.SELECTION_START, end: str = dt.COLLECTION_END,
                         detections_path: str | None = None) -> DataFrame:
    """Latest metadata of repositories with an attributed commit or PR in the period."""
    return dt.select_repositories(_detections(spark, tables_dir, detections_path),
                                  read_table(spark, tables_dir, "repositories"), start, end)


def repository_snapshot_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current repository table: one row per nwo, newest crawl winning."""
    latest = dt.latest_crawls(read_table(spark, tables_dir, "repositories"))
    return materialize(latest, output_dir or work_dir(spark, "repositories_current"))


def first_use_reconciliation(spark: SparkSession, tables_dir: str,
                             detections_path: str | None = None) -> DataFrame:
    """Per agent: agreement between the delivered and the derived first-use tables."""
    return dt.reconcile_first_use(read_table(spark, tables_dir, "first_use"),
                                  dt.derive_first_use(_detections(spark, tables_dir, detections_path)))


def first_use_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    detections_path: str | None = None) -> DataFrame:
    """Upsert derived first uses into the first-use table and publish the merged version.

    The merged table is written as the next snapshot version, which
    replaces the previous one atomically for readers; rerunning after a
    stop recomputes the same rows.
    """
    root = output_dir or work_dir(spark, "first_use_merged")
    existing = read_table(spark, tables_dir, "first_use").select("nwo", "agent", "first_use_date")
    published = read_snapshot(spark, root, existing.schema)
    if published is not None:  # keys that an earlier run merged stay
        existing = existing.unionByName(published.select(*existing.columns))
    merged = dt.merge_first_use(existing,
                                dt.derive_first_use(_detections(spark, tables_dir, detections_path)))
    path = write_snapshot(merged, root, partition_by=["agent"])
    return spark.read.schema(merged.schema).parquet(path).select("nwo", "agent", "first_use_date")


def build_classifier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's classifier input text (description, topics, README head)."""
    return dt.latest_classifier_text(read_table(spark, tables_dir, "repositories"))
