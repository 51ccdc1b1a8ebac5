"""Jobs that qualify the adoption counts: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.taxonomy import normalize_code, sector_of
from uptake.operators import comparisons, movement, revisions
from uptake.operators import detection as dt
from uptake.plans.evaluation_jobs import industry_classification
from uptake.sources.tables import read_table


def adoption_retention(spark: SparkSession, tables_dir: str, start: str = dt.COLLECTION_START,
                       end: str = dt.COLLECTION_END) -> DataFrame:
    """Adopting repositories that still use the agent in later months."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return comparisons.adoption_retention(dt.detect(read_table(spark, tables_dir, "activity"), rules), start, end)


def owner_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoption by repository owner beside repositories."""
    return comparisons.owner_adoption(read_table(spark, tables_dir, "first_use"),
                                      read_table(spark, tables_dir, "predictions"))


def error_adjusted_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoptions per sector, corrected for the classifier's measured errors."""
    return comparisons.error_adjusted_sectors(read_table(spark, tables_dir, "first_use"),
                                              read_table(spark, tables_dir, "predictions"),
                                              read_table(spark, tables_dir, "verified_labels"))


def model_version_impact(spark: SparkSession, tables_dir: str, old: str = "v1", new: str = "v2") -> DataFrame:
    """Repositories that move between sectors from one model version to another."""
    return comparisons.model_version_impact(read_table(spark, tables_dir, "class_scores"),
                                            read_table(spark, tables_dir, "verified_labels"), old, new)


def metadata_quality_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of sector predictions by the metadata that a repository has."""
    return comparisons.metadata_quality_accuracy(read_table(spark, tables_dir, "predictions"),
                                                 read_table(spark, tables_dir, "repositories"),
                                                 read_table(spark, tables_dir, "verified_labels"))


def sector_adoption_rate(spark: SparkSession, tables_dir: str, sectors_path: str | None = None) -> DataFrame:
    """Adopting repositories as a share of all crawled ones of their sector, which a classifier finds.

    ``sectors_path`` names predictions that ``industry_classification`` has written; without it, a
    classifier is trained first.
    """
    crawled = spark.read.parquet(sectors_path) if sectors_path else industry_classification(spark, tables_dir)
    sector = sector_of(normalize_code(F.col("predicted_naics"))).alias("sector")
    return comparisons.sector_adoption_rate(
        read_table(spark, tables_dir, "first_use"), read_table(spark, tables_dir, "predictions"),
        crawled.select("nwo", sector))


def usage_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the repositories of a sector use an agent once they have adopted it."""
    activity = read_table(spark, tables_dir, "activity")
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return comparisons.usage_intensity(dt.detect(activity, rules), activity,
                                       read_table(spark, tables_dir, "predictions"))


def first_use_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First uses known at each month's end beside those known today."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return revisions.first_use_revisions(read_table(spark, tables_dir, "activity"), rules)


def adoption_nowcast(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """How many adopting repositories recent months will have once late activity is in."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return revisions.adoption_nowcast(read_table(spark, tables_dir, "activity"), rules, as_of)


def agent_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories that stay with their main agent or move to another, by month."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return movement.agent_switching(dt.detect(read_table(spark, tables_dir, "activity"), rules))


def adoption_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New adopters with a contributor who had used the agent elsewhere."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return movement.adoption_spread(read_table(spark, tables_dir, "activity"), rules)
