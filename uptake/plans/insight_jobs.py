"""Further adoption views: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import detection as dt
from uptake.operators import insights
from uptake.sources.tables import read_table


def adoption_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoptions per agent, sector and repository language."""
    return insights.adoption_by_language(read_table(spark, tables_dir, "first_use"),
                                         read_table(spark, tables_dir, "predictions"),
                                         read_table(spark, tables_dir, "repositories"))


def first_use_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: days from repository creation to first use."""
    return insights.first_use_lag(read_table(spark, tables_dir, "first_use"),
                                  read_table(spark, tables_dir, "repositories"))


def detection_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribution rule: detections it takes part in and those it alone explains."""
    rules = read_table(spark, tables_dir, "detection_rules")
    found = dt.detect(read_table(spark, tables_dir, "activity"), dt.load_rules(rules))
    return insights.detection_rule_hits(found, rules)


def adoption_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoptions per agent, sector and repository star band."""
    return insights.adoption_by_size(read_table(spark, tables_dir, "first_use"),
                                     read_table(spark, tables_dir, "predictions"),
                                     read_table(spark, tables_dir, "repositories"))


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: agreement between repeated hand reviews of one detection."""
    return insights.reviewer_agreement(read_table(spark, tables_dir, "reviews"))
