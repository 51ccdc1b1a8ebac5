"""Jobs that estimate what the adoption counts can't show: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import detection as dt
from uptake.operators import estimates, phases, propagation, reports, rule_candidates
from uptake.operators.adoption import adoption_counts
from uptake.sources.tables import read_table


def undetected_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many adopting repositories the attribution rules probably miss."""
    rules = read_table(spark, tables_dir, "detection_rules")
    detections = dt.detect(read_table(spark, tables_dir, "activity"), dt.load_rules(rules))
    return estimates.undetected_adoption(detections, rules)


def time_to_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of repositories that have adopted an agent by the time it has been available to them."""
    return estimates.time_to_adoption(read_table(spark, tables_dir, "first_use"),
                                      read_table(spark, tables_dir, "repositories"))


def sector_share_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure each agent's sector shares and ranks are."""
    return estimates.sector_share_intervals(read_table(spark, tables_dir, "first_use"),
                                            read_table(spark, tables_dir, "predictions"))


def ambiguous_sectors(spark: SparkSession, tables_dir: str, error: float = 0.1) -> DataFrame:
    """All plausible sectors of every scored repository."""
    return estimates.ambiguous_sectors(read_table(spark, tables_dir, "class_scores"),
                                       read_table(spark, tables_dir, "verified_labels"), error)


def sparse_repository_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors of repositories with little metadata, from the other repositories of their authors."""
    return propagation.sparse_repository_sectors(*[read_table(spark, tables_dir, name) for name in (
        "activity", "repositories", "predictions")])


def attribution_candidates(spark: SparkSession, tables_dir: str, min_repos: int = 3, min_score: float = 10.83) -> DataFrame:
    """Message lines, authors and branch prefixes that may deserve an attribution rule."""
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    return rule_candidates.attribution_candidates(read_table(spark, tables_dir, "activity"), rules, min_repos, min_score)


def adoption_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases of steady growth in each sector's monthly adoption."""
    return phases.adoption_turning_points(reports.adoption_growth(adoption_counts(
        read_table(spark, tables_dir, "first_use"), read_table(spark, tables_dir, "predictions"))))
