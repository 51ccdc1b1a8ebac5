"""Further adoption views: sector mix by language, time to first use, rule yield."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.quantiles import exact_median
from uptake.operators.detection import latest_crawls

SECONDS_PER_DAY = 86_400.0


def adoption_by_language(first_use: DataFrame, predictions: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per agent, sector and repository language (latest crawl; null when unknown):
    adoption rows and distinct adopting repositories.

    Both inputs are reduced to (agent, nwo[, code]) counts before the join,
    so a repository's repeated rows never multiply row by row.
    """
    fu = (first_use.where(F.col("nwo").isNotNull() & F.col("first_use_date").isNotNull())
          .groupBy("agent", "nwo").agg(F.count(F.lit(1)).alias("fu_n")))
    pr = (predictions.where(F.col("nwo").isNotNull() & F.col("predicted_naics").isNotNull())
          .groupBy("agent", "nwo", F.col("predicted_naics").alias("code"))
          .agg(F.count(F.lit(1)).alias("pr_n")))
    lang = latest_crawls(repositories.select("nwo", "language", "collected_at")).select("nwo", "language")
    return (
        fu.join(pr, ["agent", "nwo"]).join(lang, "nwo", "left")
        .groupBy("agent", "code", "language")
        .agg(F.sum(F.col("fu_n") * F.col("pr_n")).alias("adoptions"), F.count(F.lit(1)).alias("repos"))
    )


def first_use_lag(first_use: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per agent: days from a repository's creation (latest crawl) to its first use.

    One value per (agent, nwo): the earliest non-null first-use date. Reports
    the number of repositories, mean and exact median lag in days, and the
    share adopted within 30 days of creation. Negative lags (first use
    before the recorded creation) are kept, as they flag clock or crawl issues.
    """
    fu = (first_use.where(F.col("nwo").isNotNull())
          .groupBy("agent", "nwo").agg(F.min("first_use_date").alias("first_use_date"))
          .where(F.col("first_use_date").isNotNull()))
    created = latest_crawls(repositories.select("nwo", "created_at", "collected_at")).select("nwo", "created_at")
    lag = (F.unix_micros("first_use_date") - F.unix_micros("created_at")) / F.lit(SECONDS_PER_DAY * 1e6)
    days = fu.join(created, "nwo").select("agent", lag.alias("lag_days"))
    lag_days = F.col("lag_days")
    out = exact_median(days, ["agent"], "lag_days", extra_aggs=(
        F.count(F.lit(1)).alias("repos"),
        F.avg(lag_days).alias("mean_days"),
        (F.count_if(lag_days <= 30) / F.count(F.lit(1))).alias("share_within_30_days"),
    ))
    return out.select("agent", "repos", "mean_days", F.col("median").alias("median_days"),
                      "share_within_30_days")


def detection_rule_hits(detections: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: detections it is part of, and those where it is its agent's only match; 0 if none."""
    hits = (
        detections.select("agent", "rule_ids", F.explode("rule_ids").alias("rule_id"))
        .groupBy("rule_id", "agent")
        .agg(F.count(F.lit(1)).alias("detections"),
             F.count_if(F.size("rule_ids") == 1).alias("sole_match"))
    )
    return rules.select("rule_id", "agent").join(hits, ["rule_id", "agent"], "left").fillna(0, ["detections", "sole_match"])


# Star bands of a repository, smallest first.
STAR_BANDS = [(0, 0, "0"), (1, 9, "1-9"), (10, 99, "10-99"), (100, 999, "100-999")]
TOP_BAND = (1000, "1000+")


def star_band(stars):
    band = F.when(stars >= TOP_BAND[0], F.lit(TOP_BAND[1]))
    for lo, hi, label in reversed(STAR_BANDS):
        band = F.when(stars.between(lo, hi), F.lit(label)).otherwise(band)
    return F.coalesce(band, F.lit("unknown"))


def adoption_by_size(first_use: DataFrame, predictions: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per agent, sector and star band of the repository (latest crawl; 'unknown'
    without one): adoption rows and distinct adopting repositories."""
    fu = (first_use.where(F.col("nwo").isNotNull() & F.col("first_use_date").isNotNull())
          .groupBy("agent", "nwo").agg(F.count(F.lit(1)).alias("fu_n")))
    pr = (predictions.where(F.col("nwo").isNotNull() & F.col("predicted_naics").isNotNull())
          .groupBy("agent", "nwo", F.col("predicted_naics").alias("code"))
          .agg(F.count(F.lit(1)).alias("pr_n")))
    stars = latest_crawls(repositories.select("nwo", "stars", "collected_at")).select("nwo", "stars")
    return (
        fu.join(pr, ["agent", "nwo"]).join(stars, "nwo", "left")
        .groupBy("agent", "code", star_band(F.col("stars")).alias("star_band"))
        .agg(F.sum(F.col("fu_n") * F.col("pr_n")).alias("adoptions"), F.count(F.lit(1)).alias("repos"))
    )


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per agent: detections with two or more verdicts, how many got the same
    verdict every time, and that share (null when none was reviewed twice)."""
    per_detection = (
        reviews.where(F.col("is_correct").isNotNull())
        .groupBy("agent", "activity_id")
        .agg(F.count(F.lit(1)).alias("verdicts"),
             (F.min(F.col("is_correct").cast("int")) == F.max(F.col("is_correct").cast("int"))).alias("same"))
    )
    agents = reviews.select("agent").distinct()
    twice = per_detection.where(F.col("verdicts") >= 2).groupBy("agent").agg(
        F.count(F.lit(1)).alias("reviewed_twice"), F.count_if("same").alias("agreeing"))
    return (
        agents.join(twice, "agent", "left")
        .select("agent", F.coalesce("reviewed_twice", F.lit(0)).alias("reviewed_twice"),
                F.coalesce("agreeing", F.lit(0)).alias("agreeing"))
        .withColumn("agreement", F.try_divide(F.col("agreeing").cast("double"),
                                              F.col("reviewed_twice").cast("double")))
    )
