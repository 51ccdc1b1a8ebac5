"""Report jobs over adoptions and confidences: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import adoption as ad
from uptake.operators import reports as rp
from uptake.plans.adoption_jobs import load_adoption_inputs
from uptake.sources.tables import read_table


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.adoption_counts(*load_adoption_inputs(spark, tables_dir))


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.month_code_grid(_counts(spark, tables_dir))


def industry_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: adoptions per sector, report title, printed share, rank."""
    return rp.industry_breakdown(_counts(spark, tables_dir))


def agent_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview line per agent: row counts, date range, leading sector, share."""
    return rp.agent_overview(*load_adoption_inputs(spark, tables_dir))


def confidence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: confidence mean, exact median, std, min, max and threshold counts."""
    return rp.confidence_stats(read_table(spark, tables_dir, "predictions"))


def approx_confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: approximate confidence deciles and quartiles."""
    return rp.approx_confidence_quantiles(read_table(spark, tables_dir, "predictions"))


def top_industries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per agent: the k sectors with the most adoptions, with short labels."""
    return rp.top_industries(_counts(spark, tables_dir), k)


def rank_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: the stacking order of sector series by final cumulative count."""
    return rp.rank_series(_grid(spark, tables_dir))


def recent_months(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Per agent: the n latest months of monthly adoption."""
    return rp.recent_months(ad.monthly_adoption(_counts(spark, tables_dir)), n)


def series_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-06") -> DataFrame:
    """The cumulative series of every agent cut at ``as_of`` (inclusive)."""
    return rp.series_as_of(ad.cumulative_by_industry(*load_adoption_inputs(spark, tables_dir)), as_of)


def dashboard_as_of(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Headline dashboard figures per agent as of a month (default: its last month)."""
    return rp.dashboard_as_of(ad.cumulative_by_industry(*load_adoption_inputs(spark, tables_dir)), as_of)


def adoption_chart_series(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Per agent and month: the top_n sector series plus 'Other', with legend labels."""
    return rp.adoption_chart_series(_grid(spark, tables_dir), top_n)


def sector_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, month and sector: the sector's share of the month's adoptions."""
    return rp.sector_monthly_share(_grid(spark, tables_dir))


def sector_rank_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and sector: adoptions, share and competition rank."""
    return rp.sector_rank_by_agent(_counts(spark, tables_dir))


def adoption_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change and acceleration per agent and sector."""
    return rp.adoption_growth(_counts(spark, tables_dir))


def month_industry_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month x sector adoption counts in wide form."""
    return rp.month_industry_pivot(_counts(spark, tables_dir))


def cross_agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct adopting repositories per agent and over all agents."""
    return rp.cross_agent_summary(ad.adopter_pairs(*load_adoption_inputs(spark, tables_dir)))


def agent_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories adopted by both agents of each agent pair."""
    return rp.agent_overlap(ad.adopter_pairs(*load_adoption_inputs(spark, tables_dir)))


def approx_distinct_adopters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct adopting repositories per agent and month."""
    return rp.approx_distinct_adopters(ad.adopter_months(*load_adoption_inputs(spark, tables_dir)))


def confidence_distribution(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per agent: histogram of confidence in equal-width bins."""
    return rp.confidence_distribution(read_table(spark, tables_dir, "predictions"), bins)
