"""Adoption-series jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet file per input table (``first_use.parquet``,
``predictions.parquet``, ...). Jobs that write files take an ``output_dir``;
without one they write to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.functions.timefmt import utc_month
from uptake.operators import adoption as ad
from uptake.sources.tables import read_table


def load_adoption_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "first_use"), read_table(spark, tables_dir, "predictions")


def cumulative_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, month and sector: new adoptions and the running total over the
    zero-filled grid of observed months and sectors."""
    return ad.cumulative_by_industry(*load_adoption_inputs(spark, tables_dir))


def join_adoptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first-use row paired with every prediction row of the same agent and repository."""
    return ad.join_adoptions(*load_adoption_inputs(spark, tables_dir))


def high_confidence_adoption(spark: SparkSession, tables_dir: str,
                             min_confidence: float = 0.7) -> DataFrame:
    """The cumulative series counting only predictions with confidence above a threshold."""
    first_use, predictions = load_adoption_inputs(spark, tables_dir)
    return ad.cumulative_by_industry(
        first_use, ad.high_confidence_predictions(predictions, min_confidence)
    )


def adoption_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first-use row with the UTC calendar month of its date."""
    fu = read_table(spark, tables_dir, "first_use")
    return fu.select("nwo", "agent", "first_use_date", utc_month("first_use_date").alias("month"))


def monthly_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and month: new adoptions over all sectors and the running total."""
    return ad.monthly_adoption(ad.adoption_counts(*load_adoption_inputs(spark, tables_dir)))
