"""Clean rows of the published data set: one per repository and agent, and why others stay out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.taxonomy import normalize_code, sector_of


def prediction_fault(code: Column, confidence: Column) -> Column:
    """Why a prediction isn't released; null if it is usable."""
    return (F.when(sector_of(normalize_code(code)).isNull(), "no sector")
            .when(~F.coalesce(confidence.between(0, 1), F.lit(True)), "confidence outside 0 to 1"))


def first_use_fault(date: Column) -> Column:
    """Why a first use isn't released; null if it is usable."""
    return F.when(date.isNull(), "no date")


def released_predictions(usable: DataFrame) -> DataFrame:
    """The most confident prediction per agent and repository, under its report sector; without any
    confidence, or at the same one, the smaller sector.

    ``min_by`` combines before the shuffle, so repeated rows cost one row a task.
    """
    sector = sector_of(normalize_code(F.col("predicted_naics")))
    rows = usable.withColumn("predicted_naics", sector)
    best = F.struct(F.col("confidence").isNull(), -F.col("confidence"), "predicted_naics")
    kept = F.struct("predicted_naics", "confidence", "repo_description", "repo_topics")
    return rows.groupBy("agent", "nwo").agg(F.min_by(kept, best).alias("v")).select("agent", "nwo", "v.*")


def released_first_uses(usable: DataFrame) -> DataFrame:
    """The earliest date per agent and repository."""
    return usable.groupBy("agent", "nwo").agg(F.min("first_use_date").alias("first_use_date"))


def release_counts(source: DataFrame, released: DataFrame) -> DataFrame:
    """Per agent of ``source``, which has a column ``fault``: its rows, those rejected, those repeated and
    those released."""
    rows = source.groupBy("agent").agg(F.count(F.lit(1)).alias("source_rows"), F.count("fault").alias("rejected_rows"))
    kept = released.groupBy("agent").agg(F.count(F.lit(1)).alias("kept"))
    file_rows = F.coalesce("kept", F.lit(0))
    return rows.join(kept, "agent", "left").select(
        "agent", "source_rows", "rejected_rows",
        (F.col("source_rows") - F.col("rejected_rows") - file_rows).alias("repeated_rows"), file_rows.alias("file_rows"))
