"""Sector-code jobs over the predictions table: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import codes
from uptake.sources.tables import read_table

_KEYS = ["nwo", "agent", "predicted_naics"]


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction's code in short form (stripped, cut to two characters)."""
    return codes.normalize_codes(_predictions(spark, tables_dir).select(*_KEYS))


def validate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction's code marked valid or not against the 27 accepted codes."""
    return codes.validate_codes(_predictions(spark, tables_dir).select(*_KEYS))


def describe_codes(spark: SparkSession, tables_dir: str, strip: bool = False) -> DataFrame:
    """Each prediction with the long sector description of its code."""
    return codes.describe_codes(_predictions(spark, tables_dir).select(*_KEYS), strip=strip)


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction codes without a description, with their row counts."""
    return codes.unmapped_codes(_predictions(spark, tables_dir).select("predicted_naics"))


def canonical_sector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction's raw code mapped to one of the 20 report sectors."""
    return codes.canonical_sector_codes(_predictions(spark, tables_dir).select(*_KEYS))


def label_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and colour for each code met in the predictions."""
    return codes.label_sectors(_predictions(spark, tables_dir).select("predicted_naics"))


def low_confidence_review(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                          output_dir: str | None = None) -> DataFrame:
    """Predictions with confidence below ``threshold``, written as a review list."""
    from uptake.operators.reports import low_confidence
    from uptake.session import work_dir
    from uptake.sources.sinks import materialize
    rows = low_confidence(_predictions(spark, tables_dir), threshold)
    return materialize(rows, output_dir or work_dir(spark, "low_confidence_review"))
