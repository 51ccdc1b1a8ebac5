"""Sector-code jobs over a table column: normalise, validate, describe, map, label.

All lookups are literal maps evaluated inside the projection, so these are
narrow, codegen'd transformations with no join or shuffle; only
``unmapped_codes`` and ``label_sectors`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions import taxonomy as tx


def normalize_codes(df: DataFrame, code_col: str = "predicted_naics") -> DataFrame:
    """Adds ``normalized_code``: stripped, cut to two characters when longer and not a range."""
    return df.withColumn("normalized_code", tx.normalize_code(F.col(code_col)))


def validate_codes(df: DataFrame, code_col: str = "predicted_naics") -> DataFrame:
    """Adds ``is_valid``: the stripped code is one of the 27 accepted codes (no truncation)."""
    return df.withColumn("is_valid", tx.is_accepted_code(F.col(code_col)))


def describe_codes(df: DataFrame, code_col: str = "predicted_naics", strip: bool = False) -> DataFrame:
    """Adds the long ``description``; null for unknown or null codes."""
    return df.withColumn("description", tx.describe_code(F.col(code_col), strip=strip))


def unmapped_codes(df: DataFrame, code_col: str = "predicted_naics") -> DataFrame:
    """Each code value (null included) that has no description, with its row count.

    The lookup is the exact, unstripped one of ``describe_codes(strip=False)``.
    """
    missing = df.where(tx.describe_code(F.col(code_col)).isNull())
    return missing.groupBy(F.col(code_col).alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))


def canonical_sector_codes(df: DataFrame, code_col: str = "predicted_naics") -> DataFrame:
    """Adds ``sector_code``: the report sector of the normalised code, or null."""
    return df.withColumn("sector_code", tx.sector_of(tx.normalize_code(F.col(code_col))))


def label_sectors(df: DataFrame, code_col: str = "predicted_naics") -> DataFrame:
    """Display name and colour of each distinct non-null code, with fallbacks."""
    codes = df.where(F.col(code_col).isNotNull()).select(F.col(code_col).alias("code")).distinct()
    return codes.select(
        "code",
        tx.display_name(F.col("code")).alias("name"),
        tx.display_color(F.col("code")).alias("color"),
    )
