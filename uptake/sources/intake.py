"""Validated intake of delivered files: rows that fail go to a quarantine output.

Both splits come from one tagged DataFrame, so validity is computed by a
single projection; valid and quarantined rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.taxonomy import is_accepted_code
from uptake.functions.text import strip_ws

# ISO 8601 date-time: 'T' or a blank between date and time, optional
# fraction, optional 'Z' or numeric offset (+HH:MM, +HHMM or +HH).
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of an accepted ISO text, or null when the text does not parse.

    A value without an offset is taken as UTC by appending 'Z' before the
    cast, so the session time zone never applies. Fractions beyond the
    microsecond are truncated by the cast.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_DATETIME, i)

    offset = F.when(part(4) == "", F.lit("Z")).otherwise(part(4))
    canonical = F.concat(part(1), F.lit("T"), part(2), part(3), offset)
    return F.when(text.rlike(ISO_DATETIME), canonical.try_cast("timestamp"))


def legacy_first_use_import(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy first-use export -> (first_use rows, quarantined rows).

    ``repo_nwo`` becomes ``nwo`` and ``first_agent_commit`` becomes
    ``first_use_date``. Null text keeps the row with a null date; text that
    is empty or not an accepted ISO date-time is quarantined with the
    original text.
    """
    text = F.col("first_agent_commit")
    tagged = legacy.select(
        F.col("repo_nwo").alias("nwo"), "agent", text.alias("date_text"),
        parse_iso_utc(text).alias("first_use_date"),
    )
    ok = F.col("date_text").isNull() | F.col("first_use_date").isNotNull()
    good = tagged.where(ok).select("nwo", "agent", "first_use_date")
    bad = tagged.where(~ok).select(
        "nwo", "agent", "date_text", F.lit("unparseable date").alias("reason"))
    return good, bad


def predictions_intake(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions -> (valid rows with stripped codes, quarantined rows with a reason).

    Valid: the stripped code is one of the 27 accepted codes (no truncation)
    and confidence is null or a number in [0, 1] (NaN is invalid).
    """
    c = F.col("confidence")
    bad_code = ~is_accepted_code(F.col("predicted_naics"))
    bad_conf = c.isNotNull() & (F.isnan(c) | (c < 0) | (c > 1))
    reason = F.concat_ws(", ", F.when(bad_code, F.lit("bad code")),
                         F.when(bad_conf, F.lit("bad confidence")))
    tagged = predictions.withColumn("reason", reason)
    valid = (
        tagged.where(F.col("reason") == "")
        .withColumn("predicted_naics", strip_ws(F.col("predicted_naics")))
        .drop("reason")
    )
    quarantined = tagged.where(F.col("reason") != "")
    return valid, quarantined
