"""String expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: every Unicode white space plus the ASCII
# separators 0x1C-0x1F, the same set Python's str.strip() removes. Spark's
# trim() only removes blanks, so it is not used for codes or descriptions.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(c, rf"^{WS}+|(?<!{WS}){WS}+$", "")


def tokens(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; [] for blank text."""
    stripped = strip_ws(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"{WS}+")
    )
