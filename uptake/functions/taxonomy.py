"""NAICS sector vocabulary and the column expressions built on it.

The vocabularies are small, fixed and independent of the data, so they are
kept as literal maps inside expressions (codegen'd lookups, no join and no
shuffle). ``taxonomy_table`` exposes the same facts as a DataFrame for jobs
that want to join or list them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.text import strip_ws

# Long descriptions of the 27 accepted NAICS codes: the 24 two-digit codes
# plus the three range codes.
LONG_DESCRIPTIONS: dict[str, str] = {
    "11": "Agriculture, Forestry, Fishing and Hunting",
    "21": "Mining, Quarrying, and Oil and Gas Extraction",
    "22": "Utilities",
    "23": "Construction",
    "31": "Manufacturing",
    "32": "Manufacturing",
    "33": "Manufacturing",
    "31-33": "Manufacturing",
    "42": "Wholesale Trade",
    "44": "Retail Trade",
    "45": "Retail Trade",
    "44-45": "Retail Trade",
    "48": "Transportation and Warehousing",
    "49": "Transportation and Warehousing",
    "48-49": "Transportation and Warehousing",
    "51": "Information",
    "52": "Finance and Insurance",
    "53": "Real Estate and Rental and Leasing",
    "54": "Professional, Scientific, and Technical Services",
    "55": "Management of Companies and Enterprises",
    "56": "Administrative and Support and Waste Management Services",
    "61": "Educational Services",
    "62": "Health Care and Social Assistance",
    "71": "Arts, Entertainment, and Recreation",
    "72": "Accommodation and Food Services",
    "81": "Other Services (except Public Administration)",
    "92": "Public Administration",
}

ACCEPTED_CODES: list[str] = list(LONG_DESCRIPTIONS)

# The 24 two-digit codes (no ranges).
PRIMARY_CODES: list[str] = [
    "11", "21", "22", "23", "31", "32", "33", "42", "44", "45",
    "48", "49", "51", "52", "53", "54", "55", "56", "61", "62",
    "71", "72", "81", "92",
]

# The 20 report sectors, in the order classifier scores use.
SECTOR_CODES: list[str] = [
    "11", "21", "22", "23", "31-33", "42", "44-45", "48-49", "51", "52",
    "53", "54", "55", "56", "61", "62", "71", "72", "81", "92",
]

# Two-digit codes that belong to a range sector.
RANGE_MEMBERS: dict[str, str] = {
    "31": "31-33", "32": "31-33", "33": "31-33",
    "44": "44-45", "45": "44-45",
    "48": "48-49", "49": "48-49",
}

# Sector titles used in the summary reports (shorter text for 56 and 81).
REPORT_LABELS: dict[str, str] = {
    "11": "Agriculture, Forestry, Fishing and Hunting",
    "21": "Mining, Quarrying, and Oil and Gas Extraction",
    "22": "Utilities",
    "23": "Construction",
    "31-33": "Manufacturing",
    "42": "Wholesale Trade",
    "44-45": "Retail Trade",
    "48-49": "Transportation and Warehousing",
    "51": "Information",
    "52": "Finance and Insurance",
    "53": "Real Estate and Rental and Leasing",
    "54": "Professional, Scientific, and Technical Services",
    "55": "Management of Companies and Enterprises",
    "56": "Administrative and Support Services",
    "61": "Educational Services",
    "62": "Health Care and Social Assistance",
    "71": "Arts, Entertainment, and Recreation",
    "72": "Accommodation and Food Services",
    "81": "Other Services",
    "92": "Public Administration",
}

# One- or two-word sector labels for charts and exported series.
SHORT_LABELS: dict[str, str] = {
    "11": "Agriculture",
    "21": "Mining",
    "22": "Utilities",
    "23": "Construction",
    "31-33": "Manufacturing",
    "42": "Wholesale Trade",
    "44-45": "Retail Trade",
    "48-49": "Transportation",
    "51": "Information",
    "52": "Finance",
    "53": "Real Estate",
    "54": "Professional Services",
    "55": "Management",
    "56": "Admin Services",
    "61": "Education",
    "62": "Healthcare",
    "71": "Entertainment",
    "72": "Accommodation",
    "81": "Other Services",
    "92": "Public Admin",
}

# Series colours of the exported documents; sector 55 has none.
SECTOR_COLORS: dict[str, str] = {
    "54": "#2E86AB",
    "51": "#A23B72",
    "52": "#F18F01",
    "61": "#C73E1D",
    "71": "#6A0572",
    "56": "#95C623",
    "81": "#5C8001",
    "48-49": "#7B2D8E",
    "44-45": "#00A6A6",
    "62": "#E36397",
    "31-33": "#8B4513",
    "92": "#4A7C59",
    "11": "#DAA520",
    "72": "#FF6B6B",
    "53": "#20B2AA",
    "22": "#4169E1",
    "23": "#CD853F",
    "42": "#708090",
    "21": "#2F4F4F",
}

FALLBACK_COLOR = "#666666"
UNKNOWN_LABEL = "Unknown"


def _map_literal(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])


def lookup(values: dict[str, str], code: Column) -> Column:
    """Map lookup that yields null for a missing or null key."""
    return F.try_element_at(_map_literal(values), code)


def normalize_code(code: Column) -> Column:
    """Strip white space; cut to two characters when longer and not a range.

    Null stays null. No validation: '3361' becomes '33', not '31-33'.
    """
    s = strip_ws(code)
    return F.when((F.length(s) > 2) & ~s.contains("-"), F.substring(s, 1, 2)).otherwise(s)


def is_accepted_code(code: Column) -> Column:
    """True when the stripped code is one of the 27 accepted codes; false for null."""
    return F.coalesce(strip_ws(code).isin(ACCEPTED_CODES), F.lit(False))


def describe_code(code: Column, strip: bool = False) -> Column:
    """Long description of a code, null on a miss; optionally strip it first."""
    return lookup(LONG_DESCRIPTIONS, strip_ws(code) if strip else code)


def sector_of(code: Column) -> Column:
    """Report sector of a normalised code: 31/32/33 give 31-33 and so on; null if not accepted."""
    return F.when(code.isin(SECTOR_CODES), code).otherwise(lookup(RANGE_MEMBERS, code))


def report_label(code: Column) -> Column:
    """Sector title of the summary reports, 'Unknown' for any other code."""
    return F.coalesce(lookup(REPORT_LABELS, code), F.lit(UNKNOWN_LABEL))


def display_name(code: Column) -> Column:
    """'CODE: short label', or 'CODE: CODE' when the code has no label."""
    return F.concat(code, F.lit(": "), F.coalesce(lookup(SHORT_LABELS, code), code))


def display_color(code: Column) -> Column:
    return F.coalesce(lookup(SECTOR_COLORS, code), F.lit(FALLBACK_COLOR))


def taxonomy_table(spark: SparkSession) -> DataFrame:
    """All 27 accepted codes with their flags, sector and labels.

    ``is_primary`` and ``is_sector`` turn the table into the primary-code
    and sector lists by a filter.
    """
    rows = []
    for code, desc in LONG_DESCRIPTIONS.items():
        sector = code if code in SECTOR_CODES else RANGE_MEMBERS[code]
        rows.append((
            code, desc, code in PRIMARY_CODES, code in SECTOR_CODES, sector,
            REPORT_LABELS.get(code), SHORT_LABELS.get(code), SECTOR_COLORS.get(code),
        ))
    schema = (
        "code STRING, description STRING, is_primary BOOLEAN, is_sector BOOLEAN, "
        "sector_code STRING, report_label STRING, short_label STRING, color STRING"
    )
    return spark.createDataFrame(rows, schema)
