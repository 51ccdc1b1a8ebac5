"""Sector-code normalisation, validation, description and sector mapping."""

import pytest
from pyspark.sql import functions as F

from uptake.functions import taxonomy as tx

CASES = [
    # input, normalised, valid, described (strip), described (exact), sector
    (" 51 ", "51", True, "Information", None, "51"),
    ("541511", "54", False, None, None, "54"),
    ("3361", "33", False, None, None, "31-33"),
    ("31", "31", True, "Manufacturing", "Manufacturing", "31-33"),
    ("31-33", "31-33", True, "Manufacturing", "Manufacturing", "31-33"),
    ("54-1", "54-1", False, None, None, None),
    ("99", "99", False, None, None, None),
    ("5", "5", False, None, None, None),
    ("", "", False, None, None, None),
    ("\t44 ", "44", True, "Retail Trade", None, "44-45"),
    (" 54　", "54", True, "Professional, Scientific, and Technical Services", None, "54"),
    (None, None, False, None, None, None),
]


@pytest.fixture(scope="module")
def result(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "code string")
    c = F.col("code")
    out = df.select(
        "code", tx.normalize_code(c).alias("n"), tx.is_accepted_code(c).alias("v"),
        tx.describe_code(c, strip=True).alias("ds"), tx.describe_code(c).alias("de"),
        tx.sector_of(tx.normalize_code(c)).alias("s"),
    ).collect()
    return {r.code: (r.n, r.v, r.ds, r.de, r.s) for r in out}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_code_case(result, case):
    assert result[case[0]] == case[1:]


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "code string")
    once = df.select(tx.normalize_code(F.col("code")).alias("c"))
    twice = once.select(tx.normalize_code(F.col("c")).alias("c"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_taxonomy_lists(spark):
    t = tx.taxonomy_table(spark)
    assert t.count() == 27
    assert t.where("is_primary").count() == 24
    assert t.where("is_sector").count() == 20
    assert {r.sector_code for r in t.collect()} == set(tx.SECTOR_CODES)
