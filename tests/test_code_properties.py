"""Sector-code expressions against a plain-Python statement of the same rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from uptake.functions import taxonomy as tx
from uptake.functions.text import strip_ws, tokens

# white space of many kinds, digits, dashes and a few letters
ALPHABET = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　-0123456789ab"))
CODES = st.one_of(st.none(), st.text(ALPHABET, max_size=8), st.sampled_from(tx.ACCEPTED_CODES))


def py_normalize(code):
    if code is None:
        return None
    s = code.strip()
    return s[:2] if len(s) > 2 and "-" not in s else s


def py_sector(code):
    n = py_normalize(code)
    if n in tx.SECTOR_CODES:
        return n
    return tx.RANGE_MEMBERS.get(n)


@settings(max_examples=5, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=200))
def test_code_expressions_match_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    c = F.col("code")
    rows = df.select(
        "code", tx.normalize_code(c).alias("n"), tx.is_accepted_code(c).alias("v"),
        tx.sector_of(tx.normalize_code(c)).alias("s"), strip_ws(c).alias("t"),
    ).collect()
    for r in rows:
        assert r.t == (None if r.code is None else r.code.strip())
        assert r.n == py_normalize(r.code)
        assert r.v == (r.code is not None and r.code.strip() in tx.ACCEPTED_CODES)
        assert r.s == py_sector(r.code)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=100))
def test_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", tokens(F.col("t")).alias("k")).collect():
        assert r.k == r.t.split()
