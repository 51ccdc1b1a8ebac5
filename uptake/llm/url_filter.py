"""Judges page urls by long rule lists without joining them: Bloom filter cascades.

A Bloom filter of the listed keys also lets some other keys through. The next filter holds exactly
those of the corpus's keys, the third the listed keys which that one lets through, and so on until
none is left. For every key of the corpus the cascade then answers as the list itself would.
"""

from __future__ import annotations

import json
import math
import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

#: A filter is sent to every task; a list of about 20 million rules fits.
MAX_FILTER_BYTES = 128 * 1024 * 1024
MAX_LEVELS = 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


class _Filter:
    """A Bloom filter over pairs of 64-bit hashes; ``level`` makes its hash functions its own."""

    def __init__(self, keys: int, false_share: float, level: int):
        self.salt = np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
        self.probes = max(1, round(-math.log2(false_share)))
        self.bits = max(64, math.ceil(1.45 * keys * -math.log2(false_share)))
        if self.bits > 8 * MAX_FILTER_BYTES:
            raise ValueError(f"{keys} keys need a filter of {self.bits // 8} bytes; at most {MAX_FILTER_BYTES} "
                             "are sent to tasks. Filter by parts of the list one after another.")
        self.words = np.zeros(self.bits // 64 + 1, np.uint64)

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = (first ^ self.salt) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        steps = np.arange(self.probes, dtype=np.uint64)[:, None]
        return (mixed + steps * (second | np.uint64(1))) % np.uint64(self.bits)

    def fill(self, keys: DataFrame) -> _Filter:
        """Each task sets its keys' bits; Spark joins the tasks' words."""
        def words(batches):
            for batch in batches:
                at = self.places(*(c.to_numpy().view(np.uint64) for c in batch.columns)).ravel()
                found, where = np.unique(at >> np.uint64(6), return_inverse=True)
                bits = np.zeros(len(found), np.uint64)
                np.bitwise_or.at(bits, where, np.uint64(1) << (at & np.uint64(63)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

        joined = keys.select("first", "second").mapInArrow(words, "word long, bits long")
        for word, bits in joined.groupBy("word").agg(F.bit_or("bits")).collect():
            self.words[word] = np.int64(bits).view(np.uint64)
        return self

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = self.places(first, second)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both: key string column)."""

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_rows: int):
        spark = listed.sparkSession
        listed = _hashed(listed.distinct())
        n = listed.count()
        self.levels: list[_Filter] = []
        if not n:
            return
        # so few keys slip through the first filter that the others stay smaller than it
        self.levels.append(_Filter(n, min(0.5, n * math.sqrt(0.5) / max(universe_rows, 1)), 0).fill(listed))
        through = _hashed(universe).where(self.column(F.col("first"), F.col("second"))).distinct()
        known = through.join(listed.withColumn("listed", F.lit(True)).select("key", "listed"), "key", "left")
        slipped = materialize(known.withColumn("listed", F.coalesce("listed", F.lit(False))),
                              work_dir(spark, "url-keys"))
        for level in range(1, MAX_LEVELS):
            # those that the filters so far place on the wrong side
            wrong = slipped.where(self.column(F.col("first"), F.col("second")) != F.col("listed"))
            if not (n := wrong.count()):
                return
            self.levels.append(_Filter(n, 0.5, level).fill(wrong))
        raise RuntimeError("two different keys share both hashes")

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter that lacks it decides."""
        listed, open_ = np.zeros(len(first), bool), np.ones(len(first), bool)
        for level, one in enumerate(self.levels):
            inside = one.holds(first, second)
            listed[open_ & ~inside] = level % 2
            open_ &= inside
        listed[open_] = len(self.levels) % 2
        return listed

    def column(self, first: Column, second: Column) -> Column:
        @F.pandas_udf("boolean")
        def listed(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(self.holds(first.to_numpy().view(np.uint64), second.to_numpy().view(np.uint64)))
        return listed(first, second)

    def each(self, first: Column, second: Column) -> Column:
        """For arrays with the hashes of several keys: whether each of them is listed."""
        @F.pandas_udf("array<boolean>")
        def listed(first: pd.Series, second: pd.Series) -> pd.Series:
            held = self.holds(*(np.concatenate(keys.to_numpy()).view(np.uint64) for keys in (first, second)))
            return pd.Series(np.split(held, np.cumsum(first.map(len))[:-1]))
        return listed(first, second)


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _hashed(keys: DataFrame) -> DataFrame:
    first, second = _hashes(F.col("key"))
    return keys.select("key", first.alias("first"), second.alias("second"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, the rule that decides (or null) and the verdict.

    ``rules`` has ``rule`` (a host and the start of a path, like ``example.net/en/``) and
    ``verdict`` (block or allow). A rule fits its host and all subdomains, if the path starts with
    the rule's. The longest fitting rule wins; a rule that is listed both ways blocks. Pages
    without a fitting rule get ``otherwise``: the cascades prove that none of their keys is listed.
    Repeated rows stay, other columns are dropped.
    """
    rules = rules.where(F.col("rule").isNotNull()).select(F.col("rule").alias("key"), "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule_host = F.substring_index("key", "/", 1)
    shapes = rules.select(F.size(F.split(rule_host, r"\.")), F.length("key") - F.length(rule_host)).distinct().collect()
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    # the only parts of a url that can be listed: so many labels of its host, so much of its path
    parts = F.from_json(F.lit(json.dumps(sorted(map(list, shapes)))), "array<array<int>>")
    keys = F.array_distinct(F.transform(parts, lambda part: F.concat(
        F.call_function("substring_index", "host", F.lit("."), -part[0]), F.left("path", part[1]))))
    pages = pages.withColumn("keys", keys)
    block, allow = (Cascade(rules.where(F.col("verdict") == kind).select("key"),
                            pages.select(F.explode("keys").alias("key")), pages.count() * len(shapes))
                    for kind in ("block", "allow"))
    hashes = F.transform("keys", lambda key: _hashes(key)[0]), F.transform("keys", lambda key: _hashes(key)[1])
    judged = pages.select("*", block.each(*hashes).alias("block"), allow.each(*hashes).alias("allow"))
    fitting = F.filter(F.arrays_zip("keys", "block", "allow"), lambda key: key.block | key.allow)
    best = F.array_max(F.transform(fitting, lambda key: F.struct(
        F.length(key["keys"]).alias("length"), key["keys"].alias("rule"), F.when(key.block, "block").otherwise("allow").alias("verdict"))))
    return judged.withColumn("best", best).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
