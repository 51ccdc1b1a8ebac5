"""Finds benchmark items inside documents, verbatim or lightly edited.

Windows as long as an item are fingerprinted (SimHash), looked up by blocks of bits that may differ
in a few places, and compared exactly. Only windows that share a shingle with an item of that length
are looked at: any other has a similarity of zero.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

SHINGLE = 5
#: Two texts with a similarity of 0.8 differ in 10 bits on average and in over 20 once in 3,000 times.
RADIUS, BLOCKS = 20, 8
#: Item shingles sent to every task at once (24 bytes each); more are looked up in several passes.
MAX_SHINGLES = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _places(rows: DataFrame) -> DataFrame:
    """A row for each shingle of ``words``: its hash and where it starts."""
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    spread = rows.select("*", F.explode(starts).alias("at"))
    return spread.withColumn("shingle", F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(SHINGLE)]))


def _shingles(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))


def simhash(words: Column) -> Column:
    """64-bit SimHash of the shingles of ``words``, each weighted by how often it occurs."""
    hashes = F.transform(_shingles(words), lambda s: F.xxhash64(s))
    one = F.lit(1).cast("long")

    def bit(b: Column) -> Column:
        mask = F.call_function("shiftleft", one, b)
        ones = F.size(F.filter(hashes, lambda h: h.bitwiseAND(mask) != 0))
        return F.when(2 * ones > F.size(hashes), mask).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def _weighted(words: Column) -> Column:
    """The shingles with the number of each occurrence, so that sets of them compare by weight."""
    shingles = _shingles(words)
    return F.transform(shingles, lambda s, i: F.concat_ws(
        "|", s, F.size(F.filter(F.slice(shingles, 1, i), lambda earlier: earlier == s)).cast("string")))


def _blocks(flips: int) -> Column:
    """Number, bits and flips of every block: all ways to change up to ``flips`` of its bits."""
    width = 64 // BLOCKS
    return F.array(*[F.struct(F.lit(b).alias("block"), F.lit(sum(1 << i for i in chosen)).alias("flip"))
                     for b in range(BLOCKS) for k in range(flips + 1) for chosen in combinations(range(width), k)])


def _keys(rows: DataFrame, flips: int) -> DataFrame:
    spread = rows.select("*", F.explode(_blocks(flips)).alias("b"))
    width = 64 // BLOCKS
    part = F.call_function("shiftright", F.col("fingerprint"), F.col("b.block") * width).bitwiseAND(F.lit(2**width - 1))
    return spread.select("*", F.col("b.block").alias("block"), part.bitwiseXOR(F.col("b.flip")).alias("bits")).drop("b")


def contaminated_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document and benchmark item found in it: doc_id, item_id, the first word of the most
    similar passage, its number of words and its similarity (weighted shingles of five words).

    Items with equal words count as one, under the smallest id. Items under five words can't be told
    from ordinary prose and are left out; so are null texts. Rows that share an id are one document.
    """
    spark = docs.sparkSession
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id")).withColumn("size", F.size("words"))
    items = materialize(items.withColumn("fingerprint", simhash(F.col("words"))), work_dir(spark, "benchmark-items"))
    shingles = materialize(_places(items).select("shingle", F.col("at").alias("item_at"), "size").distinct(),
                           work_dir(spark, "benchmark-shingles"))
    spread = _places(docs.select("doc_id", words_of(F.col("text")).alias("words")))
    passes = 1 + shingles.count() // MAX_SHINGLES
    found = None
    for i in range(passes):
        some = shingles.where(F.pmod("shingle", F.lit(passes)) == i) if passes > 1 else shingles
        start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
        windows = spread.join(F.broadcast(some), "shingle").select(
            "doc_id", start.alias("start"), "size", F.slice("words", start + 1, F.col("size")).alias("window"))
        found = windows if found is None else found.unionByName(windows)
    windows = materialize(found.distinct(), work_dir(spark, "benchmark-windows"))
    # copied passages are compared once
    passages = windows.select("window", "size").distinct().withColumn("fingerprint", simhash(F.col("window")))
    passages = materialize(passages, work_dir(spark, "benchmark-passages"))
    # few bytes, much work: the comparisons are spread over all cores, whatever their size
    cores, keys = 2 * spark.sparkContext.defaultParallelism, ["size", "block", "bits"]
    prints = items.select("fingerprint", "size").distinct()
    others = passages.select("fingerprint", "size").distinct()
    probes = _keys(others, 0).withColumnRenamed("fingerprint", "other").repartition(cores, *keys)
    near = _keys(prints, RADIUS // BLOCKS).repartition(cores, *keys).join(probes, keys).where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS).select("fingerprint", "other", "size").distinct()
    near = near.join(items, ["fingerprint", "size"]).join(
        passages.withColumnRenamed("fingerprint", "other"), ["other", "size"])
    pairs = near.select("item_id", "window", "size", _weighted(F.col("words")).alias("a"), _weighted(F.col("window")).alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    alike = pairs.withColumn("similarity", common / (F.size("a") + F.size("b") - common)).where(
        F.col("similarity") >= similarity).select("item_id", "window", "size", "similarity")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size"))
    return windows.join(alike, ["window", "size"]).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.size").alias("n_words"), "best.similarity")
