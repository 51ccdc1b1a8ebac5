"""Groups near copies by SimHash, probing only where few bits can differ.

Two fingerprints within ``distance`` bits of each other must agree well on some part of the bits:
if the parts' thresholds plus one add up to ``distance`` + 1, they differ by no more than its
threshold on at least one part. Bits that go together are put in one part, and the thresholds are
those for which the fingerprints at hand give the fewest keys and candidates.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import connected_components
from uptake.session import work_dir
from uptake.sources.sinks import materialize

#: Fingerprints that share a key are compared in pairs up to this number of them.
DENSE = 5_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, words: int) -> int:
    """Each bit's majority over the XXH64 hashes of all shingles of ``words`` words; 0 without a word."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    shingles = [b" ".join(found)]
    if len(found) > words:
        shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    # count the values of each of the eight bytes, then the bits in them
    values = (hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel()
    ones = (np.bincount(values, minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint of every whole text, as a signed number."""
    def hashed(batches):
        for batch in batches:
            values = [simhash(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def bit_counts(nodes: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, over all of them."""
    def counted(batches):
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel().astype(np.int64))], ["at", "n"])

    counts = np.zeros(4096)
    for at, n in nodes.select("fingerprint").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    return counts.reshape(64, 64)


def _grouped(alike: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of even size, each grown by the bit most like those in it."""
    free, groups = set(range(64)), []
    for i in range(parts):
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < (64 + i) // parts:
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_parts(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each part to probe, by dynamic programming on the expected work."""
    n = max(n, 1)
    share = np.diag(together) / n
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    alike = np.abs(together / n - np.outer(share, share)) / np.maximum(spread, 1e-9)
    np.fill_diagonal(alike, 0)
    differ = 2 * share * (1 - share)
    plans = []
    for parts in range(1, distance + 2):
        best = {0: (0.0, [])}  # thresholds plus one, added up: work and parts so far
        for bits in _grouped(alike, parts):
            apart = np.array([1.0])  # chance that a pair differs in so many of these bits
            for bit in bits:
                apart = np.convolve(apart, [1 - differ[bit], differ[bit]])
            work = [0.0] + [n * sum(comb(len(bits), j) for j in range(t + 1)) + n * n / 2 * apart[:t + 1].sum()
                            for t in range(distance + 1)]
            options = [(spent + t, cost + work[t], [*chosen, (bits, t - 1)] if t else chosen)
                       for spent, (cost, chosen) in best.items() for t in range(distance + 2 - spent)]
            best = {}
            for spent, cost, chosen in options:
                if spent not in best or cost < best[spent][0]:
                    best[spent] = (cost, chosen)
        plans.append(best[distance + 1])
    return min(plans, key=lambda plan: plan[0])[1]


def _mask(bits) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def _flips(bits, most: int) -> list[int]:
    return [_mask(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _dense_links(nodes: DataFrame, distance: int) -> DataFrame:
    """All links among ``nodes`` by way of one hub for each value near them, never by pairs.

    Two fingerprints within ``distance`` bits have a value between them that is within half of it
    from one and the rest from the other. Every node near such a value is tied to the value's hub.
    """
    half = distance // 2
    near, far = (nodes.select("fingerprint", F.explode(F.array(*map(F.lit, _flips(range(64), k)))).alias("flip"))
                 .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
                 for k in (half, distance - half))
    hubs = near.groupBy("value").agg(F.min("fingerprint").alias("a"))
    return far.join(hubs, "value").select("a", F.col("fingerprint").alias("b")).where("a != b").distinct()


def linked_fingerprints(nodes: DataFrame, distance: int = 3, dense: int = DENSE) -> DataFrame:
    """Links a, b that join all of ``nodes`` (distinct fingerprints) within ``distance`` bits.

    Every link is within the distance, and fingerprints within it are always in one component.
    Keys with more than ``dense`` fingerprints are linked through hubs instead of in pairs.
    """
    together = bit_counts(nodes)
    parts = plan_parts(nodes.count(), together, distance)
    value = F.col("fingerprint")
    keys = nodes.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(_mask(bits))).alias("key"))
        for i, (bits, _) in enumerate(parts)])))
    probes = nodes.select("fingerprint", F.explode(F.concat(*[
        F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_mask(bits)).alias("mask"), F.lit(flip).alias("flip"))
                  for flip in _flips(bits, most)]) for i, (bits, most) in enumerate(parts)])).alias("p")).select(
        "fingerprint", "p.part", value.bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key"))
    crowded = materialize(keys.groupBy("part", "key").count().where(F.col("count") > dense).select("part", "key"),
                          work_dir(nodes.sparkSession, "crowded-keys"))
    links = []
    if not crowded.isEmpty():
        members = probes.join(crowded, ["part", "key"], "left_semi").select("fingerprint").distinct()
        links.append(_dense_links(members, distance))
        keys = keys.join(crowded, ["part", "key"], "left_anti")
    a, b = probes.withColumnRenamed("fingerprint", "a"), keys.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    links.append(a.join(b, (a.part == b.part) & (a.key == b.key) & close).select("a", "b"))
    return links[0] if len(links) == 1 else links[0].unionByName(links[1])


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that
    links of at most ``distance`` differing bits lead to, its own included.

    Texts without a word (null, empty or blank) have fingerprint zero, which links like any other;
    repeated rows stay; other columns are dropped. Copies share one node of the graph.
    """
    spark = docs.sparkSession
    hashed = materialize(fingerprints(docs, words), work_dir(spark, "fingerprints"))
    nodes = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), work_dir(spark, "nodes"))
    found = connected_components(linked_fingerprints(nodes.select("fingerprint"), distance))
    rooted = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
