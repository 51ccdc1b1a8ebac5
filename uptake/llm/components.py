"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))


def _star(pairs: DataFrame) -> DataFrame:
    """Ties the neighbours of each node to the smallest of them and itself."""
    centres = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("centre"))
    return pairs.join(centres, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns a, b): node and component, the smallest node it reaches.

    Alternates two steps until nothing changes: tie each node's larger neighbours to its smallest
    neighbour, then each node and its smaller neighbours. A round costs a shuffle of the edges,
    which never become more, and long chains shrink by half or more. Each round is written, so a
    lost executor costs one round. Loops and repeated edges do no harm.
    """
    root = work_dir(edges.sparkSession, "components")
    edges, before = materialize(edges.where("a != b").distinct(), root), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        larger = _star(_both_ways(edges)).where("other > node").select(F.col("other").alias("a"), F.col("centre").alias("b"))
        pairs = larger.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
        smaller = _star(pairs).select(F.inline(F.array(
            F.struct(F.col("node").alias("a"), F.col("centre").alias("b")),
            F.struct(F.col("other").alias("a"), F.col("centre").alias("b")))))
        edges = materialize(smaller.where("a != b").distinct(), root)
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
