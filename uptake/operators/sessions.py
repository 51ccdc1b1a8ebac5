"""Bursts of agent use in a repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.detection import COLLECTION_END, COLLECTION_START, in_period


def usage_sessions(detections: DataFrame, gap_days: int = 7, start: str = COLLECTION_START,
                   end: str = COLLECTION_END) -> DataFrame:
    """Per agent, repository and session: first and last use, uses and distinct authors.

    A use more than ``gap_days`` after the one before starts a new session. Uses within one stretch of that
    length always belong together, so they are counted first: a busy repository is left with a row per
    stretch, which is all that has to be put in order. Needs the detections' ``author``.
    """
    gap = gap_days * 86_400_000_000
    micros = F.unix_micros("ts")
    stretches = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end)).groupBy(
        "agent", "nwo", ((micros - F.pmod(micros, F.lit(gap))) / gap).cast("long").alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("uses"), F.collect_set("author").alias("authors"))
    in_order = Window.partitionBy("agent", "nwo").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = stretches.withColumn("new", (since > gap).cast("int")).withColumn("session", F.sum("new").over(in_order))
    sessions = numbered.groupBy("agent", "nwo", F.coalesce("session", F.lit(0)).alias("session")).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("uses").alias("uses"),
        F.size(F.array_distinct(F.flatten(F.collect_list("authors")))).cast("long").alias("authors"))
    return sessions.select("agent", "nwo", "started_at", "ended_at", "uses", "authors")
