"""Estimates of what the counts can't show: missed adopters, adoption still to come, chance in sector shares.

Each reduces the tables to small counts first, so the estimate itself works on few rows however many
repositories there are.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.quantiles import kth_largest
from uptake.functions.taxonomy import SECTOR_CODES
from uptake.functions.timefmt import MICROS_PER_DAY, utc_timestamp
from uptake.operators.comparisons import owner_sectors
from uptake.operators.detection import COLLECTION_END, COLLECTION_START, in_period
from uptake.operators.modeling import latest_scores, softmax
from uptake.session import checkpointed


def undetected_adoption(detections: DataFrame, rules: DataFrame, start: str = COLLECTION_START,
                        end: str = COLLECTION_END) -> DataFrame:
    """Per agent of ``rules``: adopting repositories, and an estimate of those that no rule finds.

    Rules are like several catches of the same animals: if many repositories show one rule only and few
    show two, many more must show none. The estimate is a lower bound (Chao's, with small-sample
    correction), as repositories that hide their use on purpose leave no trace in any rule.
    """
    used = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
    # rules are few, so a repository has few different sets of them
    shown = used.groupBy("agent", "nwo").agg(F.size(F.array_distinct(F.flatten(F.collect_set("rule_ids")))).alias("n"))
    repos = shown.groupBy("agent").agg(F.count(F.lit(1)).alias("observed"), F.count_if(F.col("n") == 1).alias("once"),
                                       F.count_if(F.col("n") == 2).alias("twice"))
    zero = F.lit(0).cast("long")
    counts = rules.groupBy("agent").agg(F.count(F.lit(1)).alias("rules")).join(repos, "agent", "left").select(
        "agent", "rules", *[F.coalesce(name, zero).alias(f"{name}_repos") for name in ("observed", "once", "twice")])
    n, once, twice = (F.col(name).cast("double") for name in ("rules", "once_repos", "twice_repos"))
    missed = F.when(F.col("rules") > 1, (n - 1) / n * once * (once - 1) / (2 * (twice + 1)))
    return counts.withColumn("missed_repos", missed).withColumn(
        "missed_share", F.try_divide("missed_repos", F.col("observed_repos") + F.col("missed_repos")))


def _days(since, until):
    """Whole days from one time to the other, rounded down."""
    micros = F.unix_micros(until) - F.unix_micros(since)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def time_to_adoption(first_use: DataFrame, repositories: DataFrame, start: str = COLLECTION_START,
                     end: str = COLLECTION_END) -> DataFrame:
    """Per agent and days since it was available to a repository: the share that has adopted by then.

    Repositories that haven't adopted yet count for as long as they could have (Kaplan-Meier). They are
    never paired with agents: how long each could have adopted follows from its age, so the ages are
    counted once, and each agent's adopters are taken out of them.
    """
    until = utc_timestamp(end)
    created = repositories.groupBy("nwo").agg(F.max_by("created_at", "collected_at").alias("created")).where(
        F.col("created") < until)
    used = first_use.where(in_period(F.col("first_use_date"), start, end)).groupBy("agent", "nwo").agg(
        F.min("first_use_date").alias("used"))
    # one row per agent
    launches = used.groupBy("agent").agg(F.unix_micros(F.min("used")).alias("launch")).collect()
    entry = "array<struct<agent:string,launch:timestamp>>"
    launched = F.array(*[F.struct(F.lit(agent).alias("agent"), F.timestamp_micros(F.lit(launch)).alias("launch"))
                         for agent, launch in launches]).cast(entry)
    one = F.lit(1).cast("long")
    ages = created.groupBy(_days(F.col("created"), until).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    agents = ages.select("age", "n", F.explode(launched).alias("a"))
    waiting = agents.select("a.agent", F.least("age", _days(F.col("a.launch"), until)).alias("days"), "n",
                            F.lit(0).cast("long").alias("adopted"))
    launch = F.element_at(F.map_from_entries(launched), F.col("agent"))
    adopters = used.join(created, "nwo").withColumn("since", F.greatest("created", launch))
    moved = F.inline(F.array(
        F.struct(_days(F.col("since"), until).alias("days"), (-one).alias("n"), F.lit(0).cast("long").alias("adopted")),
        F.struct(F.greatest(F.lit(0), _days(F.col("since"), F.col("used"))).alias("days"), one.alias("n"), one.alias("adopted"))))
    stops = waiting.unionByName(adopters.select("agent", moved)).groupBy("agent", "days").agg(
        F.sum("n").alias("n"), F.sum("adopted").alias("adopted"))
    by_days = Window.partitionBy("agent").orderBy(F.desc("days"))
    risk = stops.withColumn("at_risk", F.sum("n").over(by_days)).where("adopted > 0")
    left = F.product(1 - F.col("adopted") / F.col("at_risk")).over(
        Window.partitionBy("agent").orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return risk.select("agent", "days", "at_risk", "adopted", (1 - left).alias("adopted_share"))


def sector_share_intervals(first_use: DataFrame, predictions: DataFrame, draws: int = 4000, seed: int = 7) -> DataFrame:
    """Per agent and sector: adopting repositories, share and rank, and how far both vary with the owners at hand.

    Each draw counts every owner's repositories a random number of times (Poisson with mean 1). Owners with
    as many repositories in the same sectors are drawn together, as their numbers add up to a Poisson number
    too: the work grows with the different kinds of owners, not with the owners. Numbers depend on the
    seed and the kind alone, so any partitioning gives the same rows.
    """
    kinds = checkpointed(owner_sectors(first_use, predictions).groupBy("agent", "sectors").agg(
        F.count(F.lit(1)).alias("owners")).withColumn("key", F.xxhash64("agent", "sectors")))

    def drawn(batches):
        totals = {}
        for batch in batches:
            for agent, sectors, owners, key in zip(*(column.to_pylist() for column in batch.columns)):
                times = np.random.Generator(np.random.Philox(key=[seed, key % 2**64])).poisson(owners, draws)
                for entry in sectors:
                    at = agent, entry["sector"]
                    totals[at] = totals.get(at, 0) + times * entry["n"]
        yield pa.RecordBatch.from_arrays([
            pa.array([agent for agent, _ in totals], pa.string()), pa.array([sector for _, sector in totals], pa.string()),
            pa.array(list(totals.values()), pa.list_(pa.int64()))], ["agent", "sector", "repos"])

    def of_agent(*more):
        return Window.partitionBy("agent", *more)

    # at most one row per agent and sector from each task
    sums = kinds.select("agent", "sectors", "owners", "key").mapInArrow(drawn, "agent string, sector string, repos array<long>")
    totals = sums.select("agent", "sector", F.posexplode("repos").alias("draw", "repos")).groupBy(
        "agent", "sector", "draw").agg(F.sum("repos").alias("repos"))
    varied = totals.select("agent", "sector", (F.col("repos") / F.nullif(F.sum("repos").over(of_agent("draw")), F.lit(0))).alias("share"),
                           F.rank().over(of_agent("draw").orderBy(F.desc("repos"))).alias("rank")).where(F.col("share").isNotNull())
    ends = [F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY {name})").alias(f"{name}_{end}")
            for name in ("share", "rank") for end, level in (("low", 0.025), ("high", 0.975))]
    found = kinds.select("agent", "owners", F.explode("sectors").alias("s")).groupBy(
        "agent", F.col("s.sector").alias("sector")).agg(F.sum(F.col("owners") * F.col("s.n")).alias("repos"))
    ranked = found.withColumns({"share": F.col("repos") / F.sum("repos").over(of_agent()),
                                "rank": F.rank().over(of_agent().orderBy(F.desc("repos"))).cast("int")})
    return ranked.join(varied.groupBy("agent", "sector").agg(*ends), ["agent", "sector"]).select(
        "agent", "sector", "repos", "share", "share_low", "share_high", "rank",
        F.col("rank_low").cast("int").alias("rank_low"), F.col("rank_high").cast("int").alias("rank_high"))


def ambiguous_sectors(scores: DataFrame, labels: DataFrame, error: float = 0.1) -> DataFrame:
    """Per scored repository: its sectors, most likely first, of which one is right but for a share ``error``.

    Hand-checked calibration labels show how low the probability of a true sector falls. Every sector at
    least that likely is kept (a conformal prediction set), and the most likely one always.
    """
    codes = F.array(*map(F.lit, SECTOR_CODES))
    # order by raw score, then by place, as the predicted sector is chosen
    parts = F.arrays_zip(F.transform("logits", lambda x: -x).alias("less"),
                         F.sequence(F.lit(0), F.lit(len(SECTOR_CODES) - 1)).alias("place"),
                         softmax(F.col("logits")).alias("p"), codes.alias("code"))
    scored = checkpointed(latest_scores(scores).select("nwo", F.array_sort(parts).alias("sectors")))
    true = F.filter("sectors", lambda s: s.code == F.col("true_naics"))[0]["p"]
    known = checkpointed(labels.where((F.col("label_set") == "calibration") & F.col("true_naics").isin(SECTOR_CODES))
                         .select("nwo", "true_naics").join(scored, "nwo").select(true.alias("p")))
    n = known.count()
    k = ceil((n + 1) * (1 - Fraction(str(error))))
    limit = kth_largest(known, "p", k, n) if 0 < k <= n else 0.0 if k else 2.0
    kept = F.filter("sectors", lambda s, i: (i == 0) | (s.p >= limit))
    return scored.select("nwo", F.col("sectors")[0]["code"].alias("predicted_naics"), F.size(kept).alias("n_sectors"),
                         F.transform(kept, lambda s: s.code).alias("sectors"))
