"""How repositories move between agents, and how people carry agents between repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.timefmt import month_label, utc_month, utc_month_start
from uptake.operators.detection import COLLECTION_END, COLLECTION_START, Rule, in_period, match_expression
from uptake.session import checkpointed


def agent_switching(detections: DataFrame, start: str = COLLECTION_START, end: str = COLLECTION_END) -> DataFrame:
    """Per month and pair of agents: the repositories that used ``to_agent`` most in the month and
    ``from_agent`` most in their previous month with a use ('none' in their first).

    Of agents used equally often, the smaller name is the main one. Uses are counted per repository and
    month before the window, which then sees no more rows of a repository than the period has months.
    """
    used = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
    uses = used.groupBy("nwo", utc_month_start("ts").alias("month"), "agent").agg(F.count(F.lit(1)).alias("n"))
    main = uses.groupBy("nwo", "month").agg(F.min_by("agent", F.struct(-F.col("n"), "agent")).alias("to_agent"))
    before = F.lag("to_agent", 1, "none").over(Window.partitionBy("nwo").orderBy("month"))
    return main.withColumn("from_agent", before).groupBy(
        month_label(F.col("month")).alias("month"), "from_agent", "to_agent").agg(F.count(F.lit(1)).alias("repos"))


def adoption_spread(activity: DataFrame, rules: list[Rule], start: str = COLLECTION_START,
                    end: str = COLLECTION_END) -> DataFrame:
    """Per agent and month of first use: new adopting repositories, those with a known contributor, those
    with a carrier, the distinct carriers, and the carried share of the known ones.

    A contributor is a person (no bot) active in the repository up to its first use; a carrier is one
    who had used the agent in another repository before. Activity is reduced to one row per
    repository, author and agent first, and that table is written, as three sides of the joins read it.
    """
    matched = activity.select("activity_id", "ingested_at", "nwo", "author", "ts", match_expression(rules).alias("m"))
    agents = F.transform("m", lambda d: F.struct(d.agent.alias("agent"), d.counts_for_first_use.alias("counts")))
    current = matched.select("activity_id", "ingested_at", F.struct("nwo", "author", "ts", agents.alias("uses")).alias("v")).groupBy(
        "activity_id").agg(F.max_by("v", "ingested_at").alias("v")).select("v.*")
    first = checkpointed(
        current.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
        .select("nwo", "author", "ts", F.explode_outer("uses").alias("use"))
        .groupBy("nwo", "author", F.col("use.agent").alias("agent"))
        .agg(F.min("ts").alias("seen"), F.min(F.when(F.col("use.counts"), F.col("ts"))).alias("qualified")))

    adopters = first.where(F.col("qualified").isNotNull()).groupBy("agent", "nwo").agg(
        F.min("qualified").alias("first_use_date"))
    people = first.where(F.col("author").isNotNull() & ~F.col("author").endswith("[bot]"))
    contributors = people.groupBy("nwo", "author").agg(F.min("seen").alias("joined"))
    # a person's two earliest repositories with the agent tell the earliest use outside any one repository
    earliest = Window.partitionBy("agent", "author").orderBy("seen", "nwo")
    places = people.where(F.col("agent").isNotNull()).select(
        "agent", "author", "nwo", "seen", F.row_number().over(earliest).alias("place")).where("place <= 2")
    carriers = places.groupBy("agent", "author").agg(
        F.max(F.when(F.col("place") == 1, F.col("nwo"))).alias("home"),
        F.min("seen").alias("at_home"), F.max(F.when(F.col("place") == 2, F.col("seen"))).alias("elsewhere"))

    known = adopters.join(contributors.withColumnRenamed("nwo", "place"), (F.col("nwo") == F.col("place")) & (
        F.col("joined") <= F.col("first_use_date")), "left").drop("place")
    used_before = F.when(F.col("home") == F.col("nwo"), F.col("elsewhere")).otherwise(F.col("at_home"))
    pairs = known.join(carriers, ["agent", "author"], "left").select(
        "agent", utc_month("first_use_date").alias("month"), "nwo", "author",
        F.coalesce(used_before < F.col("first_use_date"), F.lit(False)).alias("carries"))
    counts = pairs.groupBy("agent", "month").agg(
        F.count_distinct("nwo").alias("new_repos"),
        F.count_distinct(F.when(F.col("author").isNotNull(), F.col("nwo"))).alias("known_repos"),
        F.count_distinct(F.when(F.col("carries"), F.col("nwo"))).alias("carried_repos"),
        F.count_distinct(F.when(F.col("carries"), F.col("author"))).alias("carriers"))
    return counts.withColumn("carried_share", F.try_divide(F.col("carried_repos").cast("double"),
                                                           F.col("known_repos").cast("double")))
