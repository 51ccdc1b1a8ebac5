"""Texts that go with an agent but that no attribution rule looks for yet.

Every line of a message, author and branch prefix is a mark. Marks are counted by a hash, so no text is
shuffled; only marks that come with an agent in several repositories are counted everywhere, and only
those that pass are read as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.text import strip_ws
from uptake.operators.detection import Rule, match_expression
from uptake.session import checkpointed, work_dir
from uptake.sources.sinks import materialize

MARKS = "array<struct<field:string,mark:string>>"


def activity_marks(rules: list[Rule]) -> Column:
    """The marks of an activity row in lower case, each once, without those that a rule of their field matches."""
    def known(field: str, mark: Column) -> Column:
        found = [{"contains": mark.contains, "equals": mark.eqNullSafe, "prefix": mark.startswith}[rule.match](
            F.lower(F.lit(rule.pattern))) for rule in rules if rule.field == field]
        return reduce(Column.__or__, found, F.lit(False))

    branch = F.lower("head_branch")
    texts = {"message": F.array_distinct(F.transform(F.split(F.lower("message"), "\n"), strip_ws)),
             "author": F.array(F.lower("author")),
             "head_branch": F.array(F.when(branch.contains("/"), F.concat(F.substring_index(branch, "/", 1), F.lit("/"))))}
    fields = []
    for field, marks in texts.items():
        new = F.filter(marks, lambda m: m.isNotNull() & (m != "") & ~known(field, m))
        fields.append(F.coalesce(F.transform(new, lambda m: F.struct(F.lit(field).alias("field"), m.alias("mark"))),
                                 F.array()).cast(MARKS))
    return F.concat(*fields)


def attribution_candidates(activity: DataFrame, rules: list[Rule], min_repos: int = 3, min_score: float = 10.83) -> DataFrame:
    """agent, field, mark, all_rows, agent_rows, agent_repos and score of marks that go with an agent.

    ``score`` is the log-likelihood ratio of the mark and the agent's detections being independent; 10.83 is
    exceeded by chance once in a thousand marks. The mark must come with the agent in ``min_repos``
    repositories and more often than rows in general do.
    """
    spark = activity.sparkSession
    marks = activity_marks(rules)
    agents = F.transform(match_expression(rules), lambda d: d.agent)
    hashes = F.transform(marks, lambda m: F.xxhash64(m.field, m.mark))
    # an older version never counts, so marks are compared by activity before anything is counted
    current = materialize(activity.select("activity_id", "ingested_at", F.struct("nwo", agents.alias("agents"), hashes.alias("marks")).alias("v"))
                          .groupBy("activity_id").agg(F.max_by("v", "ingested_at").alias("v")).select("v.*"), work_dir(spark, "marks"))
    every = current.count()
    detected = current.select(F.explode("agents").alias("agent")).groupBy("agent").agg(F.count(F.lit(1)).alias("detected"))
    by_repo = current.where(F.size("agents") > 0).select("nwo", "agents", F.explode("marks").alias("hash")).select(
        "nwo", "hash", F.explode("agents").alias("agent")).groupBy("agent", "hash", "nwo").agg(F.count(F.lit(1)).alias("n"))
    frequent = checkpointed(by_repo.groupBy("agent", "hash").agg(F.sum("n").alias("agent_rows"), F.count("nwo").alias("agent_repos"))
                            .where(F.col("agent_repos") >= min_repos))
    everywhere = current.select(F.explode("marks").alias("hash")).join(frequent.select("hash").distinct(), "hash").groupBy(
        "hash").agg(F.count(F.lit(1)).alias("all_rows"))

    def cell(found: Column, row: Column, column: Column) -> Column:
        return F.when(found > 0, found * F.log(found * every / (row * column))).otherwise(0.0)

    both, row, column = (F.col(name).cast("double") for name in ("agent_rows", "all_rows", "detected"))
    score = 2 * (cell(both, row, column) + cell(row - both, row, every - column) + cell(column - both, every - row, column)
                 + cell(every - row - column + both, every - row, every - column))
    passed = checkpointed(frequent.join(everywhere, "hash").join(detected, "agent").where(both * every > row * column)
                          .withColumn("score", score).where(F.col("score") >= min_score))
    texts = activity.select(F.explode(marks).alias("m")).select("m.*", F.xxhash64("m.field", "m.mark").alias("hash")).join(
        passed.select("hash").distinct(), "hash", "left_semi").distinct()
    return passed.join(texts, "hash").select("agent", "field", "mark", "all_rows", "agent_rows", "agent_repos", "score")
