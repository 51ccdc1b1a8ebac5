"""Attribution of commits and pull requests to agents, and what follows from it.

Rules are data (the rules table). They are compiled into column
expressions, so matching is one narrow, codegen'd projection over the
activity scan, with no join against the rules. Activity arrives with repeat
deliveries and later edits; only the current version (latest
``ingested_at``) of each activity counts. The rules are evaluated on every
delivered row *before* de-duplication, so the de-duplicating shuffle
carries a few small columns per row instead of the message text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.sampling import sample_units
from uptake.functions.text import strip_ws, tokens
from uptake.functions.timefmt import utc_month, utc_timestamp
from uptake.session import work_dir
from uptake.sources.sinks import materialize

FIELDS = ("message", "author", "head_branch")
MATCHES = ("contains", "equals", "prefix")

COLLECTION_START = "2024-01-01T00:00:00Z"
COLLECTION_END = "2026-03-01T00:00:00Z"
SELECTION_START = "2025-01-01T00:00:00Z"

DETECTION_COLUMNS = ["activity_id", "agent", "nwo", "kind", "ts", "counts_for_first_use", "rule_ids"]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    agent: str
    kind: str
    field: str
    match: str
    pattern: str
    counts_for_first_use: bool
    ignore_case: bool


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rules table (configuration of fixed size) into rule records."""
    out = []
    for r in rules.collect():
        if r["field"] not in FIELDS or r["match"] not in MATCHES:
            raise ValueError(f"rule {r['rule_id']}: unsupported field/match {r['field']}/{r['match']}")
        out.append(Rule(int(r["rule_id"]), r["agent"], r["kind"], r["field"], r["match"],
                        r["pattern"], bool(r["counts_for_first_use"]), bool(r["ignore_case"])))
    return sorted(out, key=lambda r: r.rule_id)


def rule_matches(rule: Rule) -> Column:
    """True when the rule applies to the row's kind and its field matches; never null."""
    value = F.col(rule.field)
    pattern = F.lit(rule.pattern)
    if rule.ignore_case:
        value, pattern = F.lower(value), F.lower(pattern)
    if rule.match == "contains":
        hit = value.contains(pattern)
    elif rule.match == "equals":
        hit = value == pattern
    else:
        hit = value.startswith(pattern)
    if rule.kind != "any":
        hit = (F.col("kind") == F.lit(rule.kind)) & hit
    return F.coalesce(hit, F.lit(False))


MATCH_TYPE = "array<struct<agent:string,rule_ids:array<bigint>,counts_for_first_use:boolean>>"


def match_expression(rules: list[Rule]) -> Column:
    """array<struct<agent, rule_ids, counts_for_first_use>> of the agents a row matches.

    Built from ``concat`` of conditional one-element arrays rather than
    higher-order functions, so the whole expression stays in generated code
    and a shared subexpression such as ``lower(message)`` is computed once
    per row.
    """
    empty_ids = F.array().cast("array<bigint>")
    per_agent = []
    for agent in sorted({r.agent for r in rules}):
        mine = [r for r in rules if r.agent == agent]
        hits = [rule_matches(r) for r in mine]
        ids = F.concat(*[F.when(h, F.array(F.lit(r.rule_id).cast("bigint"))).otherwise(empty_ids)
                         for h, r in zip(hits, mine)])
        any_hit = reduce(lambda a, b: a | b, hits)
        counts = reduce(lambda a, b: a | b,
                        [h & F.lit(r.counts_for_first_use) for h, r in zip(hits, mine)])
        entry = F.struct(F.lit(agent).alias("agent"), ids.alias("rule_ids"),
                         counts.alias("counts_for_first_use"))
        per_agent.append(F.when(any_hit, F.array(entry)).otherwise(F.array().cast(MATCH_TYPE)))
    if not per_agent:
        return F.array().cast(MATCH_TYPE)
    return F.concat(*per_agent).cast(MATCH_TYPE)


def current_versions(activity: DataFrame) -> DataFrame:
    """One row per activity_id: the delivery with the latest ingested_at, all columns.

    Rows equal in (activity_id, ingested_at) are identical copies, so the
    choice is unique. ``max_by`` combines map-side: however many copies of
    one delivery exist, each task ships one row per activity_id, so even a
    copy group holding a large share of all rows never lands whole in one
    task (a join against the latest timestamp would send every copy of a hot
    id to a single task).
    """
    cols = activity.columns
    return (
        activity.groupBy("activity_id")
        .agg(F.max_by(F.struct(*cols), "ingested_at").alias("v"))
        .select("v.*")
    )


def tag_deliveries(activity: DataFrame, rules: list[Rule], also: tuple[str, ...] = ()) -> DataFrame:
    """Each delivery as (activity_id, ingested_at, hit); ``hit`` is null where no rule matches, and message
    text isn't part of it. Columns named in ``also`` come along in it."""
    matched = activity.select(
        "activity_id", "ingested_at", "nwo", "kind", "ts", *also, match_expression(rules).alias("m"))
    return matched.select(
        "activity_id", "ingested_at",
        F.when(F.size("m") > 0, F.struct("nwo", "kind", "ts", *also, "m")).alias("hit"),
    )


def current_detections(tagged: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Detections of the latest version of each activity in ``tagged``; a version that matches nothing
    still hides an earlier matching one."""
    current = tagged.groupBy("activity_id").agg(F.max_by("hit", "ingested_at").alias("hit"))
    return (
        current.where(F.col("hit").isNotNull())
        .select("activity_id", "hit.*", F.explode("hit.m").alias("d"))
        .select("activity_id", "d.agent", "nwo", "kind", "ts",
                "d.counts_for_first_use", F.col("d.rule_ids").cast("array<bigint>").alias("rule_ids"), *also)
    )


def detect(activity: DataFrame, rules: list[Rule]) -> DataFrame:
    """Detections: one row per current activity version and matching agent.

    Columns: activity_id, agent, nwo, kind, ts, counts_for_first_use, rule_ids.
    Each delivery is reduced to its match record before the shuffle, so message text never reaches it.
    """
    return current_detections(tag_deliveries(activity, rules))


def in_period(ts: Column, start: str, end: str) -> Column:
    return (ts >= utc_timestamp(start)) & (ts < utc_timestamp(end))


def derive_first_use(detections: DataFrame, start: str = COLLECTION_START,
                     end: str = COLLECTION_END) -> DataFrame:
    """Earliest qualifying detection per (agent, nwo) within [start, end).

    The minimum combines map-side, so a repository with a tenth of all
    activity costs one row per task before the shuffle.
    """
    q = detections.where(
        F.col("counts_for_first_use") & F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
    return q.groupBy("agent", "nwo").agg(F.min("ts").alias("first_use_date")).select(
        "nwo", "agent", "first_use_date")


def detection_volume(detections: DataFrame) -> DataFrame:
    """Per agent: attributed PRs, attributed commits and distinct attributed repositories."""
    return detections.groupBy("agent").agg(
        F.count_if(F.col("kind") == "pr").alias("prs"),
        F.count_if(F.col("kind") == "commit").alias("commits"),
        F.count_distinct("nwo").alias("repos"),
    )


def monthly_detection_volume(detections: DataFrame) -> DataFrame:
    """Per agent, UTC month of ts and kind: detections and distinct repositories."""
    return (
        detections.where(F.col("ts").isNotNull())
        .groupBy("agent", utc_month("ts").alias("month"), "kind")
        .agg(F.count(F.lit(1)).alias("detections"), F.count_distinct("nwo").alias("repos"))
    )


def review_sample(detections: DataFrame, activity: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Uniform sample of n detections per agent (all if fewer), with their message.

    The sample is drawn on the light detection rows and written. Spark then knows its size and
    sends the drawn ids to every task, so other activities' messages are not shuffled.
    """
    picked = materialize(sample_units(detections.select("agent", "activity_id", "nwo", "kind", "ts"),
                                      ["agent"], ["agent", "activity_id"], n, seed),
                         work_dir(detections.sparkSession, "drawn-detections"))
    messages = (
        activity.join(picked.select("activity_id").distinct(), "activity_id", "left_semi")
        .groupBy("activity_id").agg(F.max_by("message", "ingested_at").alias("message"))
    )
    return picked.join(messages, "activity_id", "left").select(
        "agent", "activity_id", "nwo", "kind", "ts", "message")


def detection_precision(reviews: DataFrame) -> DataFrame:
    """Per agent: reviewed and correct review rows, and their ratio (null when none reviewed)."""
    return reviews.groupBy("agent").agg(
        F.count("is_correct").alias("reviewed"),
        F.count_if(F.col("is_correct")).alias("correct"),
    ).withColumn("precision", F.try_divide(F.col("correct").cast("double"), F.col("reviewed").cast("double")))


def latest_crawls(repositories: DataFrame) -> DataFrame:
    """One row per nwo: the crawl with the largest collected_at, all columns as given.

    Order-free and idempotent; combines map-side, so re-crawls of a hot
    repository collapse before the shuffle.
    """
    cols = repositories.columns
    return (
        repositories.groupBy("nwo")
        .agg(F.max_by(F.struct(*cols), "collected_at").alias("v"))
        .select("v.*")
    )


def select_repositories(detections: DataFrame, repositories: DataFrame,
                        start: str = SELECTION_START, end: str = COLLECTION_END) -> DataFrame:
    """Latest metadata of repositories with a detection in [start, end)."""
    # distinct first: a repository with a tenth of all activity becomes one
    # row per task before the shuffle instead of a hot partition
    hit = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end)).select("nwo").distinct()
    # unselected repositories leave before their READMEs are sorted and shuffled
    return latest_crawls(repositories.join(hit, "nwo", "left_semi"))


def delivered_first_use(first_use: DataFrame) -> DataFrame:
    """Distinct (agent, nwo) of a first-use table with the earliest non-null date."""
    return (first_use.where(F.col("nwo").isNotNull())
            .groupBy("agent", "nwo").agg(F.min("first_use_date").alias("first_use_date"))
            .select("nwo", "agent", "first_use_date"))


def merge_first_use(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: one row per (agent, nwo) of either input, the earliest non-null date.

    A union and a min, so merging the same update again, or updates in
    another order, gives the same table.
    """
    cols = ["nwo", "agent", "first_use_date"]
    return delivered_first_use(existing.select(*cols).unionByName(updates.select(*cols)))


def reconcile_first_use(first_use: DataFrame, derived: DataFrame) -> DataFrame:
    """Per agent: keys only delivered, only derived, in both, and in both with the same UTC month."""
    d = delivered_first_use(first_use).select("agent", "nwo", F.col("first_use_date").alias("d_date"),
                                              F.lit(True).alias("in_d"))
    r = derived.select("agent", "nwo", F.col("first_use_date").alias("r_date"), F.lit(True).alias("in_r"))
    j = d.join(r, ["agent", "nwo"], "full")
    both = F.col("in_d").isNotNull() & F.col("in_r").isNotNull()
    same = both & F.coalesce(utc_month(F.col("d_date")) == utc_month(F.col("r_date")), F.lit(False))
    return j.groupBy("agent").agg(
        F.count_if(F.col("in_d").isNotNull() & F.col("in_r").isNull()).alias("only_delivered"),
        F.count_if(F.col("in_r").isNotNull() & F.col("in_d").isNull()).alias("only_derived"),
        F.count_if(both).alias("both"),
        F.count_if(same).alias("same_month"),
    )


def classifier_text(latest: DataFrame, readme_tokens: int = 512, also: tuple[str, ...] = ()) -> DataFrame:
    """(nwo, text): description, distinct topics and the first README tokens, space-joined.

    The README is split into white-space tokens over its whole length and
    the first ``readme_tokens`` are kept. Columns named in ``also`` come along.
    """
    desc = strip_ws(F.col("repo_description"))
    desc = F.when(desc != "", desc)
    topics = F.array_distinct(F.filter(F.col("repo_topics"), lambda t: t.isNotNull() & (t != "")))
    topics = F.when(F.size(topics) > 0, F.array_join(topics, " "))
    readme = F.when(F.col("readme").isNotNull(),
                    F.array_join(F.slice(tokens(F.col("readme")), 1, readme_tokens), " "))
    readme = F.when(readme != "", readme)
    return latest.select("nwo", F.concat_ws(" ", desc, topics, readme).alias("text"), *also)


def latest_classifier_text(repositories: DataFrame, readme_tokens: int = 512) -> DataFrame:
    """(nwo, text) of each repository's latest crawl. Texts are built first, so that no whole README
    is sorted or shuffled."""
    texts = classifier_text(repositories, readme_tokens, also=("collected_at",))
    return texts.groupBy("nwo").agg(F.max_by("text", "collected_at").alias("text"))
