"""Views that qualify the adoption counts: lasting use, owners, classifier errors, model versions.

Inputs are reduced to their keys before any join, so repeated rows and hot repositories combine
map-side; what follows works on a few rows per agent and sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.quantiles import exact_median
from uptake.functions.taxonomy import SECTOR_CODES, normalize_code, sector_of
from uptake.functions.text import WS, strip_ws
from uptake.functions.timefmt import month_label, utc_month_start, utc_timestamp
from uptake.operators.adoption import adoption_counts, dated_coded
from uptake.operators.detection import COLLECTION_END, COLLECTION_START, in_period
from uptake.operators.modeling import score_confidence
from uptake.session import checkpointed


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def adoption_retention(detections: DataFrame, start: str = COLLECTION_START,
                       end: str = COLLECTION_END) -> DataFrame:
    """Per agent, first-use month and months after it: the adopting repositories, and those with a
    detection of the agent in that later month.

    A repository becomes one row with its active months (no more than the period has), so the grid
    of months needs no join.
    """
    used = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
    by_month = used.groupBy("agent", "nwo", utc_month_start("ts").alias("month")).agg(
        F.bool_or("counts_for_first_use").alias("qualifies"))
    repos = by_month.groupBy("agent", "nwo").agg(
        F.min(F.when(F.col("qualifies"), F.col("month"))).alias("cohort"),
        F.collect_set(_month_number(F.col("month"))).alias("active"))
    last = _month_number(utc_month_start(F.timestamp_micros(F.unix_micros(utc_timestamp(end)) - 1)))
    first = _month_number(F.col("cohort"))
    later = repos.where(F.col("cohort").isNotNull()).select(
        "agent", "cohort", "active", F.explode(F.sequence(F.lit(0), last - first)).alias("months_after"))
    active = F.array_contains("active", first + F.col("months_after"))
    counts = later.groupBy("agent", "cohort", "months_after").agg(
        F.count(F.lit(1)).alias("cohort_repos"), F.count_if(active).alias("active_repos"))
    return counts.select("agent", month_label(F.col("cohort")).alias("cohort"), "months_after", "cohort_repos",
                         "active_repos", (F.col("active_repos") / F.col("cohort_repos")).alias("retention"))


def owner_sectors(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per agent and owner: its adopting repositories by sector, the sector with most of them first."""
    dated = first_use.where(F.col("first_use_date").isNotNull()).select("agent", "nwo").distinct()
    sectors = predictions.select("agent", "nwo", sector_of(normalize_code(F.col("predicted_naics"))).alias("sector"))
    adopted = dated.join(sectors.where(F.col("sector").isNotNull()).distinct(), ["agent", "nwo"])
    by_owner = adopted.groupBy("agent", F.substring_index("nwo", "/", 1).alias("owner"), "sector").agg(
        F.count(F.lit(1)).alias("n"))
    # an owner has one entry for each of the 20 sectors at most
    owners = by_owner.groupBy("agent", "owner").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "sector"))).alias("sectors"))
    return owners.withColumn("sectors", F.transform("sectors", lambda s: F.struct((-s.less).alias("n"), s.sector.alias("sector"))))


def owner_adoption(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per agent and sector: adopting repositories, and owners with most of theirs in that sector."""
    owners = owner_sectors(first_use, predictions)
    entries = owners.select("agent", (F.size("sectors") > 1).alias("mixed"), F.posexplode("sectors").alias("at", "s"))
    main = F.col("at") == 0
    counts = entries.groupBy("agent", F.col("s.sector").alias("sector")).agg(
        F.sum("s.n").alias("repos"), F.count_if(main).alias("owners"),
        F.count_if(main & F.col("mixed")).alias("mixed_owners"))
    agent = Window.partitionBy("agent")
    return counts.withColumns({"repo_share": F.col("repos") / F.sum("repos").over(agent),
                               "owner_share": F.col("owners") / F.sum("owners").over(agent)})


def error_adjusted_sectors(first_use: DataFrame, predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per agent and sector: adoptions as predicted, and as expected from the errors that the
    calibration labels show.

    Adoptions of a predicted sector are shared out to the sectors that its checked predictions turned
    out to have. A sector without checked predictions keeps its own.
    """
    sector = sector_of(normalize_code(F.col("predicted_naics")))
    checked = labels.where(F.col("label_set") == "calibration").select(
        "nwo", sector_of(normalize_code(F.col("true_naics"))).alias("actual"))
    pairs = (predictions.groupBy("nwo", sector.alias("sector")).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("sector").isNotNull())
             .join(checked.where(F.col("actual").isNotNull()), "nwo")
             .groupBy("sector", "actual").agg(F.sum("n").alias("n")))
    shares = pairs.groupBy("sector").agg(F.collect_list(F.struct("actual", "n")).alias("found"), F.sum("n").alias("all"))
    observed = (dated_coded(adoption_counts(first_use, predictions))
                .groupBy("agent", sector_of(normalize_code(F.col("code"))).alias("sector"))
                .agg(F.sum("n").alias("observed")).where(F.col("sector").isNotNull()))
    own = F.struct("sector", "observed", F.when(F.col("found").isNull(), F.col("observed")).otherwise(0)
                   .cast("double").alias("adjusted"))
    moved = F.transform("found", lambda f: F.struct(
        f.actual.alias("sector"), F.lit(0).cast("long").alias("observed"),
        (F.col("observed") * f.n / F.col("all")).alias("adjusted")))
    parts = observed.join(shares, "sector", "left").select("agent", F.explode(
        F.concat(F.array(own), F.coalesce(moved, F.array().cast(
            "array<struct<sector:string,observed:bigint,adjusted:double>>")))).alias("p"))
    sums = parts.groupBy("agent", F.col("p.sector").alias("sector")).agg(
        F.sum("p.observed").alias("observed_repos"), F.sum("p.adjusted").alias("adjusted_repos"))
    total = F.sum("observed_repos").over(Window.partitionBy("agent"))
    return sums.withColumns({"observed_share": F.col("observed_repos") / total,
                             "adjusted_share": F.col("adjusted_repos") / total})


def model_version_impact(scores: DataFrame, labels: DataFrame, old: str = "v1", new: str = "v2") -> DataFrame:
    """Per pair of sectors that two model versions predict: repositories, and how many of the
    labelled ones each version gets right. Only repositories with well-formed scores in both count."""
    def version(name: str) -> Column:
        return F.max(F.when(F.col("model_version") == name, F.struct("predicted_naics", "confidence")))

    scored, _ = score_confidence(scores.where(F.col("model_version").isin(old, new)))
    both = scored.groupBy("nwo").agg(version(old).alias("old"), version(new).alias("new")).where(
        F.col("old").isNotNull() & F.col("new").isNotNull())
    actual = F.col("true_naics")
    return both.join(labels.select("nwo", "true_naics"), "nwo", "left").groupBy(
        F.col("old.predicted_naics").alias("old_sector"), F.col("new.predicted_naics").alias("new_sector")).agg(
        F.count(F.lit(1)).alias("repos"), F.count(actual).alias("labelled"),
        F.count_if(actual == F.col("old.predicted_naics")).alias("old_right"),
        F.count_if(actual == F.col("new.predicted_naics")).alias("new_right"),
        F.avg(F.col("new.confidence") - F.col("old.confidence")).alias("confidence_change"))


def metadata_flags(repositories: DataFrame) -> DataFrame:
    """(nwo, has): whether a repository's latest crawl has a description, topics and a README."""
    def filled(text: Column) -> Column:
        return F.coalesce(text.rlike(WS.replace("[", "[^", 1)), F.lit(False))

    flags = {"has_description": filled(F.col("repo_description")),
             "has_topics": F.coalesce(F.exists("repo_topics", filled), F.lit(False)),
             "has_readme": filled(F.col("readme"))}
    # three flags stand for the texts, which are not sorted or shuffled
    crawls = repositories.select("nwo", "collected_at", F.struct(*[c.alias(n) for n, c in flags.items()]).alias("has"))
    return crawls.groupBy("nwo").agg(F.max_by("has", "collected_at").alias("has"))


def metadata_quality_accuracy(predictions: DataFrame, repositories: DataFrame, labels: DataFrame) -> DataFrame:
    """Per combination of description, topics and README being there (latest crawl): prediction
    rows, their mean confidence, and the accuracy of those with a label."""
    latest = metadata_flags(repositories)
    confidence = F.when(~F.isnan("confidence"), F.col("confidence"))
    rows = predictions.groupBy("nwo", strip_ws(F.col("predicted_naics")).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(confidence).alias("confidence"), F.count(confidence).alias("with_confidence"))
    checked = labels.select("nwo", strip_ws(F.col("true_naics")).alias("actual"))
    pair = F.col("predicted").isNotNull() & F.col("actual").isNotNull()
    sums = rows.join(latest, "nwo").join(checked, "nwo", "left").groupBy("has").agg(
        F.sum("n").alias("prediction_rows"),
        F.try_divide(F.sum("confidence"), F.sum("with_confidence")).alias("mean_confidence"),
        F.sum(F.when(pair, F.col("n")).otherwise(0)).alias("checked"),
        F.sum(F.when(pair & (F.col("predicted") == F.col("actual")), F.col("n")).otherwise(0)).alias("right"))
    return sums.select("has.*", "prediction_rows", "mean_confidence", "checked",
                       F.try_divide(F.col("right").cast("double"), F.col("checked").cast("double")).alias("accuracy"))


def repository_sectors(predictions: DataFrame, keys: list[str] = ["agent", "nwo"]) -> DataFrame:
    """(agent, nwo, sector), or another choice of ``keys``: the report sector of the most confident prediction that has one, ties by
    the smaller sector; predictions without a confidence come last."""
    rows = predictions.select(*keys, sector_of(normalize_code(F.col("predicted_naics"))).alias("sector"),
                              F.when(~F.isnan("confidence"), -F.col("confidence")).alias("less"))
    best = F.min(F.struct(F.coalesce("less", F.lit(float("inf"))), "sector"))
    return rows.where(F.col("sector").isNotNull()).groupBy(*keys).agg(best.alias("best")).select(*keys, "best.sector")


def sector_adoption_rate(first_use: DataFrame, predictions: DataFrame, crawled: DataFrame) -> DataFrame:
    """Per agent, month and each of the 20 sectors: adopting repositories over all crawled ones.

    ``crawled`` has one row (nwo, sector) for each crawled repository. An adopter counts in the sector
    predicted for its agent, in the month of its earliest use, and leaves the one ``crawled`` gives.
    """
    dated = first_use.groupBy("agent", "nwo").agg(F.min("first_use_date").alias("date")).where("date IS NOT NULL")
    adopters = dated.join(repository_sectors(predictions), ["agent", "nwo"]).join(
        crawled.select("nwo", F.col("sector").alias("otherwise")), "nwo")
    # from here on at most one row per agent, month and pair of sectors
    counts = checkpointed(adopters.groupBy("agent", utc_month_start("date").alias("month"), "sector", "otherwise").agg(
        F.count(F.lit(1)).alias("n")))
    new = counts.groupBy("agent", "month", "sector").agg(F.sum("n").alias("new"))
    moves = F.inline(F.array(F.struct("sector", F.col("n").alias("moved")),
                             F.struct(F.col("otherwise").alias("sector"), (-F.col("n")).alias("moved"))))
    moved = counts.select("agent", moves).groupBy("agent", "sector").agg(F.sum("moved").alias("moved"))
    everywhere = crawled.groupBy("sector").agg(F.count(F.lit(1)).alias("all"))
    grid = counts.select("agent", "month").distinct().select(
        "agent", "month", F.explode(F.array(*map(F.lit, SECTOR_CODES))).alias("sector"))
    so_far = Window.partitionBy("agent", "sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    filled = grid.join(new, ["agent", "month", "sector"], "left").join(moved, ["agent", "sector"], "left").join(
        everywhere, "sector", "left").select(
        "agent", "month", "sector", F.coalesce("new", zero).alias("new_repos"),
        (F.coalesce("all", zero) + F.coalesce("moved", zero)).alias("sector_repos"))
    rates = filled.withColumn("adopted_repos", F.sum("new_repos").over(so_far))
    return rates.select("agent", month_label(F.col("month")).alias("month"), "sector", "new_repos", "adopted_repos",
                        "sector_repos", F.try_divide(F.col("adopted_repos").cast("double"),
                                                     F.col("sector_repos").cast("double")).alias("rate"))


def usage_intensity(detections: DataFrame, activity: DataFrame, predictions: DataFrame,
                    start: str = COLLECTION_START, end: str = COLLECTION_END) -> DataFrame:
    """Per agent and sector: adopting repositories, those with a single use, all uses, their median,
    and their share of everything the repositories did since they first used the agent."""
    used = detections.where(F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end))
    repos = checkpointed(used.groupBy("agent", "nwo").agg(
        F.count(F.lit(1)).alias("uses"), F.min("ts").alias("since")).join(
        repository_sectors(predictions), ["agent", "nwo"]))
    median = exact_median(repos.withColumn("value", F.col("uses").cast("double")), ["agent", "sector"], "value",
                          extra_aggs=(F.count(F.lit(1)).alias("repos"), F.count_if(F.col("uses") == 1).alias("one_time_repos"),
                                      F.sum("uses").alias("uses")))
    current = activity.groupBy("activity_id").agg(F.max_by(F.struct("nwo", "ts"), "ingested_at").alias("v")).select("v.*")
    # a repository has a row per agent here, so the join makes few rows of one
    since = repos.select("agent", "nwo", "sector", "since")
    everything = current.where(in_period(F.col("ts"), start, end)).join(since, "nwo").where("ts >= since").groupBy(
        "agent", "sector").agg(F.count(F.lit(1)).alias("all_activity"))
    return median.join(everything, ["agent", "sector"]).select(
        "agent", "sector", "repos", "one_time_repos", "uses", F.col("median").alias("median_uses"), "all_activity",
        (F.col("uses") / F.col("all_activity")).alias("agent_share"))
