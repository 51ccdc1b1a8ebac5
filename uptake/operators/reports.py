"""Reports over the adoption count table and the prediction confidences.

Inputs are ``adoption_counts`` (agent, month DATE, code, n) or the
zero-filled grid of ``month_code_grid``; both are small (months x codes per
agent), so ranks and running totals here are windows over a few hundred
rows per agent. Row-level work is limited to the confidence statistics,
which aggregate predictions in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions import taxonomy as tx
from uptake.functions.quantiles import exact_median
from uptake.functions.timefmt import abbreviate_count, month_label, percent_1dp
from uptake.operators.adoption import (
    counts_from_keyed,
    dated_coded,
    final_values,
    keyed_counts,
    with_month_label,
)


# ---------------------------------------------------------------- sector reports

def industry_breakdown(counts: DataFrame) -> DataFrame:
    """Per agent and code: join rows (null dates kept, null codes dropped), the
    report title, the share as '27.8%', and the rank (count desc, code asc)."""
    per_code = (
        counts.where(F.col("code").isNotNull())
        .groupBy("agent", "code").agg(F.sum("n").alias("repo_count"))
    )
    total = F.sum("repo_count").over(Window.partitionBy("agent"))
    rank = F.row_number().over(Window.partitionBy("agent").orderBy(F.desc("repo_count"), "code"))
    return per_code.select(
        "agent", "code", tx.report_label(F.col("code")).alias("industry"), "repo_count",
        percent_1dp(F.col("repo_count"), total).alias("percentage"),
        rank.cast("int").alias("rank"),
    )


def agent_overview(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """One line per agent with joined rows: input row counts, date range, leading
    sector with its title cut to 20 characters, and its share.

    Input row counts and the join counts come from the same key aggregates,
    so each input is scanned once.
    """
    fu, pr = keyed_counts(first_use, predictions)
    return overview_from_counts(
        counts_from_keyed(fu, pr),
        fu.groupBy("agent").agg(F.sum("fu_n").alias("first_use_rows")),
        pr.groupBy("agent").agg(F.sum("pr_n").alias("prediction_rows")),
    )


def input_row_counts(first_use: DataFrame, predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(agent, first_use_rows) and (agent, prediction_rows); reads only the agent column."""
    return (first_use.groupBy("agent").agg(F.count(F.lit(1)).alias("first_use_rows")),
            predictions.groupBy("agent").agg(F.count(F.lit(1)).alias("prediction_rows")))


def overview_from_counts(counts: DataFrame, fu_rows: DataFrame, pred_rows: DataFrame) -> DataFrame:
    """The overview lines from the count table and the per-agent input row counts."""
    merged = counts.groupBy("agent").agg(
        F.sum("n").alias("merged_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    per_code = (
        counts.where(F.col("code").isNotNull())
        .groupBy("agent", "code").agg(F.sum("n").alias("c"))
    )
    top = per_code.groupBy("agent").agg(
        F.min_by("code", F.struct(-F.col("c"), F.col("code"))).alias("top_code"),
        F.max("c").alias("top_n"),
        F.sum("c").alias("coded_rows"),
    )
    date_range = F.when(
        F.col("first_month").isNotNull(),
        F.concat(month_label(F.col("first_month")), F.lit(" to "), month_label(F.col("last_month"))),
    )
    top_industry = F.when(
        F.col("top_code").isNotNull(),
        F.concat(F.col("top_code"), F.lit(" ("),
                 F.substring(tx.report_label(F.col("top_code")), 1, 20), F.lit("...)")),
    )
    return (
        merged.join(top, "agent", "left")
        .join(pred_rows, "agent", "left")
        .join(fu_rows, "agent", "left")
        .select(
            "agent",
            F.coalesce("prediction_rows", F.lit(0)).alias("prediction_rows"),
            F.coalesce("first_use_rows", F.lit(0)).alias("first_use_rows"),
            "merged_rows",
            date_range.alias("date_range"),
            top_industry.alias("top_industry"),
            F.when(F.col("top_code").isNotNull(), percent_1dp(F.col("top_n"), F.col("coded_rows")))
            .alias("top_industry_pct"),
        )
    )


def clean_confidence(predictions: DataFrame) -> DataFrame:
    """Predictions with NaN confidence read as null (Spark's NaN would poison
    averages and compare greater than every number)."""
    c = F.col("confidence")
    return predictions.withColumn("confidence", F.when(~F.isnan(c), c))


def confidence_stats(predictions: DataFrame) -> DataFrame:
    """Per agent over all prediction rows: mean, exact median, sample std, min, max
    of confidence (NaN as missing), and counts strictly above 0.9 / 0.8 / 0.7.

    The median comes from ``exact_median``, which never holds an agent's
    values in one task; everything else is one partial aggregation.
    """
    p = clean_confidence(predictions)
    c = F.col("confidence")
    stats = exact_median(p, ["agent"], "confidence", extra_aggs=(
        F.avg(c).alias("mean_confidence"),
        F.stddev_samp(c).alias("std_confidence"),
        F.min(c).alias("min_confidence"),
        F.max(c).alias("max_confidence"),
        F.count_if(c > F.lit(0.9)).alias("above_09"),
        F.count_if(c > F.lit(0.8)).alias("above_08"),
        F.count_if(c > F.lit(0.7)).alias("above_07"),
    ))
    return stats.select(
        "agent", "mean_confidence", F.col("median").alias("median_confidence"), "std_confidence",
        "min_confidence", "max_confidence", "above_09", "above_08", "above_07")


def approx_confidence_quantiles(predictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per agent, approximate deciles and quartiles of confidence (rank error 1/accuracy)."""
    c = F.col("confidence")
    q = F.percentile_approx(c, [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        predictions.where(c.isNotNull() & ~F.isnan(c))
        .groupBy("agent").agg(q.alias("q"))
        .select("agent", *[F.col("q")[i].alias(n) for i, n in
                           enumerate(["p10", "p25", "p50", "p75", "p90"])])
    )


# ---------------------------------------------------------------- series reports

def rank_series(grid: DataFrame) -> DataFrame:
    """Per agent and code: final cumulative count and its dense order (1, 2, ...)."""
    r = final_values(grid)
    return r.select("agent", "code", "final_repos", F.col("rank").cast("int").alias("rank"))


def top_industries(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k codes with the most adoptions per agent (ties by smaller code), short labels."""
    totals = dated_coded(counts).groupBy("agent", "code").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("agent").orderBy(F.desc("total"), "code")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "agent", F.col("rank").cast("int").alias("rank"), "code",
            F.coalesce(tx.lookup(tx.SHORT_LABELS, F.col("code")), F.lit(tx.UNKNOWN_LABEL)).alias("label"),
            "total",
        )
    )


def recent_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The n latest months of monthly adoption per agent, totals unchanged."""
    w = Window.partitionBy("agent").orderBy(F.desc("month"))
    return monthly.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def series_as_of(cumulative: DataFrame, as_of: str) -> DataFrame:
    """Rows of the cumulative series with month at or before ``as_of`` ('YYYY-MM')."""
    return cumulative.where(F.col("month") <= F.lit(as_of))


def dashboard_as_of(cumulative: DataFrame, as_of: str | None = None) -> DataFrame:
    """Headline figures per agent as of a month (default: the agent's last month).

    A window over the agent's grid rows marks the last kept month; one
    aggregation then reads everything, so the series is computed once. The
    grid holds every code of the agent in every month, so the codes of the
    kept months are all of the agent's codes.
    """
    per_agent = Window.partitionBy("agent")
    base = cumulative
    if as_of is not None:
        base = base.where(F.col("month") <= F.lit(as_of))
    base = base.withColumn("last_month", F.max("month").over(per_agent))
    at_last = F.col("month") == F.col("last_month")
    return base.groupBy("agent").agg(
        F.min("month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.count_distinct("month").cast("int").alias("n_months"),
        F.count_distinct("code").cast("int").alias("n_sectors"),
        F.sum(F.when(at_last, F.col("cumulative_repos"))).alias("total_repos"),
        F.min_by(F.when(at_last, F.col("code")),
                 F.when(at_last, F.struct(-F.col("cumulative_repos"), F.col("code")))).alias("top_sector"),
    ).select(
        "agent", "first_month", "last_month", "n_months", "n_sectors", "total_repos",
        "top_sector", abbreviate_count(F.col("total_repos")).alias("total_label"),
    )


def adoption_chart_series(grid: DataFrame, top_n: int = 10) -> DataFrame:
    """Per agent and month: the top_n codes by total keep their series, the rest
    are summed into 'Other' (ranked top_n + 1), with legend labels.

    A code's total and rank are windows over the agent's grid rows
    (``dense_rank`` on total descending, then code, numbers the codes), so
    the grid is read once and never joined to itself.
    """
    total = F.sum("new_repos").over(Window.partitionBy("agent", "code"))
    ranked = grid.withColumn("total", total).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("agent").orderBy(F.desc("total"), "code")))
    is_top = F.col("rank") <= top_n
    series = F.when(is_top, F.col("code")).otherwise(F.lit("Other"))
    out = (
        ranked.groupBy("agent", "month", series.alias("series"))
        .agg(F.sum("new_repos").alias("new_repos"),
             F.min(F.when(is_top, F.col("rank")).otherwise(F.lit(top_n + 1))).alias("rank"))
    )
    label = F.when(F.col("series") == "Other", F.lit("Other")).otherwise(tx.display_name(F.col("series")))
    return with_month_label(out).select(
        "agent", "month", "series", label.alias("label"),
        F.col("rank").cast("int").alias("rank"), "new_repos",
    )


def sector_monthly_share(grid: DataFrame) -> DataFrame:
    """Each grid cell's share of its agent-month's new adoptions."""
    month_total = F.sum("new_repos").over(Window.partitionBy("agent", "month"))
    out = grid.withColumn("month_total", month_total)
    return with_month_label(out).select(
        "agent", "month", "code", "new_repos", "month_total",
        (F.col("new_repos") / F.col("month_total")).alias("share"),
    )


def sector_rank_by_agent(counts: DataFrame) -> DataFrame:
    """Per agent and code: adoptions, share of the agent's adoptions, competition rank."""
    per_code = dated_coded(counts).groupBy("agent", "code").agg(F.sum("n").alias("repos"))
    total = F.sum("repos").over(Window.partitionBy("agent"))
    rank = F.rank().over(Window.partitionBy("agent").orderBy(F.desc("repos")))
    return per_code.select(
        "agent", "code", "repos", (F.col("repos") / total).alias("share"),
        rank.cast("int").alias("rank"),
    )


def adoption_growth(counts: DataFrame) -> DataFrame:
    """New adoptions per agent, code and calendar month (every month from the
    agent's first to last adoption month), with first and second differences."""
    cells = dated_coded(counts).groupBy("agent", "code", "month").agg(F.sum("n").alias("n"))
    series = cells.groupBy("agent", "code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    per_agent = Window.partitionBy("agent")
    first = F.min(F.array_min(F.map_keys("by_month"))).over(per_agent)
    last = F.max(F.array_max(F.map_keys("by_month"))).over(per_agent)
    calendar = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    grid = (
        series.withColumn("first", first).withColumn("last", last)
        .select("agent", "code", "by_month", F.explode(calendar).alias("month"))
        .select("agent", "code", "month",
                F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("new_repos"))
    )
    w = Window.partitionBy("agent", "code").orderBy("month")
    change = F.col("new_repos") - F.lag("new_repos").over(w)
    out = grid.withColumn("change", change)
    out = out.withColumn("acceleration", F.col("change") - F.lag("change").over(w))
    return with_month_label(out).select("agent", "month", "code", "new_repos", "change", "acceleration")


def month_industry_pivot(counts: DataFrame) -> DataFrame:
    """Wide month x sector counts: one row per agent and month with adoptions, one
    column per report sector, and ``other_codes`` for codes outside the 20
    sectors, so each row still sums to the month's adoptions."""
    cells = dated_coded(counts)
    cols = [F.sum(F.when(F.col("code") == c, F.col("n")).otherwise(F.lit(0))).alias(c)
            for c in tx.SECTOR_CODES]
    other = F.sum(F.when(~F.col("code").isin(tx.SECTOR_CODES), F.col("n")).otherwise(F.lit(0)))
    out = cells.groupBy("agent", "month").agg(*cols, other.alias("other_codes"),
                                              F.sum("n").alias("total"))
    return with_month_label(out)


# ---------------------------------------------------------------- cross-agent reports

def cross_agent_summary(pairs: DataFrame) -> DataFrame:
    """Distinct adopting repositories per agent and over all agents ('ALL')."""
    per_agent = pairs.groupBy("agent").agg(
        F.count(F.lit(1)).alias("distinct_repos"), F.sum("rows").alias("adoption_rows"))
    overall = pairs.groupBy("nwo").agg(F.sum("rows").alias("rows")).select(
        F.lit(1).alias("distinct_repos"), "rows", F.lit(0).alias("summed_repos"))
    summed = per_agent.select(
        F.lit(0).alias("distinct_repos"), F.lit(0).alias("rows"), F.col("distinct_repos").alias("summed_repos"))
    # one global aggregate over both inputs gives the 'ALL' row without a join
    all_row = overall.unionByName(summed).agg(
        F.sum("distinct_repos").alias("distinct_repos"),
        F.sum("summed_repos").alias("summed_repos"),
        F.sum("rows").alias("adoption_rows"),
    )
    return per_agent.select(
        "agent", "distinct_repos", F.col("distinct_repos").alias("summed_repos"), "adoption_rows",
    ).unionByName(all_row.select(
        F.lit("ALL").alias("agent"),
        F.coalesce(F.col("distinct_repos"), F.lit(0)).cast("long").alias("distinct_repos"),
        F.coalesce(F.col("summed_repos"), F.lit(0)).cast("long").alias("summed_repos"),
        F.coalesce(F.col("adoption_rows"), F.lit(0)).cast("long").alias("adoption_rows")))


def unordered_pairs(arr):
    """Array of structs (agent_a, agent_b) for every pair i < j of a sorted array."""
    idx = F.sequence(F.lit(1), F.size(arr))
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(arr, i + 1, F.greatest(F.size(arr) - i, F.lit(0))),
        lambda b: F.struct(F.element_at(arr, i).alias("agent_a"), b.alias("agent_b")))))


def agent_overlap(pairs: DataFrame) -> DataFrame:
    """For each unordered pair of agents with adoptions: shared and exclusive repositories.

    Each repository is reduced to its sorted set of agents, and sets are
    counted; pairs are then expanded from the (few) distinct sets, never
    from repositories, so no per-repository pair list is built.
    """
    sets = (
        pairs.groupBy("nwo").agg(F.array_sort(F.collect_set("agent")).alias("agents"))
        .groupBy("agents").agg(F.count(F.lit(1)).alias("repos"))
    )
    agent_totals = pairs.groupBy("agent").agg(F.count(F.lit(1)).alias("total"))
    all_agents = agent_totals.agg(F.array_sort(F.collect_list("agent")).alias("agents"))
    # every unordered pair of the agents present, generated from one small row
    all_pairs = all_agents.select(F.explode(unordered_pairs(F.col("agents"))).alias("p")).select(
        "p.agent_a", "p.agent_b")
    shared = (
        sets.where(F.size("agents") >= 2)
        .select("repos", F.explode(unordered_pairs(F.col("agents"))).alias("p"))
        .groupBy(F.col("p.agent_a").alias("agent_a"), F.col("p.agent_b").alias("agent_b"))
        .agg(F.sum("repos").alias("shared_repos"))
    )
    ta = agent_totals.select(F.col("agent").alias("agent_a"), F.col("total").alias("total_a"))
    tb = agent_totals.select(F.col("agent").alias("agent_b"), F.col("total").alias("total_b"))
    return (
        all_pairs.join(shared, ["agent_a", "agent_b"], "left")
        .join(ta, "agent_a").join(tb, "agent_b")
        .select(
            "agent_a", "agent_b",
            F.coalesce("shared_repos", F.lit(0)).alias("shared_repos"),
            (F.col("total_a") - F.coalesce("shared_repos", F.lit(0))).alias("only_a"),
            (F.col("total_b") - F.coalesce("shared_repos", F.lit(0))).alias("only_b"),
        )
    )


def approx_distinct_adopters(adoptions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct nwo per agent and month; register merges
    are order-free, so the estimate does not depend on partitioning."""
    return (
        adoptions.groupBy("agent", "month")
        .agg(F.approx_count_distinct("nwo", rsd).alias("approx_repos"))
    )


# ---------------------------------------------------------------- confidence reports

def confidence_bin(c, bins: int):
    """Equal-width bin 1..bins of a confidence in [0, 1]; 1.0 falls in the last bin.

    The first guess floor(c * bins) + 1 is corrected against the exact bin
    edges (b - 1) / bins, so floating rounding never moves a value across an edge.
    """
    guess = F.least(F.floor(c * F.lit(float(bins))).cast("int") + 1, F.lit(bins))
    lower = (guess - 1).cast("double") / F.lit(float(bins))
    upper = guess.cast("double") / F.lit(float(bins))
    return (
        F.when(c < lower, guess - 1)
        .when((c >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )


def confidence_distribution(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of confidence per agent in ``bins`` equal-width bins over [0, 1];
    every agent of the predictions gets every bin, empty ones with n = 0.

    One aggregation over the predictions: rows outside [0, 1] (null, NaN)
    land in a null bin, which keeps their agent known without a second scan.
    """
    c = F.col("confidence")
    in_range = c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1)
    counts = (
        predictions.groupBy("agent", F.when(in_range, confidence_bin(c, bins)).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_agent = counts.groupBy("agent").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("by_bin"))
    return (
        by_agent.select("agent", "by_bin", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        .select(
            "agent", F.col("bin").cast("int").alias("bin"),
            ((F.col("bin") - 1).cast("double") / F.lit(float(bins))).alias("lower"),
            (F.col("bin").cast("double") / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.try_element_at("by_bin", F.col("bin")), F.lit(0)).cast("long").alias("n"),
        )
    )


def low_confidence(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Prediction rows with confidence strictly below ``threshold`` (null and NaN excluded)."""
    c = F.col("confidence")
    return predictions.where(c.isNotNull() & ~F.isnan(c) & (c < F.lit(float(threshold)))).select(
        "nwo", "agent", "predicted_naics", "confidence", "repo_description")
