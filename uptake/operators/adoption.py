"""Adoptions: first-use rows joined to sector predictions, and their monthly series.

Everything here except ``join_adoptions`` works from one count table,
``adoption_counts`` = (agent, month, code, n). It is computed by
aggregating both inputs to their join key *before* the join and multiplying
the counts, so repeated keys never materialise their product and a hot
repository shrinks to a handful of rows before any shuffle. All later steps
(zero-fill grid, running totals, ranks, documents) touch only that small
table; no window ever runs over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.taxonomy import display_color, display_name
from uptake.functions.timefmt import month_label, utc_month, utc_month_start


def join_adoptions(first_use: DataFrame, predictions: DataFrame, null_keys_match: bool = False) -> DataFrame:
    """Every first-use row paired with every prediction row of the same agent and nwo.

    A null nwo matches nothing unless ``null_keys_match`` (null-safe
    equality, as a pandas merge would pair them); repeated keys multiply.
    Columns are carried as given; ``month`` is the UTC month of the date.
    """
    fu = first_use.select("agent", "nwo", "first_use_date")
    pr = predictions.select("agent", F.col("nwo").alias("p_nwo"), "predicted_naics").withColumnRenamed(
        "agent", "p_agent")
    if null_keys_match:
        cond = fu["agent"].eqNullSafe(pr["p_agent"]) & fu["nwo"].eqNullSafe(pr["p_nwo"])
    else:
        cond = (fu["agent"] == pr["p_agent"]) & (fu["nwo"] == pr["p_nwo"])
    return (
        fu.join(pr, cond, "inner")
        .select("agent", "nwo", "first_use_date", "predicted_naics",
                utc_month("first_use_date").alias("month"))
    )


def keyed_counts(first_use: DataFrame, predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs reduced to their join key before any join.

    (agent, nwo, month DATE, fu_n) and (agent, nwo, code, pr_n). Null nwo
    rows stay (the equi-join drops them), so per-agent input row counts
    come from the same aggregates and the inputs are scanned once.
    """
    fu = (first_use.groupBy("agent", "nwo", utc_month_start("first_use_date").alias("month"))
          .agg(F.count(F.lit(1)).alias("fu_n")))
    pr = (predictions.groupBy("agent", "nwo", F.col("predicted_naics").alias("code"))
          .agg(F.count(F.lit(1)).alias("pr_n")))
    return fu, pr


def counts_from_keyed(fu: DataFrame, pr: DataFrame) -> DataFrame:
    return (
        fu.join(pr, ["agent", "nwo"], "inner")
        .groupBy("agent", "month", "code")
        .agg(F.sum(F.col("fu_n") * F.col("pr_n")).alias("n"))
    )


def adoption_counts(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """(agent, month DATE, code, n): join_adoptions rows counted per month and code.

    Null months (null dates) and null codes are kept as groups so that each
    report can choose what to drop. ``n`` equals the number of join rows.
    """
    return counts_from_keyed(*keyed_counts(first_use, predictions))


def dated_coded(counts: DataFrame) -> DataFrame:
    """Adoptions proper: cells with a month and a code."""
    return counts.where(F.col("month").isNotNull() & F.col("code").isNotNull())


def month_code_grid(counts: DataFrame) -> DataFrame:
    """Zero-filled (agent, month DATE, code, new_repos, cumulative_repos).

    The grid is every observed month of an agent times every observed code
    of that agent. It is built per (agent, code) series by exploding the
    agent's month list, so no join multiplies rows; the running total is a
    window over one series (at most one row per month).
    """
    # The agent's month set is a window over its count cells (months x codes
    # rows), so the plan reads the inputs once and no self-join builds the grid.
    cells = dated_coded(counts).withColumn(
        "months", F.collect_set("month").over(Window.partitionBy("agent")))
    series = cells.groupBy("agent", "code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"),
        F.first("months").alias("months"),
    )
    grid = (
        series.select("agent", "code", "by_month", F.explode(F.sort_array("months")).alias("month"))
        .select(
            "agent", "month", "code",
            F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("new_repos"),
        )
    )
    w = (Window.partitionBy("agent", "code").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.withColumn("cumulative_repos", F.sum("new_repos").over(w))


def with_month_label(df: DataFrame, col: str = "month") -> DataFrame:
    return df.withColumn(col, month_label(F.col(col)))


def cumulative_by_industry(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per agent, month and sector: new adopting repositories and the running total."""
    grid = month_code_grid(adoption_counts(first_use, predictions))
    return with_month_label(grid).select("agent", "month", "code", "new_repos", "cumulative_repos")


def high_confidence_predictions(predictions: DataFrame, min_confidence: float) -> DataFrame:
    """Predictions whose confidence is strictly above ``min_confidence`` (null/NaN excluded)."""
    c = F.col("confidence")
    return predictions.where(c.isNotNull() & ~F.isnan(c) & (c > F.lit(float(min_confidence))))


def monthly_adoption(counts: DataFrame) -> DataFrame:
    """(agent, month, new_repos, cumulative_repos): all sectors, null sectors kept,
    null dates dropped; only months with adoptions appear."""
    per_month = (
        counts.where(F.col("month").isNotNull())
        .groupBy("agent", "month").agg(F.sum("n").alias("new_repos"))
    )
    w = (Window.partitionBy("agent").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = per_month.withColumn("cumulative_repos", F.sum("new_repos").over(w))
    return with_month_label(out).select("agent", "month", "new_repos", "cumulative_repos")


def final_values(grid: DataFrame) -> DataFrame:
    """(agent, code, final_repos, rank): series ordered by their last cumulative value,
    largest first, ties by smaller code."""
    last = grid.groupBy("agent", "code").agg(
        F.max_by("cumulative_repos", "month").alias("final_repos")
    )
    w = Window.partitionBy("agent").orderBy(F.desc("final_repos"), F.asc("code"))
    return last.withColumn("rank", F.row_number().over(w))


def cumulative_documents(grid: DataFrame) -> DataFrame:
    """One document row per agent: months, industries (ranked series) and total_repos.

    ``grid`` is ``month_code_grid`` output (month as DATE). Each (agent,
    code) series is gathered once; its rank is a window over the agent's
    series rows, so the grid is never joined to itself.
    """
    series = (
        grid.groupBy("agent", "code")
        .agg(F.sort_array(F.collect_list(F.struct("month", "new_repos", "cumulative_repos"))).alias("pts"))
        .withColumn("final_repos", F.element_at(F.col("pts"), -1)["cumulative_repos"])
    )
    rank = F.row_number().over(Window.partitionBy("agent").orderBy(F.desc("final_repos"), F.asc("code")))
    entries = series.withColumn("rank", rank).select(
        "agent", "rank", "final_repos",
        F.struct(
            F.col("code"),
            display_name(F.col("code")).alias("name"),
            display_color(F.col("code")).alias("color"),
            F.transform("pts", lambda p: p["cumulative_repos"]).alias("values"),
            F.transform("pts", lambda p: p["new_repos"]).alias("monthly"),
        ).alias("industry"),
        F.transform("pts", lambda p: F.date_format(p["month"], "yyyy-MM")).alias("months"),
    )
    return entries.groupBy("agent").agg(
        F.first("months").alias("months"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "industry"))), lambda r: r["industry"]
        ).alias("industries"),
        F.sum("final_repos").alias("total_repos"),
    )


def document_rows(documents: DataFrame) -> DataFrame:
    """Long rows (agent, month, code, name, color, new_repos, cumulative_repos) of documents.

    Fails when a series is shorter than the document's month list.
    """
    ind = documents.select("agent", "months", F.explode("industries").alias("ind"))
    n = F.size("months")
    ok = (F.size("ind.values") >= n) & (F.size("ind.monthly") >= n)
    months = F.when(ok, F.col("months")).otherwise(
        F.raise_error(F.lit("cumulative document: a series is shorter than its months"))
        .cast("array<string>")
    )
    return ind.select(
        "agent", "ind.code", "ind.name", "ind.color",
        F.posexplode(months).alias("i", "month"), "ind.values", "ind.monthly",
    ).select(
        "agent", "month", "code", "name", "color",
        F.element_at("monthly", F.col("i") + 1).alias("new_repos"),
        F.element_at("values", F.col("i") + 1).alias("cumulative_repos"),
    )


def adopter_pairs(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """(agent, nwo, rows): repositories with adoptions (dated and coded join rows),
    with the number of such rows, from inputs aggregated before the join."""
    fu = (first_use.where(F.col("nwo").isNotNull() & F.col("first_use_date").isNotNull())
          .groupBy("agent", "nwo").agg(F.count(F.lit(1)).alias("fu_n")))
    pr = (predictions.where(F.col("nwo").isNotNull() & F.col("predicted_naics").isNotNull())
          .groupBy("agent", "nwo").agg(F.count(F.lit(1)).alias("pr_n")))
    return fu.join(pr, ["agent", "nwo"]).select(
        "agent", "nwo", (F.col("fu_n") * F.col("pr_n")).alias("rows"))


def adopter_months(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct (agent, month label, nwo) of adoptions (dated and coded join rows)."""
    fu = (first_use.where(F.col("nwo").isNotNull() & F.col("first_use_date").isNotNull())
          .select("agent", "nwo", utc_month("first_use_date").alias("month")).distinct())
    pr = (predictions.where(F.col("nwo").isNotNull() & F.col("predicted_naics").isNotNull())
          .select("agent", "nwo").distinct())
    return fu.join(pr, ["agent", "nwo"])
