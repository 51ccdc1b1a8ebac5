"""How published figures and first-use counts change as data arrives later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.timefmt import month_label, utc_month_start
from uptake.operators.adoption import document_rows
from uptake.operators.detection import COLLECTION_END, COLLECTION_START, Rule, in_period, match_expression
from uptake.session import checkpointed


def edition_comparison(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per agent, month and code of two editions of the cumulative documents: both monthly counts,
    both running totals, and the revision of the total.

    Months and codes are those of either edition. What one of them lacks counts as zero, so its total
    stays at the month before.
    """
    def monthly(documents: DataFrame, name: str) -> DataFrame:
        other = "new_monthly" if name == "old_monthly" else "old_monthly"
        return document_rows(documents).select("agent", "month", "code", F.col("new_repos").alias(name),
                                               F.lit(0).cast("long").alias(other))

    cells = monthly(old, "old_monthly").unionByName(monthly(new, "new_monthly")).groupBy("agent", "month", "code").agg(
        F.sum("old_monthly").alias("old_monthly"), F.sum("new_monthly").alias("new_monthly"))
    months = F.collect_set("month").over(Window.partitionBy("agent"))
    grid = cells.withColumn("months", months).groupBy("agent", "code").agg(
        F.first("months").alias("months"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("old_monthly", "new_monthly")))).alias("by_month"))
    counts = grid.select("agent", "code", F.explode("months").alias("month"), "by_month").withColumn(
        "n", F.try_element_at("by_month", "month"))
    filled = counts.select("agent", "month", "code", *[
        F.coalesce(F.col("n")[name], F.lit(0)).alias(name) for name in ("old_monthly", "new_monthly")])
    so_far = Window.partitionBy("agent", "code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumns({
        "old_cumulative": F.sum("old_monthly").over(so_far), "new_cumulative": F.sum("new_monthly").over(so_far),
    }).withColumn("revision", F.col("new_cumulative") - F.col("old_cumulative"))


def _known_first_uses(activity: DataFrame, rules: list[Rule], reports: list, start: str, end: str) -> DataFrame:
    """Per agent, report month (of ``reports``, as dates) and first-use month: the adopting repositories
    known at the end of the report month.

    A version of a commit or pull request counts from the month it arrives to the one in which an
    edit replaces it. Versions are reduced to months before they are spread over report months, so
    a busy repository costs a few rows.
    """
    arrived = utc_month_start("ingested_at").alias("arrived")
    matched = activity.select("activity_id", "ingested_at", arrived, "nwo", "ts", match_expression(rules).alias("m"))
    agents = F.transform(F.filter("m", lambda d: d.counts_for_first_use), lambda d: d.agent)
    qualifies = F.col("nwo").isNotNull() & in_period(F.col("ts"), start, end) & (F.size(agents) > 0)
    hit = F.when(qualifies, F.struct("nwo", utc_month_start("ts").alias("month"), agents.alias("agents")))
    versions = matched.select("activity_id", "arrived", "ingested_at", hit.alias("hit")).groupBy(
        "activity_id", "arrived").agg(F.max_by("hit", "ingested_at").alias("hit"))
    replaced = F.lead("arrived").over(Window.partitionBy("activity_id").orderBy("arrived"))
    uses = versions.withColumn("replaced", replaced).where(F.col("hit").isNotNull()).select(
        F.explode("hit.agents").alias("agent"), "hit.nwo", "hit.month", "arrived", "replaced").distinct()
    current = F.filter(F.array(*[F.lit(r).cast("date") for r in reports]), lambda r: (r >= F.col("arrived")) & (
        F.col("replaced").isNull() | (r < F.col("replaced"))))
    known = uses.select("agent", "nwo", "month", F.explode(current).alias("report")).groupBy(
        "agent", "nwo", "report").agg(F.min("month").alias("month"))
    return known.groupBy("agent", "report", "month").agg(F.count(F.lit(1)).alias("repos"))


def first_use_revisions(activity: DataFrame, rules: list[Rule], start: str = COLLECTION_START,
                        end: str = COLLECTION_END) -> DataFrame:
    """Per agent, report month and first-use month: the adopting repositories known at the end of the
    report month, and those known in the end."""
    # one value per calendar month
    reports = sorted(row.arrived for row in activity.select(
        utc_month_start("ingested_at").alias("arrived")).distinct().collect()) or [None]
    counts = _known_first_uses(activity, rules, reports, start, end)
    final = F.max(F.when(F.col("report") == F.lit(reports[-1]).cast("date"), F.col("repos"))).over(
        Window.partitionBy("agent", "month"))
    return counts.select("agent", month_label(F.col("report")).alias("report_month"),
                         month_label(F.col("month")).alias("month"), "repos",
                         F.coalesce(final, F.lit(0)).alias("final_repos"))


def adoption_nowcast(activity: DataFrame, rules: list[Rule], as_of: str | None = None,
                     start: str = COLLECTION_START, end: str = COLLECTION_END) -> DataFrame:
    """Per agent and first-use month: the adopting repositories known at the end of ``as_of``
    ('YYYY-MM', by default the last month in which activity arrived), and how many to expect in the end.

    Earlier months tell by which factor a month's count grows from each age to the next, over all
    months that had reached the later age by ``as_of``. A month is multiplied by the factors of all ages
    that still lie before it. An age that no month has passed yet changes nothing.
    """
    if as_of:
        last = dt.date.fromisoformat(f"{as_of}-01")
    else:
        last = activity.agg(F.max(utc_month_start("ingested_at")).alias("last")).first().last
    first = dt.datetime.fromisoformat(start).astimezone(dt.timezone.utc).date().replace(day=1)
    months = 0 if last is None else (last.year - first.year) * 12 + last.month - first.month + 1
    reports = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1)
               for i in range(months)] or [None]
    age = F.months_between("report", "month").cast("int")
    # at most one row per agent and pair of months; read for the factors and for the months themselves
    known = checkpointed(_known_first_uses(activity, rules, reports, start, end).where("report >= month").select(
        "agent", "month", "report", age.alias("age"), "repos"))

    now = F.col("report") == F.lit(last).cast("date")
    steps = known.select("agent", F.inline(F.array(
        F.struct("age", F.when(~now, F.col("repos")).alias("before"), F.lit(None).cast("long").alias("after")),
        F.struct((F.col("age") - 1).alias("age"), F.lit(None).cast("long").alias("before"), F.col("repos").alias("after")))))
    growth = steps.where("age >= 0").groupBy("agent", "age").agg(
        F.coalesce(F.try_divide(F.coalesce(F.sum("after"), F.lit(0)).cast("double"), F.sum("before").cast("double")),
                   F.lit(1.0)).alias("factor"))
    factors = growth.groupBy("agent").agg(F.sort_array(F.collect_list(F.struct("age", "factor"))).alias("factors"))
    ahead = F.filter("factors", lambda f: f.age >= F.col("age"))
    expected = F.aggregate(ahead, F.col("repos").cast("double"), lambda n, f: n * f.factor)
    return known.where(now).join(factors, "agent", "left").select(
        "agent", month_label(F.col("month")).alias("month"), "age", F.col("repos").alias("known_repos"),
        F.coalesce(expected, F.col("repos").cast("double")).alias("expected_repos"))
