"""Exact medians of a few huge groups without holding a group in one task.

Spark's ``median`` keeps every distinct value of a group in one aggregation
buffer. Here a group is an agent, i.e. a large share of all rows, so the
median is found in two cheap passes instead:

1. ``percentile_approx`` with accuracy A brackets the median: the values at
   quantiles 0.5 -/+ 2/A have ranks at most 3n/A from 0.5 n, on each side of
   the true middle ranks, so the median lies between them.
2. Rows below the bracket are counted, and rows inside it are counted per
   distinct value. That leaves about 4n/A distinct values per group, whose
   running counts locate the middle ranks exactly.

Both passes are partial aggregations; the bracket table has one row per
group and is broadcast only when it is small. Should a bracket still hold
more than ``max_window`` distinct values (around 1e11 values per group),
rounds of equal-width value histograms inside it narrow it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import checkpointed

from uptake.functions.sampling import fresh_columns

ACCURACY = 100_000
BROADCAST_GROUPS = 100_000
# distinct values one task may rank for one group before the bracket is narrowed further
MAX_WINDOW = 5_000_000


def _narrow(vals: DataFrame, bounds: DataFrame, group_cols: list[str], bins: int) -> DataFrame:
    """One refinement round: split each group's bracket into equal-width bins,
    count rows per bin, and keep the bins holding the two middle ranks.

    The new bracket ends are the smallest and largest values actually in
    those bins, so no rounding of bin edges can drop a value.
    """
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    width = hi - lo
    b = F.when(width > 0, F.least(F.floor((v - lo) / width * bins).cast("long"), F.lit(bins - 1))).otherwise(0)
    tagged = vals.join(bounds, group_cols)
    below = tagged.groupBy(*group_cols).agg(F.count_if(v < lo).alias("_below"))
    hist = (
        tagged.where((v >= lo) & (v <= hi))
        .groupBy(*group_cols, b.alias("_bin"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min(v).alias("_bmin"), F.max(v).alias("_bmax"),
             F.first("_n").alias("_n"))
    )
    running = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    ranked = (hist.join(below, group_cols)
              .withColumn("_upto", F.col("_below") + F.sum("_c").over(running))
              .withColumn("_from", F.col("_upto") - F.col("_c") + 1))
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*group_cols).agg(
        F.first("_n").alias("_n"),
        F.min(F.when((F.col("_from") <= r1) & (r1 <= F.col("_upto")), F.col("_bmin"))).alias("_lo"),
        F.max(F.when((F.col("_from") <= r2) & (r2 <= F.col("_upto")), F.col("_bmax"))).alias("_hi"),
    )


def exact_median(df: DataFrame, group_cols: list[str], value_col: str,
                 accuracy: int = ACCURACY, extra_aggs: tuple = (), max_window: int = MAX_WINDOW,
                 bins: int = 4096, max_rounds: int = 8) -> DataFrame:
    """(group_cols..., *extra_aggs, median) over the non-null values of ``value_col``.

    For an even count the median is the mean of the two middle values; a
    group without values gets a null median. ``extra_aggs`` are computed in
    the first (bracketing) pass, so callers get other statistics of the same
    groups without another scan.
    """
    v = F.col(value_col)
    eps = 2.0 / accuracy
    brackets = df.groupBy(*group_cols).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
        *extra_aggs,
    ).withColumn("_lo", F.col("_b")[0]).withColumn("_hi", F.col("_b")[1]).drop("_b")
    brackets = fresh_columns(checkpointed(brackets))
    bounds = brackets.where(F.col("_n") > 0).select(*group_cols, "_n", "_lo", "_hi")
    if bounds.count() <= BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    raw = df.where(v.isNotNull()).select(*group_cols, v.alias("_v"))

    def count_inside(bounds: DataFrame) -> DataFrame:
        # one pass: rows below the bracket share the null key, rows inside keep
        # their value; the result (about 4n / accuracy rows) is checkpointed so
        # the size check and the ranking below both read it without a rescan
        key = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
        return checkpointed(
            raw.join(bounds, group_cols).where(F.col("_v") <= F.col("_hi"))
            .groupBy(*group_cols, key.alias("_k"))
            .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
        )

    counted = count_inside(bounds)
    for _ in range(max_rounds):
        widest = counted.where(F.col("_k").isNotNull()).groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        if widest is None or widest <= max_window:
            break
        # a bracket still too wide for one task: narrow it by a value histogram
        bounds = fresh_columns(checkpointed(_narrow(raw, bounds, group_cols, bins)))
        if bounds.count() <= BROADCAST_GROUPS:
            bounds = F.broadcast(bounds)
        counted = count_inside(bounds)
    per_group = Window.partitionBy(*group_cols)
    running = per_group.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum(F.when(F.col("_k").isNull(), F.col("_c")).otherwise(F.lit(0))).over(per_group)
    ranked = (
        counted.withColumn("_below", below)
        .where(F.col("_k").isNotNull())
        .withColumn("_upto", F.col("_below") + F.sum("_c").over(running))
        .withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    )
    # middle ranks (1-based): floor((n + 1) / 2) and floor(n / 2) + 1
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    hit1 = (F.col("_from") <= r1) & (r1 <= F.col("_upto"))
    hit2 = (F.col("_from") <= r2) & (r2 <= F.col("_upto"))
    median = ranked.groupBy(*group_cols).agg(
        ((F.max(F.when(hit1, F.col("_k"))) + F.max(F.when(hit2, F.col("_k")))) / 2).alias("median"))
    return brackets.drop("_n", "_lo", "_hi").join(median, group_cols, "left")


def kth_largest(df: DataFrame, value_col: str, k: int, n: int, accuracy: int = ACCURACY) -> float:
    """The k-th largest of ``n`` non-null values, exactly.

    Approximate quantiles bracket it, so that one task ranks a few hundred-thousandths of the values.
    """
    v, at = F.col(value_col), 1 - k / n
    low, high = df.agg(F.percentile_approx(v, [max(0.0, at - 2 / accuracy), min(1.0, at + 2 / accuracy)], accuracy)).first()[0]
    above = df.where(v > high).count()
    inside = df.where(v.between(low, high)).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.orderBy(F.desc("v")))
    return inside.select("v", reached.alias("reached")).where(F.col("reached") >= k - above).agg(F.max("v")).first()[0]
