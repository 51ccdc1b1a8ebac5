"""Seeded, exact-size uniform samples per group, independent of partitioning.

Every sampling unit gets a pseudo-random key in [0, 1) from a hash of the
seed and the unit's identity, so the draw depends only on seed and data.
The sample of a group is its n smallest keys, which is a uniformly random
n-subset. Finding them never sorts a whole group in one task: a single
aggregation counts, per group, the keys below 2^-k for k = 0..MAX_LEVEL;
the smallest threshold that still holds min(n, group size) keys is chosen,
and only the rows under it (about 2n per group) reach the final ranking.
The per-group thresholds are written to the checkpoint folder, so the
counting pass runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import checkpointed

MAX_LEVEL = 60
BROADCAST_GROUPS = 100_000
_MANTISSA = (1 << 53) - 1


def fresh_columns(df: DataFrame) -> DataFrame:
    """The same columns under new attribute ids.

    A checkpointed table keeps the column ids of the plan it came from, so
    joining it back to that plan needs fresh ids to keep the two sides apart.
    """
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def uniform_key(seed: int, *cols: Column) -> Column:
    """A double in [0, 1) determined by the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def smallest_keys_per_group(df: DataFrame, group_cols: list[str], key_col: str, n: int,
                            tie_cols: list[str]) -> DataFrame:
    """Rows with the n smallest ``key_col`` values of each group (all rows if fewer).

    Ties on the key are broken by ``tie_cols`` so the result is deterministic.
    """
    k = F.col(key_col)
    levels = [F.count_if(k < F.lit(2.0 ** -lvl)).alias(f"c{lvl}") for lvl in range(MAX_LEVEL + 1)]
    stats = df.groupBy(*group_cols).agg(*levels)
    need = F.least(F.col("c0"), F.lit(n))
    # smallest threshold 2^-lvl whose count still reaches `need`
    threshold = F.lit(1.0)
    for lvl in range(1, MAX_LEVEL + 1):
        threshold = F.when(F.col(f"c{lvl}") >= need, F.lit(2.0 ** -lvl)).otherwise(threshold)
    cut = fresh_columns(checkpointed(stats.select(*group_cols, threshold.alias("_threshold"))))
    # One row per group. Few groups (the usual case: agents) are broadcast so
    # the rows are filtered where they lie; many groups are joined by shuffle,
    # which then spreads evenly because no group dominates.
    if cut.count() <= BROADCAST_GROUPS:
        cut = F.broadcast(cut)
    candidates = df.join(cut, group_cols).where(k < F.col("_threshold")).drop("_threshold")
    w = Window.partitionBy(*group_cols).orderBy(k, *tie_cols)
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def sample_units(df: DataFrame, group_cols: list[str], unit_cols: list[str], n: int,
                 seed: int) -> DataFrame:
    """Uniform n-sample per group where ``unit_cols`` identify a unit uniquely."""
    keyed = df.withColumn("_key", uniform_key(seed, *[F.col(c) for c in unit_cols]))
    return smallest_keys_per_group(keyed, group_cols, "_key", n, unit_cols).drop("_key")


def sample_rows(df: DataFrame, group_cols: list[str], n: int, seed: int) -> DataFrame:
    """Uniform n-sample of rows per group when rows may repeat exactly.

    Identical rows are interchangeable, so they are first counted (a partial
    aggregation, so even a huge group of copies costs one row per task).
    The keys of a row's m copies are the order statistics of m uniform
    draws, generated from the seed: U(j) = 1 - prod_{i<=j} V_i^(1/(m-i+1)).
    Only the min(m, n) smallest copies can ever be drawn, so at most that
    many keys are made per distinct row.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    row_id = F.xxhash64(*[F.col(c) for c in cols])
    copies = distinct.select(
        *cols, "_m", row_id.alias("_row"),
        F.explode(F.sequence(F.lit(1), F.least(F.col("_m"), F.lit(n)).cast("long"))).alias("_j"),
    )
    v = uniform_key(seed, F.col("_row"), F.col("_j"))
    # log V_j / (m - j + 1); V is clamped away from 0 so the log stays finite
    step = F.log(F.greatest(v, F.lit(2.0 ** -60))) / (F.col("_m") - F.col("_j") + 1).cast("double")
    copies = copies.withColumn("_step", step)
    w = (Window.partitionBy("_row", *cols).orderBy("_j")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = copies.withColumn("_key", F.lit(1.0) - F.exp(F.sum("_step").over(w)))
    picked = smallest_keys_per_group(keyed, group_cols, "_key", n, ["_row", "_j"])
    return picked.select(*cols)
