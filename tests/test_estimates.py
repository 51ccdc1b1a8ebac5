"""Estimates on small rows made up for the tests, against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.functions.quantiles import kth_largest
from uptake.operators import estimates
from uptake.plans import estimate_jobs


def test_missed_adopters_follow_from_the_overlap_of_rules(spark):
    rows = [("x", f"a/{i}", [1]) for i in range(10)] + [("x", f"b/{i}", [1, 2]) for i in range(4)] + [
        ("x", "c/1", [1]), ("x", "c/1", [2]), ("x", "c/1", [3]), ("solo", "a/1", [4]), ("x", None, [3])]
    uses = spark.createDataFrame(rows, "agent string, nwo string, rule_ids array<long>").withColumn(
        "ts", F.lit("2025-05-01T00:00:00Z").cast("timestamp"))
    early = uses.where("nwo = 'a/1'").withColumns({"nwo": F.lit("z/1"), "ts": F.lit("2023-05-01T00:00:00Z").cast("timestamp")})
    rules = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("solo", 4), ("new", 5), ("new", 6)], "agent string, rule_id long")
    found = {r.agent: tuple(r)[1:] for r in estimates.undetected_adoption(uses.unionByName(early), rules).collect()}
    missed = 2 / 3 * 10 * 9 / (2 * 5)
    assert found == {"x": (3, 15, 10, 4, pytest.approx(missed), pytest.approx(missed / (15 + missed))),
                     "solo": (1, 1, 1, 0, None, None), "new": (2, 0, 0, 0, 0.0, None)}


def test_adoption_shares_count_repositories_that_still_wait(spark):
    def times(rows, schema):
        table = spark.createDataFrame(rows, schema)
        return table.withColumns({c: F.col(c).cast("timestamp") for c in table.columns if c.endswith(("_at", "_date"))})

    crawls = times([("a", "2025-01-01T00:00:00Z", "2026-02-01T00:00:00Z"), ("a", "2020-01-01T00:00:00Z", "2026-01-01T00:00:00Z"),
                    ("b", "2025-01-01T12:00:00Z", "2026-02-01T00:00:00Z"), ("c", "2026-02-27T00:00:00Z", "2026-02-28T00:00:00Z"),
                    ("d", "2025-06-01T00:00:00Z", "2026-02-01T00:00:00Z"), ("late", "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z")],
                   "nwo string, created_at string, collected_at string")
    uses = times([("a", "x", "2025-01-03T23:00:00Z"), ("b", "x", "2025-01-01T13:00:00Z"), ("b", "x", "2025-03-01T13:00:00Z"),
                  ("d", "x", "2025-05-01T00:00:00Z"), ("late", "x", "2025-05-01T00:00:00Z"), ("gone", "x", "2025-01-01T00:00:00Z"),
                  ("c", "x", "2023-01-01T00:00:00Z")], "nwo string, agent string, first_use_date string")
    rows = estimates.time_to_adoption(uses, crawls).orderBy("days").collect()
    # b within its first day and d before it was created, then a; c waits for two days
    assert [tuple(r)[1:4] for r in rows] == [(0, 4, 2), (2, 2, 1)]
    assert [r.adopted_share for r in rows] == pytest.approx([0.5, 0.75])


def test_share_intervals_agree_with_drawing_every_owner(spark, small_dir):
    rows = estimate_jobs.sector_share_intervals(spark, small_dir).collect()
    again = estimates.sector_share_intervals(*[spark.read.parquet(f"{small_dir}/{t}.parquet").repartition(5)
                                               for t in ("first_use", "predictions")]).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    owners = {}
    first_use, predictions = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("first_use", "predictions"))
    for row in estimates.owner_sectors(first_use, predictions).collect():
        owners.setdefault(row.agent, []).append({s.sector: s.n for s in row.sectors})
    draw = np.random.default_rng(1)
    for agent, own in owners.items():
        sectors = sorted({s for o in own for s in o})
        counts = np.array([[o.get(s, 0) for s in sectors] for o in own])
        drawn = draw.poisson(1, (20_000, len(own))) @ counts
        drawn = drawn[drawn.sum(axis=1) > 0]
        shares, ranks = drawn / drawn.sum(axis=1, keepdims=True), 1 + (drawn[:, None, :] > drawn[:, :, None]).sum(axis=2)
        for i, sector in enumerate(sectors):
            row = next(r for r in rows if (r.agent, r.sector) == (agent, sector))
            assert row.repos == counts[:, i].sum() and row.share == pytest.approx(counts[:, i].sum() / counts.sum())
            for values, low, high in ((shares[:, i], row.share_low, row.share_high), (ranks[:, i], row.rank_low, row.rank_high)):
                ends = np.quantile(values, [0.01, 0.05, 0.95, 0.99])
                assert ends[0] - 1e-9 <= low <= ends[1] + 1e-9 and ends[2] - 1e-9 <= high <= ends[3] + 1e-9


def test_plausible_sectors_hold_the_true_one_as_often_as_promised(spark, sf_dir):
    scores, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("class_scores", "verified_labels"))
    checked = labels.where("label_set = 'calibration'")
    sizes = {}
    for error in (0.02, 0.1, 0.3):
        found = estimates.ambiguous_sectors(scores, labels, error).cache()
        assert found.where("n_sectors != size(sectors) OR sectors[0] != predicted_naics").isEmpty()
        both = checked.join(found, "nwo")
        assert both.where("array_contains(sectors, true_naics)").count() >= (1 - error) * both.count()
        sizes[error] = {r.nwo: set(r.sectors) for r in found.collect()}
    assert all(sizes[0.3][nwo] <= sizes[0.1][nwo] <= sizes[0.02][nwo] for nwo in sizes[0.1])


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_kth_largest(spark, accuracy):
    values = [float(i % 97) for i in range(1000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 11, 500, 990, 1000):
        assert kth_largest(rows, "v", k, 1000, accuracy) == sorted(values, reverse=True)[k - 1]
