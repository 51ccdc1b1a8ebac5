"""Seeded exact-size samples: sizes, determinism, independence of partitioning, uniformity."""

from collections import Counter

from pyspark.sql import functions as F

from uptake.functions.sampling import sample_rows, sample_units


def _units(spark, sizes):
    rows = [(g, i) for g, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "g string, id long")


def test_exact_sizes_and_small_groups(spark):
    df = _units(spark, {"big": 5000, "mid": 300, "tiny": 7})
    out = sample_units(df, ["g"], ["g", "id"], 250, seed=1)
    counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"big": 250, "mid": 250, "tiny": 7}
    assert out.select("g", "id").distinct().count() == out.count()


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    df = _units(spark, {"a": 3000, "b": 1200})
    one = sample_units(df.repartition(1), ["g"], ["g", "id"], 100, seed=9)
    many = sample_units(df.repartition(13, "id"), ["g"], ["g", "id"], 100, seed=9)
    assert sorted(one.collect()) == sorted(many.collect())
    other = sample_units(df, ["g"], ["g", "id"], 100, seed=10)
    assert sorted(other.collect()) != sorted(one.collect())


def test_roughly_uniform(spark):
    # each of 200 units should be drawn about 10 times in 40 draws of 50
    # (binomial: mean 10, sd 2.7)
    df = _units(spark, {"a": 200})
    hits = Counter()
    for seed in range(40):
        for r in sample_units(df, ["g"], ["g", "id"], 50, seed=seed).collect():
            hits[r.id] += 1
    assert sum(hits.values()) == 40 * 50
    assert len(hits) == 200
    assert min(hits.values()) >= 1 and max(hits.values()) <= 22


def test_repeated_rows(spark):
    # one row repeated 4000 times beside 100 distinct rows
    rows = [("a", "same")] * 4000 + [("a", f"r{i}") for i in range(100)] + [("b", "x")] * 3
    df = spark.createDataFrame(rows, "agent string, v string")
    out = sample_rows(df, ["agent"], 500, seed=3)
    by_agent = {r.agent: r["count"] for r in out.groupBy("agent").count().collect()}
    assert by_agent == {"a": 500, "b": 3}
    same = out.where(F.col("v") == "same").count()
    # the repeated row holds 4000 / 4100 of group a, so about 488 of 500 draws
    assert 470 <= same <= 500
    again = sample_rows(df.repartition(7), ["agent"], 500, seed=3)
    assert sorted(again.collect()) == sorted(out.collect())


def test_works_without_adaptive_execution(spark):
    from uptake.functions.quantiles import exact_median
    df = _units(spark, {"a": 500, "b": 40})
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sampled = sample_units(df, ["g"], ["g", "id"], 30, seed=4).count()
        rows = sample_rows(df.select("g"), ["g"], 30, seed=4).count()
        median = {r.g: r.median for r in exact_median(df, ["g"], "id").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (sampled, rows) == (60, 60)
    assert median == {"a": 249.5, "b": 19.5}
