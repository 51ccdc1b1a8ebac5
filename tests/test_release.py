"""The published data set, the classifier's measured quality, and moves between agents, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from uptake.operators import movement, revisions
from uptake.operators.detection import Rule
from uptake.plans import evaluation_jobs, export_jobs
from uptake.sources.schemas import FIRST_USE, PREDICTIONS
from uptake.sources.sinks import published, read_snapshot

RULES = [Rule(1, "x", "any", "message", "contains", "by-x", True, False),
         Rule(2, "y", "any", "message", "contains", "by-y", True, False)]


def _activity(spark, rows):
    """(id, nwo, author, message, day, arrival day) as activity."""
    def at(day):
        return dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
    return spark.createDataFrame(
        [(i, nwo, "commit", at(ts), author, None, message, at(arrived)) for i, nwo, author, message, ts, arrived in rows],
        "activity_id long, nwo string, kind string, ts timestamp, author string, head_branch string, message string, "
        "ingested_at timestamp")


def test_people_carry_agents_only_from_other_repositories(spark):
    rows = _activity(spark, [
        (1, "a/1", "ann", "by-x", "2025-01-05", "2025-01-06"),
        (2, "a/1", "ann", "by-x", "2025-01-04", "2025-01-06"),   # used before, but in the same repository
        (3, "a/2", "ann", "plain", "2025-02-01", "2025-02-01"),
        (4, "a/2", "bob", "by-x", "2025-02-03", "2025-02-03"),   # ann brought it
        (5, "a/3", "run[bot]", "by-x", "2025-02-09", "2025-02-09"),  # nobody is known
        (6, "a/4", "cat", "by-x", "2025-02-10", "2025-02-10"),
        (7, "a/4", "ann", "plain", "2025-02-11", "2025-02-11"),  # joined too late
        (8, "a/5", None, "by-y", "2025-02-10", "2025-02-10"),
    ])
    found = {(r.agent, r.month): tuple(r)[2:] for r in movement.adoption_spread(rows, RULES).collect()}
    assert found == {("x", "2025-01"): (1, 1, 0, 0, 0.0), ("x", "2025-02"): (3, 2, 1, 1, 0.5),
                     ("y", "2025-02"): (1, 0, 0, 0, None)}


def test_nowcast_grows_young_months_by_what_older_ones_gained(spark):
    late = [("a/1", "2025-01-05", "2025-01-05"), ("a/2", "2025-01-06", "2025-02-05"),
            ("a/3", "2025-02-05", "2025-02-05"), ("a/4", "2025-02-05", "2025-03-05"),
            ("a/5", "2025-03-05", "2025-03-05")]
    rows = _activity(spark, [(i, nwo, None, "by-x", ts, arrived) for i, (nwo, ts, arrived) in enumerate(late)])

    def nowcast(*args):
        found = revisions.adoption_nowcast(rows, RULES, *args, start="2025-01-01T00:00:00Z").collect()
        return {r.month: (r.age, r.known_repos, r.expected_repos) for r in found}
    # both earlier months doubled within a month, and the first one stayed as it was after that
    assert nowcast() == {"2025-01": (2, 2, 2.0), "2025-02": (1, 2, 2.0), "2025-03": (0, 1, 2.0)}
    assert nowcast("2025-02") == {"2025-01": (1, 2, 2.0), "2025-02": (0, 1, 2.0)}
    assert nowcast("2025-01") == {"2025-01": (0, 1, 1.0)}


def test_release_holds_one_clean_row_per_repository(spark, scratch):
    day = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    spark.createDataFrame([
        ("a/1", "x", "541511", 0.75, " d", ["t", "u"]), ("a/1", "x", "51", None, None, None), ("a/1", "x", "52", 0.6, None, None),
        ("a/2", "x", "31", None, None, None), ("a/2", "x", "11", None, None, None), ("a/3", "x", "99", 0.9, None, None),
        ("a/4", "x", "51", float("nan"), None, None), ("a/1", "y", None, 0.9, None, None)],
        PREDICTIONS).write.parquet(f"{scratch}/predictions.parquet")
    spark.createDataFrame([("a/1", "x", day + dt.timedelta(9)), ("a/1", "x", day), ("a/2", "x", None)],
                          FIRST_USE).write.parquet(f"{scratch}/first_use.parquet")
    for _ in range(2):  # the second run replaces the release
        manifest = export_jobs.dataset_release(spark, scratch, "2025-02-01", f"{scratch}/out").collect()
    assert {r.file: tuple(r)[2:] for r in manifest} == {
        "predictions/x_predictions.parquet": (7, 2, 3, 2), "predictions/y_predictions.parquet": (1, 1, 0, 0),
        "adoption_timing/x_first_use.parquet": (3, 1, 1, 1)}
    release = published(spark, f"{scratch}/out/2025-02-01")
    rows = spark.read.parquet(f"{release}/predictions/x_predictions.parquet")
    assert rows.columns == ["nwo", "predicted_naics", "confidence", "repo_description", "repo_topics"]
    assert sorted((r.nwo, r.predicted_naics, r.confidence) for r in rows.collect()) == [("a/1", "54", 0.75), ("a/2", "11", None)]
    assert spark.read.parquet(f"{release}/predictions/y_predictions.parquet").count() == 0
    assert [tuple(r) for r in spark.read.parquet(f"{release}/adoption_timing/x_first_use.parquet").collect()] == [
        ("a/1", day.replace(tzinfo=None))]
    sample = spark.read.option("header", True).csv(f"{release}/samples/high_confidence_sample.csv").collect()
    assert [tuple(r) for r in sample] == [("x", "a/1", "54", "0.75", " d", "t, u")]
    rejected = read_snapshot(spark, f"{scratch}/out/rejected/2025-02-01/predictions")
    assert sorted((r.agent, r.nwo, r.fault) for r in rejected.collect()) == [
        ("x", "a/3", "no sector"), ("x", "a/4", "confidence outside 0 to 1"), ("y", "a/1", "no sector")]


@pytest.fixture(scope="module")
def large_dir(sf_dir):
    return sf_dir.removesuffix("sf0.01") + "sf0.1"


def test_classifier_beats_the_largest_sector_on_held_out_repositories(spark, large_dir, scratch):
    rows = evaluation_jobs.model_performance(spark, large_dir, scratch).collect()
    split = evaluation_jobs.holdout_split(spark, large_dir).where("split = 'test'")
    crawled = spark.read.parquet(f"{large_dir}/repositories.parquet").select("nwo").distinct()
    tested = split.join(crawled, "nwo").groupBy("true_naics").count().collect()
    assert {r.code: r.actual for r in rows if r.actual} == {r.true_naics: r["count"] for r in tested}
    n = sum(r.actual for r in rows)
    assert n == sum(r.predicted for r in rows) and sum(r.tp for r in rows) > max(r.actual for r in rows)
    summary = read_snapshot(spark, f"{scratch}/summary").first()
    assert summary.pairs == n and summary.accuracy == pytest.approx(sum(r.tp for r in rows) / n)
    coverage = read_snapshot(spark, f"{scratch}/coverage").orderBy("threshold").collect()
    assert [r.threshold for r in coverage] == [0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(a.kept >= b.kept for a, b in zip(coverage, coverage[1:]))
    map_ = IsotonicRegressionModel.load(published(spark, f"{scratch}/calibration")).predictions.toArray().tolist()
    assert map_ == sorted(map_)
