"""Adoption rates and published documents on small rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from uptake.operators import adoption, comparisons
from uptake.plans import comparison_jobs, export_jobs
from uptake.sources.sinks import published, read_snapshot


def test_sector_rate_moves_adopters_to_the_sector_of_their_agent(spark):
    first_use = spark.createDataFrame(
        [("a/1", "x", "2025-01-05"), ("a/1", "x", "2025-03-05"), ("a/2", "x", "2025-02-01"), ("a/3", "x", None),
         ("not/crawled", "x", "2025-01-01")], "nwo string, agent string, date string").selectExpr(
        "nwo", "agent", "cast(concat(date, 'T00:00:00Z') as timestamp) AS first_use_date")
    predictions = spark.createDataFrame(
        [("a/1", "x", "51", 0.4), ("a/1", "x", "54", float("nan")), ("a/2", "x", "541511", None), ("a/2", "x", "bad", 0.9),
         ("a/3", "x", "51", 0.9), ("not/crawled", "x", "51", 0.9)],
        "nwo string, agent string, predicted_naics string, confidence double")
    crawled = spark.createDataFrame([("a/1", "54"), ("a/2", "54"), ("a/3", "51"), ("a/4", "51")], "nwo string, sector string")
    rows = comparisons.sector_adoption_rate(first_use, predictions, crawled).collect()
    found = {(r.month, r.sector): (r.new_repos, r.adopted_repos, r.sector_repos, r.rate) for r in rows}
    assert len(rows) == 40
    assert found["2025-01", "51"] == (1, 1, 3, 1 / 3) and found["2025-02", "51"] == (0, 1, 3, 1 / 3)
    assert found["2025-01", "54"] == (0, 0, 1, 0.0) and found["2025-02", "54"] == (1, 1, 1, 1.0)
    assert found["2025-02", "11"] == (0, 0, 0, None)


def test_sector_rates_cover_all_crawled_repositories(spark, small_dir):
    rows = comparison_jobs.sector_adoption_rate(spark, small_dir).collect()
    crawled = spark.read.parquet(f"{small_dir}/repositories.parquet").select("nwo").distinct().count()
    months = {(r.agent, r.month) for r in rows}
    assert months and all(sum(r.sector_repos for r in rows if (r.agent, r.month) == m) == crawled for m in months)
    assert all(r.rate is None or 0 <= r.rate <= 1 for r in rows)


def _document(monthly):
    totals = [sum(monthly[:i + 1]) for i in range(len(monthly))]
    return {"months": ["2025-01", "2025-02"][:len(monthly)], "total_repos": totals[-1], "industries": [
        {"code": "54", "name": "n", "color": "#000000", "values": totals, "monthly": monthly}]}


def test_published_documents_in_one_folder(spark, tmp_path):
    for name, indent in (("a b", 2), ("c+d", None)):
        (tmp_path / f"{name}_cumulative.json").write_text(json.dumps(_document([2, 3]), indent=indent))
    rows = sorted((r.agent, r.month, r.new_repos, r.cumulative_repos) for r in export_jobs.published_series(spark, str(tmp_path)).collect())
    assert rows == [("a b", "2025-01", 2, 2), ("a b", "2025-02", 3, 5), ("c+d", "2025-01", 2, 2), ("c+d", "2025-02", 3, 5)]


@pytest.mark.parametrize("text", ['{"months": ["2025-01"], "indus', "{}", "[1]"])
def test_broken_documents_fail(spark, tmp_path, text):
    (tmp_path / "x_cumulative.json").write_text(text)
    with pytest.raises(Exception):
        export_jobs.published_series(spark, str(tmp_path)).collect()


def test_editions_differ_by_their_revisions(spark, tmp_path):
    for edition, documents in {"old": {"x": [2]}, "new": {"x": [1, 4], "y": [1]}}.items():
        (tmp_path / edition).mkdir()
        for agent, monthly in documents.items():
            (tmp_path / edition / f"{agent}_cumulative.json").write_text(json.dumps(_document(monthly)))
    rows = export_jobs.edition_comparison(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()
    assert sorted((r.agent, r.month, r.old_cumulative, r.new_cumulative, r.revision) for r in rows) == [
        ("x", "2025-01", 2, 1, -1), ("x", "2025-02", 2, 5, 3), ("y", "2025-01", 0, 1, 1)]


def test_per_agent_files_give_the_reports_of_the_tables(spark, small_dir, scratch):
    folder, agents = f"{scratch}/files", ["forge", "lens", "pilot", "scribe"]
    for name in ("predictions", "first_use"):
        for agent in agents[:3 if name == "predictions" else 4]:
            rows = spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.col("agent") == agent).drop("agent")
            if name == "first_use":
                rows = rows.withColumnRenamed("nwo", "project")
            rows.write.parquet(f"{folder}/{agent}_{name}.parquet")
    found = export_jobs.agent_folder_reports(spark, folder, f"{scratch}/out", {"project": "nwo"}).collect()
    assert {r.agent: r.status for r in found} == dict.fromkeys(agents[:3], "reported") | {"scribe": "skipped"}
    export_jobs.summary_statistics(spark, small_dir, f"{scratch}/tables")
    for report in ("industry_breakdown", "monthly_adoption", "confidence_stats"):
        ours, theirs = (spark.read.option("header", True).csv(published(spark, f"{scratch}/{side}/{report}"))
                        for side in ("out", "tables"))
        assert ours.exceptAll(theirs).isEmpty() and theirs.where("agent != 'scribe'").exceptAll(ours).isEmpty()
    documents = export_jobs.published_series(spark, f"{scratch}/out/cumulative")
    assert {r.agent for r in documents.select("agent").distinct().collect()} == set(agents[:3])


def test_study_from_activity_equals_its_written_tables(spark, small_dir, scratch):
    for _ in range(2):  # a second run publishes the same again
        rows = export_jobs.adoption_from_activity(spark, small_dir, scratch)
        tables = [read_snapshot(spark, f"{scratch}/{name}") for name in ("first_use", "predictions")]
        again = adoption.cumulative_by_industry(*tables)
        assert rows.count() and rows.exceptAll(again).isEmpty() and again.exceptAll(rows).isEmpty()
