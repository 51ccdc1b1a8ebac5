"""The files the export jobs write: layout, headers, order, one document per agent."""

import csv
import glob
import json

import pytest
from fixtures import edge_tables, write_tables

from uptake.plans import export_jobs


@pytest.fixture(scope="module")
def edge_dir(spark):
    from uptake.session import work_dir
    folder = work_dir(spark, "edge_tables")
    fu, pr = edge_tables(spark)
    # a second agent whose predictions carry no confidence at all
    extra_fu = spark.createDataFrame([("b/1", "dry", None)], fu.schema)
    extra_pr = spark.createDataFrame([("b/1", "dry", "51", None, None, None)], pr.schema)
    return write_tables(spark, folder, fu.unionByName(extra_fu), pr.unionByName(extra_pr))


def _csv(path_glob):
    files = glob.glob(path_glob)
    assert len(files) == 1, files
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_summary_reports(spark, edge_dir, scratch):
    overview = export_jobs.summary_statistics(spark, edge_dir, output_dir=scratch)
    assert sorted(r.agent for r in overview.collect()) == ["dry", "solo"]
    rows = _csv(f"{scratch}/overview/version-*/part-*.csv")
    assert rows[0] == ["Agent", "Repos with Predictions", "Repos with First Use", "Merged Repos",
                       "Date Range", "Top Industry", "Top Industry %"]
    assert rows[2] == ["solo", "8", "8", "7", "2025-01 to 2025-04", "54 (Professional, Scient...)", "50.0%"]
    breakdown = _csv(f"{scratch}/industry_breakdown/version-*/agent=solo/part-*.csv")
    assert breakdown == [["NAICS Code", "Industry", "Repo Count", "Percentage"],
                         ["54", "Professional, Scientific, and Technical Services", "3", "50.0%"],
                         ["51", "Information", "2", "33.3%"], ["99", "Unknown", "1", "16.7%"]]
    monthly = _csv(f"{scratch}/monthly_adoption/version-*/agent=solo/part-*.csv")
    assert monthly == [["month", "new_repos", "cumulative_repos"], ["2025-01", "1", "1"],
                       ["2025-02", "2", "3"], ["2025-04", "3", "6"]]
    conf = _csv(f"{scratch}/confidence_stats/version-*/agent=solo/part-*.csv")
    assert conf[0][-3:] == ["Repos > 0.9 conf", "Repos > 0.8 conf", "Repos > 0.7 conf"]
    assert conf[1][-3:] == ["1", "2", "4"]
    assert glob.glob(f"{scratch}/confidence_stats/version-*/agent=dry") == []


def test_cumulative_documents_on_disk(spark, edge_dir, scratch):
    export_jobs.cumulative_export(spark, edge_dir, output_dir=scratch)
    files = glob.glob(f"{scratch}/version-*/agent=solo/part-*.json")
    assert len(files) == 1
    lines = [ln for ln in open(files[0]) if ln.strip()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert set(doc) == {"months", "industries", "total_repos"}
    assert doc["months"] == ["2025-01", "2025-02", "2025-04"]
    assert [i["code"] for i in doc["industries"]] == ["51", "54", "99"]
    assert doc["total_repos"] == 5
    assert glob.glob(f"{scratch}/version-*/agent=dry") == []
