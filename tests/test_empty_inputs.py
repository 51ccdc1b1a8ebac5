"""Every job runs on tables with the right schemas and no rows."""

import pytest

from uptake.__main__ import jobs

TABLES = ["first_use", "predictions", "legacy_first_use", "activity", "repositories",
          "detection_rules", "reviews", "verified_labels", "class_scores"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    from uptake.session import work_dir
    folder = work_dir(spark, "empty_tables")
    for t in TABLES:
        spark.read.parquet(f"{small_dir}/{t}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = jobs()[name](spark, empty_dir).collect()
    if name == "cross_agent_summary":
        assert [tuple(r) for r in rows] == [("ALL", 0, 0, 0)]
    else:
        assert rows == []
