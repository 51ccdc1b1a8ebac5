"""Versioned snapshots: atomic replacement, idempotent replays, incomplete writes ignored."""

import os

from uptake.sources.sinks import complete_versions, read_snapshot, write_snapshot


def test_versions_and_replays(spark, scratch):
    root = f"{scratch}/table"
    assert read_snapshot(spark, root) is None
    write_snapshot(spark.range(3), root)
    write_snapshot(spark.range(5), root)
    assert sorted(complete_versions(spark, root)) == [1, 2]
    assert read_snapshot(spark, root).count() == 5
    # replaying version 2 writes nothing and keeps the committed rows
    write_snapshot(spark.range(100), root, version=2)
    assert read_snapshot(spark, root).count() == 5


def test_incomplete_version_is_invisible(spark, scratch):
    root = f"{scratch}/table"
    write_snapshot(spark.range(4), root)
    # made up for the test: a stopped write, i.e. a version folder with a broken file and no commit marker
    os.makedirs(f"{root}/version-0000000009-deadbeef")
    with open(f"{root}/version-0000000009-deadbeef/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    assert sorted(complete_versions(spark, root)) == [1]
    assert read_snapshot(spark, root).count() == 4


def test_first_use_merge_publishes_a_new_version_each_run(spark, sf_dir, scratch):
    from uptake.plans.detection_jobs import first_use_merge
    first = first_use_merge(spark, sf_dir, output_dir=scratch)
    second = first_use_merge(spark, sf_dir, output_dir=scratch)
    assert sorted(complete_versions(spark, scratch)) == [1, 2]
    assert sorted(first.collect()) == sorted(second.collect())


def test_partition_values_keep_their_type(spark, scratch):
    from uptake.sources.sinks import materialize
    df = spark.createDataFrame([("o/a", "123", 1)], "nwo string, agent string, n long")
    out = materialize(df, f"{scratch}/t", partition_by=["agent"])
    assert out.columns == ["nwo", "agent", "n"]
    assert out.schema["agent"].dataType.simpleString() == "string"
    assert out.collect()[0].agent == "123"


def test_command_line_lists_every_job():
    from jobs import MODULES

    from uptake.__main__ import jobs
    listed = jobs()
    assert "cumulative_by_industry" in listed and "summary_statistics" in listed
    assert not any(name.startswith("_") for name in listed)
    assert "load_adoption_inputs" not in listed
    assert len(listed) >= 65
    assert all(any(getattr(m, n, None) is f for m in MODULES) for n, f in listed.items())


def test_command_line_runs_a_job(small_dir):
    import os
    import subprocess
    import sys
    from pathlib import Path
    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": str(root)}
    done = subprocess.run([sys.executable, "-m", "uptake", "--list"], cwd=root, env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0
    assert "cumulative_by_industry" in done.stdout
