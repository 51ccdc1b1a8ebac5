"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

import pytest
from jobs import job

from uptake.plans.reference_sql import available
from uptake.sources import sinks

NAMES = available()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_only_and_join_free_of_products(spark, small_dir, monkeypatch, name):
    plans, write = [], sinks.write_snapshot

    def noted(df, *args, **options):
        plans.append(plan_of(df))
        return write(df, *args, **options)

    # a job that writes its result returns a plain scan; what counts is the plan of what it writes
    monkeypatch.setattr(sinks, "write_snapshot", noted)
    plans.append(plan_of(job(name)(spark, small_dir)))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert not any(bad in plan for plan in plans), f"{name}: {bad} in plan"


def scan_schemas(df) -> list[set[str]]:
    """Columns each Parquet scan of the plan reads."""
    plan = df._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") or "FileSourceScan" in leaf.getClass().getName():
            out.append(set(leaf.requiredSchema().fieldNames()))
    return out


def test_scans_read_only_needed_columns(spark, sf_dir):
    schemas = scan_schemas(job("cumulative_by_industry")(spark, sf_dir))
    assert {"nwo", "agent", "first_use_date"} in schemas
    assert {"nwo", "agent", "predicted_naics"} in schemas
    assert all("repo_description" not in s and "confidence" not in s for s in schemas)
    schemas = scan_schemas(job("detection_precision")(spark, sf_dir))
    assert schemas == [{"agent", "is_correct"}]


def _partial_before_exchange(df, function: str) -> bool:
    """True when the physical plan combines ``function`` map-side before a shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the tree prints top-down: final aggregate, then the exchange, then the partial step
    return "Exchange" in plan and plan.find(f"partial_{function}", plan.find("Exchange")) > 0


def test_hot_groups_combine_map_side(spark, sf_dir):
    from uptake.operators import adoption as ad
    from uptake.operators import detection as dt
    from uptake.sources.tables import read_table
    activity = read_table(spark, sf_dir, "activity")
    fu, pr = read_table(spark, sf_dir, "first_use"), read_table(spark, sf_dir, "predictions")
    # copies of one delivery collapse before the de-duplicating shuffle
    assert _partial_before_exchange(dt.current_versions(activity), "max_by")
    # repeated keys are counted before the adoption join
    assert _partial_before_exchange(ad.keyed_counts(fu, pr)[0], "count")
    # the earliest date of a hot repository is reduced per task
    detections = dt.detect(activity, dt.load_rules(read_table(spark, sf_dir, "detection_rules")))
    assert _partial_before_exchange(dt.derive_first_use(detections), "min")
