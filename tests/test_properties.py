"""Laws the jobs must keep: documents, merges, approximations, intake, time zones."""

import datetime as dt

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from uptake.operators import adoption as ad
from uptake.operators import detection as det
from uptake.plans import adoption_jobs, detection_jobs, evaluation_jobs, export_jobs, report_jobs
from uptake.sources.documents import read_cumulative_documents
from uptake.sources.intake import predictions_intake
from uptake.sources.sinks import published
from uptake.sources.tables import MissingColumnError, conform, read_table
from uptake.sources.schemas import PREDICTIONS


def test_documents_keep_their_laws(spark, sf_dir, scratch):
    docs = export_jobs.cumulative_export(spark, sf_dir, output_dir=scratch).collect()
    assert docs
    for doc in docs:
        finals = []
        for ind in doc.industries:
            assert len(ind.values) == len(ind.monthly) == len(doc.months)
            running = 0
            for v, m in zip(ind.values, ind.monthly):
                running += m
                assert v == running
            finals.append((-ind.values[-1], ind.code))
        assert finals == sorted(finals)
        assert doc.total_repos == sum(-f[0] for f in finals)
        assert doc.months == sorted(doc.months)


def test_documents_round_trip(spark, sf_dir, scratch):
    export_jobs.cumulative_export(spark, sf_dir, output_dir=scratch)
    rows = ad.document_rows(read_cumulative_documents(spark, scratch))
    want = adoption_jobs.cumulative_by_industry(spark, sf_dir)
    assert spark_rows(rows.drop("name", "color")) == spark_rows(want)


def test_short_series_is_an_error(spark, scratch):
    # made up for the test: a document whose series is shorter than its months
    doc = ('{"months": ["2025-01", "2025-02"], "industries": [{"code": "54", "name": "54: x", '
           '"color": "#000000", "values": [1], "monthly": [1]}], "total_repos": 1}')
    spark.createDataFrame([(doc,)], "value string").write.text(f"{scratch}/agent=solo")
    with pytest.raises(Exception, match="shorter"):
        ad.document_rows(read_cumulative_documents(spark, scratch)).collect()


def test_first_use_merge_is_idempotent(spark, sf_dir):
    existing = read_table(spark, sf_dir, "first_use")
    rules = det.load_rules(read_table(spark, sf_dir, "detection_rules"))
    update = det.derive_first_use(det.detect(read_table(spark, sf_dir, "activity"), rules))
    once = det.merge_first_use(existing, update)
    twice = det.merge_first_use(once, update)
    assert spark_rows(once) == spark_rows(twice)


def test_activity_dedup_is_idempotent(spark, sf_dir):
    once = det.current_versions(read_table(spark, sf_dir, "activity"))
    assert spark_rows(det.current_versions(once)) == spark_rows(once)
    assert once.count() == read_table(spark, sf_dir, "activity").select("activity_id").distinct().count()


def test_rules_near_misses(spark):
    rules = [det.Rule(1, "lens", "pr", "head_branch", "prefix", "lens/", True, False),
             det.Rule(2, "scribe", "commit", "message", "contains", "Co-Authored-By: Scribe", True, True),
             det.Rule(3, "pilot", "pr", "author", "equals", "pilot-agent[bot]", True, False)]
    # made up for the test: deliveries with matching and near-miss attribution text
    rows = [
        (1, "o/r", "pr", None, "x", "lens/fix", "m", None),
        (2, "o/r", "pr", None, "x", "fix-lens/blink", "m", None),
        (3, "o/r", "commit", None, "x", None, "wip\n\nco-authored-by: scribe <a@b>", None),
        (4, "o/r", "pr", None, "x", None, "co-authored-by: scribe", None),
        (5, "o/r", "pr", None, "pilot-agent[bot] ", None, "m", None),
        (6, "o/r", "pr", None, "pilot-agent[bot]", "lens/x", None, None),
    ]
    schema = ("activity_id long, nwo string, kind string, ts timestamp, author string, "
              "head_branch string, message string, ingested_at timestamp")
    now = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([r[:-1] + (now,) for r in rows], schema)
    got = sorted((r.activity_id, r.agent, tuple(r.rule_ids)) for r in det.detect(df, rules).collect())
    assert got == [(1, "lens", (1,)), (3, "scribe", (2,)), (6, "lens", (1,)), (6, "pilot", (3,))]


def test_approx_distinct_within_ten_percent(spark, sf_dir):
    approx = report_jobs.approx_distinct_adopters(spark, sf_dir)
    exact = ad.adopter_months(*adoption_jobs.load_adoption_inputs(spark, sf_dir)).groupBy(
        "agent", "month").agg(F.countDistinct("nwo").alias("exact"))
    rows = approx.join(exact, ["agent", "month"], "full").collect()
    assert rows
    for r in rows:
        assert r.approx_repos is not None and r.exact is not None
        assert abs(r.approx_repos - r.exact) <= 0.1 * r.exact


def test_approx_quantiles_within_rank_bound(spark, sf_dir):
    preds = read_table(spark, sf_dir, "predictions").where(
        F.col("confidence").isNotNull() & ~F.isnan("confidence"))
    values = {}
    for r in preds.select("agent", "confidence").collect():
        values.setdefault(r.agent, []).append(r.confidence)
    for row in report_jobs.approx_confidence_quantiles(spark, sf_dir).collect():
        xs = sorted(values[row.agent])
        n = len(xs)
        got = [row.p10, row.p25, row.p50, row.p75, row.p90]
        assert got == sorted(got)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], got):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_intake_splits_every_row(spark, sf_dir):
    preds = read_table(spark, sf_dir, "predictions")
    valid, bad = predictions_intake(preds)
    assert valid.count() + bad.count() == preds.count()
    assert bad.where(F.col("reason") == "").count() == 0
    assert valid.where(F.col("predicted_naics") == "541511").count() == 0


def test_declared_schema_on_read(spark):
    without_conf = spark.createDataFrame([("o/r", "a", "54")], "nwo string, agent string, predicted_naics string")
    out = conform(without_conf, PREDICTIONS, ("confidence", "repo_description", "repo_topics"))
    assert out.columns == [f.name for f in PREDICTIONS.fields]
    assert out.first().confidence is None
    with pytest.raises(MissingColumnError):
        conform(without_conf.drop("agent"), PREDICTIONS, ("confidence",))


def test_legacy_dates(spark):
    from uptake.sources.intake import legacy_first_use_import
    # made up for the test: date texts in accepted and rejected layouts
    rows = [("a/1", "x", "2025-01-31T23:30:00-05:00"), ("a/2", "x", "2025-01-31 23:30:00"),
            ("a/3", "x", "2025-02-01T00:00:00.1234567Z"), ("a/4", "x", "01/31/2025"),
            ("a/5", "x", ""), ("a/6", "x", None), ("a/7", "x", "2025-02-30T00:00:00Z")]
    good, bad = legacy_first_use_import(
        spark.createDataFrame(rows, "repo_nwo string, agent string, first_agent_commit string"))
    got = {r.nwo: r.first_use_date for r in good.collect()}
    assert got == {
        "a/1": dt.datetime(2025, 2, 1, 4, 30), "a/2": dt.datetime(2025, 1, 31, 23, 30),
        "a/3": dt.datetime(2025, 2, 1, 0, 0, 0, 123456), "a/6": None,
    }
    assert sorted(r.date_text for r in bad.collect()) == ["", "01/31/2025", "2025-02-30T00:00:00Z"]


def test_months_do_not_depend_on_the_session_zone(spark, sf_dir):
    utc = spark_rows(adoption_jobs.adoption_months(spark, sf_dir).select("nwo", "agent", "month"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = spark_rows(adoption_jobs.adoption_months(spark, sf_dir).select("nwo", "agent", "month"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc


def test_review_samples_have_exact_sizes(spark, sf_dir, scratch):
    band = read_table(spark, sf_dir, "predictions").where(
        (F.col("confidence") >= 0.7) & (F.col("confidence") <= 0.8) & ~F.isnan("confidence"))
    per_agent = {r.agent: r["count"] for r in band.groupBy("agent").count().collect()}
    out = evaluation_jobs.review_band_export(spark, sf_dir, n=20, seed=11, output_dir=scratch)
    got = {r.agent: r["count"] for r in out.groupBy("agent").count().collect()}
    assert got == {a: min(20, n) for a, n in per_agent.items()}
    assert spark.read.option("header", True).csv(published(spark, f"{scratch}/sample")).count() == out.count()
    sample = detection_jobs.detection_review_sample(spark, sf_dir, n=30, seed=2)
    counts = {r.agent: r["count"] for r in sample.groupBy("agent").count().collect()}
    volume = {r.agent: r.prs + r.commits for r in detection_jobs.detection_volume(spark, sf_dir).collect()}
    assert counts == {a: min(30, n) for a, n in volume.items()}


def test_exact_median_against_python(spark):
    import random
    import statistics
    rng = random.Random(3)
    rows = [("a", rng.random()) for _ in range(5001)] + [("b", rng.choice([0.1, 0.5, 0.9])) for _ in range(4000)]
    rows += [("c", 1.0), ("c", 3.0), ("d", None)]
    from uptake.functions.quantiles import exact_median
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=200).collect()}
    for g in ["a", "b", "c"]:
        assert got[g] == pytest.approx(statistics.median([v for k, v in rows if k == g]))
    assert got["d"] is None


def test_per_agent_files_and_legacy_names(spark, scratch):
    from uptake.sources.tables import read_agent_files
    fu = spark.createDataFrame([("o/a", "2025-01-31T23:30:00-05:00"), ("o/b", "2025-02-01 10:00:00")],
                               "repo_nwo string, first_agent_commit string")
    fu.write.parquet(f"{scratch}/alpha_first_use.parquet")
    out = read_agent_files(spark, scratch, ["alpha", "beta"], "first_use", "first_use")
    got = sorted((r.nwo, r.agent, r.first_use_date) for r in out.collect())
    assert got == [("o/a", "alpha", dt.datetime(2025, 2, 1, 4, 30)), ("o/b", "alpha", dt.datetime(2025, 2, 1, 10))]
    assert read_agent_files(spark, scratch, ["beta"], "first_use", "first_use") is None


def test_null_keys_match_only_on_request(spark):
    from fixtures import FIRST_USE_ROWS, PREDICTION_ROWS
    from uptake.sources.schemas import FIRST_USE
    fu = spark.createDataFrame(FIRST_USE_ROWS + [(None, "solo", None)], FIRST_USE)
    pr = spark.createDataFrame(PREDICTION_ROWS + [(None, "solo", "54", 0.9, None, None)], PREDICTIONS)
    assert ad.join_adoptions(fu, pr).count() == 7
    assert ad.join_adoptions(fu, pr, null_keys_match=True).count() == 8


def test_nanosecond_timestamps(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from uptake.sources.tables import read_table
    os.makedirs(scratch, exist_ok=True)
    ts = pa.array([1738283400123456789, None], type=pa.timestamp("ns", tz="UTC"))
    table = pa.table({"nwo": ["o/a", "o/b"], "agent": ["x", "x"], "first_use_date": ts})
    pq.write_table(table, f"{scratch}/first_use.parquet", coerce_timestamps=None, version="2.6")
    rows = read_table(spark, scratch, "first_use").orderBy("nwo").collect()
    assert rows[0].first_use_date == dt.datetime(2025, 1, 31, 0, 30, 0, 123456)
    assert rows[1].first_use_date is None


def test_downstream_jobs_read_a_written_detections_table(spark, sf_dir, scratch):
    written = detection_jobs.attribution_detection(spark, sf_dir, output_dir=scratch)
    from uptake.sources.sinks import latest_version
    path = latest_version(spark, scratch)[1]
    assert written.count() > 0
    for job in [detection_jobs.detection_volume, detection_jobs.monthly_detection_volume,
                detection_jobs.repository_selection, detection_jobs.first_use_reconciliation]:
        assert spark_rows(job(spark, sf_dir, detections_path=path)) == spark_rows(job(spark, sf_dir))


def test_cross_agent_summary_without_adoptions(spark):
    from fixtures import FIRST_USE_ROWS, PREDICTION_ROWS
    from uptake.operators import reports as rp
    from uptake.sources.schemas import FIRST_USE
    fu = spark.createDataFrame(FIRST_USE_ROWS, FIRST_USE).where("agent = 'nobody'")
    pr = spark.createDataFrame(PREDICTION_ROWS, PREDICTIONS)
    rows = rp.cross_agent_summary(ad.adopter_pairs(fu, pr)).collect()
    assert [tuple(r) for r in rows] == [("ALL", 0, 0, 0)]


def test_exact_median_narrows_wide_brackets(spark):
    import random
    import statistics

    from uptake.functions.quantiles import exact_median
    rng = random.Random(8)
    rows = [("a", rng.random()) for _ in range(3000)] + [("b", float(rng.randint(0, 5))) for _ in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    # a coarse bracket and a tiny window force the histogram rounds
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=20, max_window=10, bins=16).collect()}
    for g in ["a", "b"]:
        assert got[g] == pytest.approx(statistics.median([v for k, v in rows if k == g]))
