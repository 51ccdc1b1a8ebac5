"""The hand-worked one-agent fixture: each report's expected rows."""

import pytest
from fixtures import edge_tables

from uptake.operators import adoption as ad
from uptake.operators import reports as rp


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def counts(tables):
    return ad.adoption_counts(*tables).cache()


def test_overview(counts, tables):
    row = rp.agent_overview(*tables).collect()[0]
    assert (row.prediction_rows, row.first_use_rows, row.merged_rows) == (8, 8, 7)
    assert row.date_range == "2025-01 to 2025-04"
    assert row.top_industry == "54 (Professional, Scient...)"
    assert row.top_industry_pct == "50.0%"


def test_breakdown(counts):
    rows = {r.code: (r.industry, r.repo_count, r.percentage, r.rank)
            for r in rp.industry_breakdown(counts).collect()}
    assert rows == {
        "54": ("Professional, Scientific, and Technical Services", 3, "50.0%", 1),
        "51": ("Information", 2, "33.3%", 2),
        "99": ("Unknown", 1, "16.7%", 3),
    }


def test_monthly(counts):
    rows = [(r.month, r.new_repos, r.cumulative_repos)
            for r in ad.monthly_adoption(counts).orderBy("month").collect()]
    assert rows == [("2025-01", 1, 1), ("2025-02", 2, 3), ("2025-04", 3, 6)]


def test_document(counts):
    doc = ad.cumulative_documents(ad.month_code_grid(counts)).collect()[0]
    assert doc.months == ["2025-01", "2025-02", "2025-04"]
    series = [(i.code, i.values, i.monthly, i.name, i.color) for i in doc.industries]
    assert series == [
        ("51", [0, 1, 2], [0, 1, 1], "51: Information", "#A23B72"),
        ("54", [1, 2, 2], [1, 1, 0], "54: Professional Services", "#2E86AB"),
        ("99", [0, 0, 1], [0, 0, 1], "99: 99", "#666666"),
    ]
    assert doc.total_repos == 5


def test_headline(counts):
    grid = ad.with_month_label(ad.month_code_grid(counts))
    row = rp.dashboard_as_of(grid).collect()[0]
    assert (row.total_repos, row.n_months, row.top_sector, row.total_label) == (5, 3, "51", "5")
    early = rp.dashboard_as_of(grid, "2025-02").collect()[0]
    assert (early.last_month, early.total_repos, early.n_sectors) == ("2025-02", 3, 3)


def test_top_one_plus_other(counts):
    grid = ad.month_code_grid(counts)
    rows = {(r.series, r.month): r.new_repos for r in rp.adoption_chart_series(grid, top_n=1).collect()}
    assert [rows[("51", m)] for m in ["2025-01", "2025-02", "2025-04"]] == [0, 1, 1]
    assert [rows[("Other", m)] for m in ["2025-01", "2025-02", "2025-04"]] == [1, 1, 1]


def test_confidence_stats(tables):
    row = rp.confidence_stats(tables[1]).collect()[0]
    assert row.mean_confidence == pytest.approx(0.714286, abs=1e-6)
    assert row.median_confidence == pytest.approx(0.75)
    assert row.std_confidence == pytest.approx(0.201483, abs=1e-6)
    assert (row.min_confidence, row.max_confidence) == (0.4, 0.95)
    assert (row.above_09, row.above_08, row.above_07) == (1, 2, 4)


def test_nan_is_missing(spark):
    df = spark.createDataFrame([("x", "a", "54", float("nan"), None, None),
                                ("y", "a", "54", 0.95, None, None)],
                               "nwo string, agent string, predicted_naics string, confidence double, "
                               "repo_description string, repo_topics array<string>")
    row = rp.confidence_stats(df).collect()[0]
    assert (row.mean_confidence, row.max_confidence, row.above_09) == (0.95, 0.95, 1)
    assert row.std_confidence is None


def test_repeated_keys_multiply(spark):
    from fixtures import ts

    from uptake.sources.schemas import FIRST_USE, PREDICTIONS
    fu = spark.createDataFrame([("r/1", "x", ts("2025-03-01T00:00:00+00:00"))] * 2, FIRST_USE)
    pr = spark.createDataFrame([("r/1", "x", "54", 0.9, None, None), ("r/1", "x", "54", 0.6, None, None)],
                               PREDICTIONS)
    assert ad.join_adoptions(fu, pr).count() == 4
    row = ad.cumulative_by_industry(fu, pr).collect()[0]
    assert (row.month, row.code, row.new_repos, row.cumulative_repos) == ("2025-03", "54", 4, 4)


def test_printed_numbers_round_as_reported(spark):
    from pyspark.sql import functions as F

    from uptake.functions.timefmt import abbreviate_count, percent_1dp
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (1, 8)], "a long, b long")
    assert [r.p for r in df.select(percent_1dp(F.col("a"), F.col("b")).alias("p")).collect()] == \
        ["6.2%", "33.3%", "66.7%", "12.5%"]
    counts = spark.createDataFrame([(n,) for n in [999, 1000, 1250, 1150, 1750, 1350, 391492, 1_000_000, 2_345_678, 1_234_250_000_000]], "n long")
    assert [r.s for r in counts.select(abbreviate_count(F.col("n")).alias("s")).collect()] == \
        ["999", "1.0K", "1.3K", "1.1K", "1.8K", "1.4K", "391.5K", "1.0M", "2.3M", "1234250.0M"]
