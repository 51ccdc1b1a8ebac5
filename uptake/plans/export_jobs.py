"""Jobs that write report files and validated tables.

Each returns its result rows and writes its files under
``output_dir`` (a fresh folder under ``spark.checkpoint.dir`` by default).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import adoption as ad
from uptake.operators import detection as dt
from uptake.operators import modeling as md
from uptake.operators import reports as rp
from uptake.operators import release, revisions
from uptake.session import checkpointed, work_dir
from uptake.sources.documents import read_cumulative_documents, write_cumulative_documents
from uptake.sources.intake import legacy_first_use_import as split_legacy
from uptake.sources.intake import predictions_intake as split_predictions
from uptake.sources.schemas import SCHEMAS
from uptake.sources.sinks import mark_complete, materialize, new_version, write_csv, write_snapshot
from uptake.sources.tables import agents_with_file, read_agent_files, read_table

log = logging.getLogger(__name__)

OVERVIEW_HEADERS = {
    "agent": "Agent",
    "prediction_rows": "Repos with Predictions",
    "first_use_rows": "Repos with First Use",
    "merged_rows": "Merged Repos",
    "date_range": "Date Range",
    "top_industry": "Top Industry",
    "top_industry_pct": "Top Industry %",
}
BREAKDOWN_HEADERS = {
    "code": "NAICS Code", "industry": "Industry", "repo_count": "Repo Count",
    "percentage": "Percentage",
}
MONTHLY_HEADERS = {"month": "month", "new_repos": "new_repos", "cumulative_repos": "cumulative_repos"}
CONFIDENCE_HEADERS = {
    "mean_confidence": "Mean Confidence",
    "median_confidence": "Median Confidence",
    "std_confidence": "Std Confidence",
    "min_confidence": "Min Confidence",
    "max_confidence": "Max Confidence",
    "above_09": "Repos > 0.9 conf",
    "above_08": "Repos > 0.8 conf",
    "above_07": "Repos > 0.7 conf",
}


def report_missing_agents(first_use: DataFrame, predictions: DataFrame) -> list[str]:
    """Agents present in only one input; they get no adoption output.

    The result has one row per agent at most, so collecting it is bounded.
    """
    a = first_use.select("agent").distinct().withColumn("in_fu", F.lit(True))
    b = predictions.select("agent").distinct().withColumn("in_pr", F.lit(True))
    rows = a.join(b, "agent", "full").where(F.col("in_fu").isNull() | F.col("in_pr").isNull()).collect()
    for r in rows:
        side = "first-use" if r["in_fu"] is None else "prediction"
        log.warning("agent %s has no %s input; skipped", r["agent"], side)
    return [r["agent"] for r in rows]


def write_summary_reports(counts: DataFrame, first_use: DataFrame, predictions: DataFrame, out: str) -> DataFrame:
    """Write the four summary reports below ``out``; return the overview rows.

    ``counts`` are the adoption counts of both inputs. They feed three reports, so they should be
    written or checkpointed already.
    """
    overview = rp.overview_from_counts(counts, *rp.input_row_counts(first_use, predictions))
    write_csv(overview, f"{out}/overview", OVERVIEW_HEADERS, order_by=["agent"])
    write_csv(rp.industry_breakdown(counts), f"{out}/industry_breakdown", BREAKDOWN_HEADERS,
              partition_by="agent", order_by=["rank"])
    write_csv(ad.monthly_adoption(counts), f"{out}/monthly_adoption", MONTHLY_HEADERS,
              partition_by="agent", order_by=["month"])
    stats = rp.confidence_stats(predictions).where(F.col("mean_confidence").isNotNull())
    write_csv(stats, f"{out}/confidence_stats", CONFIDENCE_HEADERS, partition_by="agent")
    return overview


def summary_statistics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the overview, per-agent sector breakdown, monthly adoption and
    confidence statistics as CSV files; return the overview rows."""
    out = output_dir or work_dir(spark, "summary_statistics")
    first_use = read_table(spark, tables_dir, "first_use")
    predictions = read_table(spark, tables_dir, "predictions")
    counts = checkpointed(ad.adoption_counts(first_use, predictions))
    return write_summary_reports(counts, first_use, predictions, out)


def agent_folder_reports(spark: SparkSession, folder: str, output_dir: str | None = None,
                         extra_names: dict[str, str] | None = None) -> DataFrame:
    """Write the summary reports and cumulative documents of a folder of per-agent files.

    ``folder`` holds ``{agent}_predictions.parquet`` and ``{agent}_first_use.parquet``, with current or
    legacy column names (``extra_names`` maps further ones). Returns a row per agent with a file:
    its row counts, and whether it was reported or, without adoptions or one of its files, skipped.
    """
    out = output_dir or work_dir(spark, "agent_folder_reports")
    sides, tables = {}, {}
    for name in ("predictions", "first_use"):
        sides[name] = agents_with_file(spark, folder, name)
    agents = sorted(set().union(*sides.values()))
    for name in sides:
        rows = read_agent_files(spark, folder, agents, name, name, extra_names)
        tables[name] = spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows
    counts = checkpointed(ad.adoption_counts(tables["first_use"], tables["predictions"]))

    found = spark.createDataFrame([(agent, *(agent in side for side in sides.values())) for agent in agents],
                                  "agent string, predictions boolean, first_use boolean")
    for name, rows in tables.items():
        n = rows.groupBy("agent").agg(F.count(F.lit(1)).alias("n"))
        found = found.join(n, "agent", "left").withColumn(
            f"{name}_rows", F.when(F.col(name), F.coalesce("n", F.lit(0)))).drop("n")
    adopted = F.col("month").isNotNull() & F.col("code").isNotNull()
    merged = counts.groupBy("agent").agg(F.sum("n").alias("merged"), F.sum(F.when(adopted, F.col("n"))).alias("total"))
    both = F.col("predictions") & F.col("first_use")
    status = checkpointed(found.join(merged, "agent", "left").select(
        "agent", F.when(F.col("merged") > 0, "reported").otherwise("skipped").alias("status"),
        F.col("predictions_rows").alias("prediction_rows"), "first_use_rows",
        F.when(both, F.coalesce("merged", F.lit(0))).alias("merged_rows"),
        F.when(both, F.coalesce("total", F.lit(0))).alias("total_repos")))

    reported = [row.agent for row in status.where("status = 'reported'").select("agent").collect()]
    for agent in sorted(set(agents) - set(reported)):
        log.warning("agent %s has no adoptions in %s; skipped", agent, folder)
    kept = F.col("agent").isin(reported)
    write_summary_reports(counts.where(kept), tables["first_use"].where(kept), tables["predictions"].where(kept), out)
    write_cumulative_documents(ad.cumulative_documents(ad.month_code_grid(counts.where(kept))), f"{out}/cumulative")
    return status


def cumulative_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one cumulative adoption document per agent and return the documents."""
    out = output_dir or work_dir(spark, "cumulative_export")
    first_use = read_table(spark, tables_dir, "first_use")
    predictions = read_table(spark, tables_dir, "predictions")
    report_missing_agents(first_use, predictions)
    grid = ad.month_code_grid(ad.adoption_counts(first_use, predictions))
    write_cumulative_documents(ad.cumulative_documents(grid), out)
    return read_cumulative_documents(spark, out)


def predictions_intake(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate predictions; write valid rows and a quarantine with reasons; return valid rows."""
    out = output_dir or work_dir(spark, "predictions_intake")
    valid, quarantined = split_predictions(read_table(spark, tables_dir, "predictions"))
    write_snapshot(quarantined, f"{out}/quarantine")
    return materialize(valid, f"{out}/valid")


def legacy_first_use_import(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Import the legacy first-use export into the first-use schema; quarantine bad dates."""
    out = output_dir or work_dir(spark, "legacy_first_use_import")
    good, bad = split_legacy(read_table(spark, tables_dir, "legacy_first_use"))
    write_snapshot(bad, f"{out}/quarantine")
    return materialize(good, f"{out}/first_use")


def published_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows of the cumulative documents published in ``folder``."""
    return ad.document_rows(read_cumulative_documents(spark, folder))


def edition_comparison(spark: SparkSession, old_folder: str, new_folder: str) -> DataFrame:
    """What the documents in ``new_folder`` revised of those in ``old_folder``."""
    return revisions.edition_comparison(read_cumulative_documents(spark, old_folder),
                                        read_cumulative_documents(spark, new_folder))


def adoption_from_activity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole study from raw activity and classifier scores: the cumulative series per agent and sector.

    Writes new versions of the first-use table, of the predictions for each agent's adopting
    repositories and of the malformed scores, and one cumulative document per agent.
    """
    out = output_dir or work_dir(spark, "adoption_from_activity")
    rules = dt.load_rules(read_table(spark, tables_dir, "detection_rules"))
    first_use = materialize(dt.derive_first_use(dt.detect(read_table(spark, tables_dir, "activity"), rules)),
                            f"{out}/first_use")
    scores = read_table(spark, tables_dir, "class_scores")
    write_snapshot(md.score_confidence(scores)[1], f"{out}/quarantine")
    sectors, _ = md.score_confidence(md.latest_scores(scores))
    # READMEs stay behind, so the crawls are light
    metadata = dt.latest_crawls(read_table(spark, tables_dir, "repositories").select(
        "nwo", "collected_at", "repo_description", "repo_topics"))
    predictions = first_use.select("nwo", "agent").join(sectors, "nwo").join(metadata, "nwo", "left")
    predictions = materialize(predictions.select(*SCHEMAS["predictions"].names), f"{out}/predictions")
    grid = checkpointed(ad.month_code_grid(ad.adoption_counts(first_use, predictions)))
    write_cumulative_documents(ad.cumulative_documents(grid), f"{out}/documents")
    return ad.with_month_label(grid).select("agent", "month", "code", "new_repos", "cumulative_repos")


def dataset_release(spark: SparkSession, tables_dir: str, collected: str = "2026-02-28",
                    output_dir: str | None = None) -> DataFrame:
    """Publish the study's data set of a collection date and return what each of its files holds.

    The release is the newest version under ``{output_dir}/{collected}``:
    ``predictions/{agent}_predictions.parquet`` and ``adoption_timing/{agent}_first_use.parquet`` with one
    row per repository, and ``samples/high_confidence_sample.csv`` with the predictions of confidence
    0.70 to 0.80. It becomes visible once all files are written. Rejected rows go to
    ``{output_dir}/rejected/{collected}``, with the reason in ``fault``.
    """
    out = output_dir or work_dir(spark, "dataset_release")
    version = new_version(spark, f"{out}/{collected}")
    predictions = read_table(spark, tables_dir, "predictions").withColumn(
        "fault", release.prediction_fault(F.col("predicted_naics"), F.col("confidence")))
    first_uses = read_table(spark, tables_dir, "first_use").withColumn(
        "fault", release.first_use_fault(F.col("first_use_date")))
    usable = F.col("fault").isNull()
    manifest = []
    for source, name, folder, clean in (
            (predictions, "predictions", "predictions", release.released_predictions),
            (first_uses, "first_use", "adoption_timing", release.released_first_uses)):
        write_snapshot(source.where(~usable), f"{out}/rejected/{collected}/{name}")
        # by agent, so that each file is written from its own part alone
        rows = materialize(clean(source.where(usable)), f"{work_dir(spark, 'release')}/{name}", partition_by=["agent"])
        counts = checkpointed(release.release_counts(source, rows).select(
            F.concat(F.lit(f"{folder}/"), "agent", F.lit(f"_{name}.parquet")).alias("file"), "*"))
        for row in counts.select("agent", "file").collect():  # one per agent
            rows.where(F.col("agent") == row.agent).drop("agent").write.parquet(f"{version}/{row.file}")
        if name == "predictions":
            topics = F.array_join("repo_topics", ", ").alias("repo_topics")
            (rows.where(F.col("confidence").between(0.7, 0.8)).coalesce(1)
                .select("agent", "nwo", "predicted_naics", "confidence", "repo_description", topics)
                .write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .csv(f"{version}/samples/high_confidence_sample.csv"))
        manifest.append(counts)
    mark_complete(spark, version)
    return manifest[0].unionByName(manifest[1])
