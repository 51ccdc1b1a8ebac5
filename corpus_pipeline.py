"""Turns a documents table into packed training sequences, one operator after the other.

``STAGES`` names the steps in order. Each function takes the session, the documents that the step
before kept and the folder of tables, and returns a DataFrame; all but the last return documents.
Documents need the columns doc_id, text and lang; others come along. Rows that share a doc_id stay or go
together where a step compares documents.
``run`` writes each result and reads it back, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import decontamination, jobs, line_dedup, near_duplicates, text_quality
from uptake.session import work_dir
from uptake.sources.sinks import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like their language; short, repetitive and broken ones go."""
    return text_quality.judge_documents(docs).where("kept").select("row.*")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; a document left without a word goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_deleted") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    kept = cut.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.char_length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs, words=3, distance=3)
    later = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated_passages(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document piece in sequences of 2048 tokens."""
    return jobs.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("SimHash near-dedup", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
