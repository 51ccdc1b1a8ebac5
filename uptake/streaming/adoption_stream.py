"""Monthly adoptions per agent and sector, updated as first-use rows stream in.

First-use files are a file stream; predictions are a fixed table, counted by repository and code before the
stream meets them. The running counts are Spark's streaming state, a row per agent, month and code. Every
batch publishes them as a new version of a small table; a batch that is repeated after a stop finds its
version there and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.timefmt import utc_month
from uptake.sources.schemas import FIRST_USE
from uptake.sources.sinks import materialize, read_snapshot, write_snapshot

KEYS = ["agent", "month", "code"]


def first_use_stream_source(spark: SparkSession, folder: str, file_glob: str = "first_use*.parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FIRST_USE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")  # files, or folders of files


def monthly_adoption_stream(spark: SparkSession, folder: str, predictions: DataFrame, root: str,
                            checkpoint: str, file_glob: str = "first_use*.parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream first-use rows against predictions; return the (agent, month, code, new_repos) table."""
    codes = materialize(
        predictions.where(F.col("nwo").isNotNull() & F.col("predicted_naics").isNotNull())
        .groupBy("agent", "nwo", F.col("predicted_naics").alias("code"))
        .agg(F.count(F.lit(1)).alias("n")),
        f"{root}/prediction_codes",
    )
    stream = first_use_stream_source(spark, folder, file_glob, files_per_batch)
    uses = stream.where(F.col("nwo").isNotNull() & F.col("first_use_date").isNotNull()).select(
        "agent", "nwo", utc_month("first_use_date").alias("month"))
    counts = uses.join(codes, ["agent", "nwo"]).groupBy(*KEYS).agg(F.sum("n").alias("new_repos"))
    table = f"{root}/monthly_adoption"

    def publish(batch: DataFrame, number: int) -> None:
        write_snapshot(batch, table, version=number + 1)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    out = read_snapshot(spark, table)
    if out is None:
        return spark.createDataFrame([], "agent STRING, month STRING, code STRING, new_repos BIGINT")
    return out.select(*KEYS, "new_repos")
