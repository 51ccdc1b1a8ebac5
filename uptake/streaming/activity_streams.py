"""Structured Streaming jobs over activity deliveries.

Activity files are a file stream. Each batch appends what later steps need to a table (Spark's file sink),
and the stream's checkpoint and the sink's own log record what has arrived: a restart neither loses nor
repeats a row. What counts is the current version of each commit or pull request, chosen when the table is
read. So files may arrive in any order, a row that comes months late still counts, and a batch never costs
more than the rows it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import detection as dt
from uptake.sources.schemas import ACTIVITY
from uptake.sources.sinks import path_exists


def activity_stream(spark: SparkSession, folder: str, file_glob: str = "activity*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Activity files under ``folder`` as a stream, by the declared schema."""
    reader = spark.readStream.schema(ACTIVITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")  # files, or folders of files


def landed(stream: DataFrame, root: str) -> DataFrame:
    """Append all that is new in ``stream`` to the table under ``root``; return the whole table."""
    query = (stream.writeStream.format("parquet").option("path", f"{root}/deliveries")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    spark = stream.sparkSession
    if not path_exists(spark, f"{root}/deliveries"):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{root}/deliveries")


def dedup_stream(spark: SparkSession, folder: str, root: str, file_glob: str = "activity*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """The current version of every activity, after all deliveries so far."""
    return dt.current_versions(landed(activity_stream(spark, folder, file_glob, files_per_batch), root))


def detection_stream(spark: SparkSession, folder: str, rules: list[dt.Rule], root: str,
                     file_glob: str = "activity*.parquet", files_per_batch: int | None = None,
                     also: tuple[str, ...] = ()) -> DataFrame:
    """Detections after all deliveries so far, with the columns ``also`` of their activity.

    Rules are matched once, when a row arrives, and message text isn't kept. Rows that match nothing stay, as
    they may replace an older version that did.
    """
    stream = activity_stream(spark, folder, file_glob, files_per_batch)
    return dt.current_detections(landed(dt.tag_deliveries(stream, rules, also), root), also)
