"""Cumulative adoption documents: one JSON object per agent.

Documents are written as versions of a folder, each in its ``agent=<agent>/``, so that the agent
is recovered from where a document lies when it is read back. Published ones may also lie in one
folder, as ``<agent>_cumulative.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from uptake.sources.schemas import CUMULATIVE_DOCUMENT
from uptake.sources.sinks import new_version, published


def write_cumulative_documents(documents: DataFrame, folder: str) -> str:
    """Write one document per agent (keys months, industries, total_repos); return their folder,
    the next version under ``folder``.

    Each agent's single row goes to its own folder; a document is one JSON
    line of bounded size (months x codes), so one task per agent is cheap.
    """
    folder = new_version(documents.sparkSession, folder)
    (documents.select("agent", "months", "industries", "total_repos")
        .repartition("agent")
        .write.mode("errorifexists").partitionBy("agent").json(folder))
    return folder


def read_cumulative_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per file, indented or on one line, by the declared nested schema.

    ``agent`` comes from the folder (``agent=<agent>``) or the file name (``<agent>_cumulative.json``).
    Of a folder with versions the newest is read. A file that isn't a whole document fails the read.
    """
    schema = StructType([*CUMULATIVE_DOCUMENT.fields, StructField("agent", StringType())])
    documents = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(
        published(spark, folder))
    # file paths come percent-encoded
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    named = F.nullif(F.regexp_extract(path, r"([^/]+)_cumulative\.json$", 1), F.lit(""))
    whole = F.col("months").isNotNull() & F.col("industries").isNotNull() & F.col("total_repos").isNotNull()
    broken = F.raise_error(F.concat(F.lit("not a cumulative document: "), path))
    fields = F.struct(F.coalesce("agent", named).alias("agent"), "months", "industries", "total_repos")
    # the check is part of every column, so that no filter can pass it by
    return documents.select(F.when(whole, fields).otherwise(broken).alias("document")).select("document.*")
