"""Writers: CSV reports, models and table snapshots, all as versions.

A version is a folder ``{root}/version-{N:010d}-{run}`` written by one
Spark job. Spark writes ``_SUCCESS`` only after the job commits, so a
version becomes visible to readers atomically, and a stopped write leaves
an incomplete folder that readers ignore. Replacing a table is writing the
next version; nothing is deleted, so a reader never sees a half-replaced
table and a rerun can always be compared with the previous version.
Reports, documents and models work the same way: ``published`` names the
folder with the newest one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version-(\d{10})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root``: version number -> folder."""
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(m.group(1)), status.getPath().toString())
    return found


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = complete_versions(spark, root)
    if not versions:
        return None
    n = max(versions)
    return n, versions[n]


def published(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version under ``root``; ``root`` itself if it holds none."""
    latest = latest_version(spark, root)
    return latest[1] if latest else root


def new_version(spark: SparkSession, root: str, version: int | None = None) -> str:
    """A folder, not written yet, for the next (or the given) version under ``root``."""
    if version is None:
        version = max(complete_versions(spark, root), default=0) + 1
    return f"{root.rstrip('/')}/version-{version:010d}-{uuid.uuid4().hex[:8]}"


def save_model(spark: SparkSession, model, root: str) -> str:
    """Save an MLlib model as the next version under ``root`` and return its folder."""
    path = new_version(spark, root)
    model.write().save(path)
    mark_complete(spark, path)
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Make a version of several writes, such as a model, visible after the last of them."""
    fs, marker, _ = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def write_snapshot(df: DataFrame, root: str, version: int | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the next (or the given) version of the table at ``root``.

    With an explicit ``version`` that is already committed the write is
    skipped, which makes replays of the same step (a streaming batch after a
    restart) idempotent.
    """
    spark = df.sparkSession
    if version is not None and (written := complete_versions(spark, root).get(version)):
        return written
    path = new_version(spark, root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version of the table at ``root``, or None."""
    latest = latest_version(spark, root)
    if latest is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(latest[1])


def materialize(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot and return the written table.

    The result reads back from storage, which cuts the lineage: a lost
    executor costs a re-read, not a recomputation of the whole plan.
    """
    path = write_snapshot(df, root, partition_by=partition_by)
    # the declared schema keeps partition values typed as written (an agent
    # named "123" stays a string) instead of being inferred from folder names
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, root: str, headers: dict[str, str],
              partition_by: str | None = None, order_by: list | None = None) -> str:
    """Write a report as CSV with a header line and no index column, as the next version under ``root``;
    return its folder.

    Values keep their outer white space, and quotes are doubled, as CSV readers expect.

    ``headers`` maps columns to display names and fixes their order. With
    ``partition_by`` each value gets its own folder (``agent=scribe/``) and
    its rows are written by one task, in ``order_by`` order. Reports are
    aggregates, so one partition per value stays small.
    """
    cols = [df[c].alias(h) for c, h in headers.items()]
    path = new_version(df.sparkSession, root)
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    if partition_by:
        out = df.repartition(partition_by).sortWithinPartitions(partition_by, *(order_by or []))
        (out.select(*cols, df[partition_by]).write.mode("errorifexists").options(**options)
            .partitionBy(partition_by).csv(path))
    else:
        out = df.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
        out.select(*cols).write.mode("errorifexists").options(**options).csv(path)
    return path
