"""Readers for the input tables, normalised to the declared schemas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS

log = logging.getLogger(__name__)

# Older exports used these names for the first-use columns; callers can
# pass further legacy names to ``normalize_first_use_columns``.
LEGACY_FIRST_USE_NAMES = {
    "repo_nwo": "nwo",
    "first_agent_commit": "first_use_date",
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = (),
            table: str = "input") -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types.

    A missing required column raises; a missing optional column reads as null.
    Extra columns are dropped, which also prunes them from the scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise MissingColumnError(f"{table}: required column(s) missing: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            actual = df.schema[f.name].dataType
            if isinstance(f.dataType, T.TimestampType) and isinstance(actual, T.LongType):
                # nanoseconds since the epoch, read as long
                c = F.timestamp_micros(F.floor(c / F.lit(1000)).cast("long"))
            elif actual != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet; files with nanosecond timestamps (as pandas often writes
    them, and Spark rejects) are read with those columns as long nanoseconds,
    which ``conform`` turns into microsecond timestamps."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PARQUET_TYPE_ILLEGAL" not in str(exc) and "NANOS" not in str(exc).upper():
            raise
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` by its declared schema."""
    df = read_parquet(spark, table_path(tables_dir, name))
    if name == "first_use":
        df = normalize_first_use_columns(df)
    return conform(df, SCHEMAS[name], OPTIONAL_COLUMNS.get(name, ()), table=name)


def normalize_first_use_columns(df: DataFrame, extra_names: dict[str, str] | None = None) -> DataFrame:
    """Rename legacy first-use columns to ``nwo`` / ``first_use_date`` where present.

    A text date column is parsed as ISO 8601: offsets are applied and a value
    without one is taken as UTC, whatever the session time zone. Text that
    does not parse fails the read rather than turning into a null.
    """
    names = {**LEGACY_FIRST_USE_NAMES, **(extra_names or {})}
    renames = {old: new for old, new in names.items() if old in df.columns and new not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    if "first_use_date" in df.columns and isinstance(df.schema["first_use_date"].dataType, T.StringType):
        from uptake.sources.intake import parse_iso_utc
        text = F.col("first_use_date")
        parsed = parse_iso_utc(text)
        df = df.withColumn("first_use_date", F.when(
            text.isNull() | parsed.isNotNull(), parsed
        ).otherwise(F.raise_error(F.concat(F.lit("unparseable first-use date: "), text))))
    return df


def agents_with_file(spark: SparkSession, folder: str, suffix: str) -> set[str]:
    """Agents that have a file ``{agent}_{suffix}.parquet`` in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    ending = f"_{suffix}.parquet"
    names = [file.getPath().getName() for file in files]
    return {name.removesuffix(ending) for name in names if name.endswith(ending)}


def read_agent_files(spark: SparkSession, folder: str, agents: list[str], suffix: str, name: str,
                     extra_names: dict[str, str] | None = None) -> DataFrame | None:
    """Union per-agent files ``{agent}_{suffix}.parquet`` into one table with an
    ``agent`` column. An agent whose file is missing is logged and skipped.
    Returns None when no agent has a file. ``extra_names`` maps further legacy
    first-use column names to current ones.
    """
    schema = SCHEMAS[name]
    parts = []
    for agent in agents:
        path = f"{folder.rstrip('/')}/{agent}_{suffix}.parquet"
        try:
            df = read_parquet(spark, path)
        except Exception as exc:  # the reader raises AnalysisException for a missing path
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                log.warning("no %s input for agent %s (%s); skipped", name, agent, path)
                continue
            raise
        if name == "first_use":
            df = normalize_first_use_columns(df, extra_names)
        df = df.withColumn("agent", F.lit(agent))
        parts.append(conform(df, schema, OPTIONAL_COLUMNS.get(name, ()), table=path))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
