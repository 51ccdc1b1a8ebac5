"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "first_use", "predictions", "legacy_first_use", "activity", "repositories",
    "detection_rules", "reviews", "verified_labels", "class_scores",
]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return normalized_rows(df.collect(), digits)


def duckdb_rows(tables_dir: str, sql: str, digits: int = 9) -> list[tuple]:
    con = duckdb_connection(tables_dir)
    try:
        return normalized_rows(con.execute(sql).fetchall(), digits)
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str, digits: int = 9) -> None:
    got = spark_rows(df, digits)
    want = duckdb_rows(tables_dir, sql, digits)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(want)} DuckDB rows\n"
            f"only in Spark: {extra}\nonly in DuckDB: {missing}")
