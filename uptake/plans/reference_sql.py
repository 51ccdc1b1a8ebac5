"""Reference SQL of the queries that SQL can state, stored as ``<query>.sql``
files beside the job modules. Tests run them in DuckDB over views named
after the input tables and compare with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
