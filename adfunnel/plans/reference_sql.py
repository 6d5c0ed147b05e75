"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each file in ``sql/`` is named after the job it describes and reads the
project's tables as views of the same names. The test suite runs them in
DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files("adfunnel.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    d = resources.files("adfunnel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
