"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same
name directly over the raw tables, registered as views under their table
names.  It is written in the plainest form (a global window, a direct
CTE) so that it checks the Spark plans' rewrites; the test suite compares
the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("fieldspark.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of a job."""
    return (resources.files("fieldspark.plans") / "sql" / f"{name}.sql").read_text()
