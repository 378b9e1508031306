"""Reference SQL for the jobs, one file per job, in DuckDB's dialect.

Each file states what its job returns over the raw tables (registered as
views under their dataset names), independently of the Spark plan. The
test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
