"""Reference SQL (DuckDB dialect) stating what each cohort job returns.

Each ``<job>.sql`` holds the final SELECT of one job.  Unless its first line
is ``-- standalone`` it reads the shared definitions of ``_base.sql`` (a
WITH clause over the input tables), which is put in front of it.  The tests
run these statements on the same Parquet inputs and compare them with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources

STANDALONE_MARK = "-- standalone"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    body = _read(name)
    if body.lstrip().startswith(STANDALONE_MARK):
        return body
    return _read("_base") + "\n" + body
