"""Jobs over a data folder of landing tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs whose
result SQL can state also ship that SQL, written for DuckDB over the
landing tables registered as views under their names, as
``sql/<job>.sql``; tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that ship expected-result SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
