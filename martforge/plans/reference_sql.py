"""Reference SQL for the report and question jobs.

Each file in ``sql/`` states, in plain DuckDB SQL over the raw tables
registered as views under their own names, what the job of the same name
returns. The SQL is an independent second implementation used to test the
Spark jobs; it is never used to compute them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
