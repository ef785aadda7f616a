"""Reference DuckDB SQL queries that define each job's expected output with default settings.

The queries prioritize clarity over performance. The tests compare job output against them.
"""

from __future__ import annotations

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL keyed by job name. Estimation and search jobs have none."""
    resources = sorted(files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }
