"""The analyses, grouped by domain: staffing, logistics, coverage, safety,
integrity, load, models and the report suites.

Queries with an exact answer ship a SQL statement of the same result next to
their code (``<query>.sql``), written independently over the raw sheets; the
test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_FOLDERS = (_HERE, os.path.join(os.path.dirname(_HERE), "streaming"))


def result_sql(name: str) -> str:
    """SQL text stating what query ``name`` returns, over the raw sheets."""
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise FileNotFoundError(name)


def result_sql_names() -> list[str]:
    """Names of all queries that ship a SQL statement."""
    return sorted(f[:-4] for folder in _FOLDERS for f in os.listdir(folder)
                  if f.endswith(".sql"))
