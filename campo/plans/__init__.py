"""End-to-end jobs and the named queries, each a function of ``(spark, root)``.

``sql/`` holds DuckDB SQL that states independently what some queries return; the tests
compare the Spark queries with it.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL computing query ``name`` over views named after the landed tables."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
