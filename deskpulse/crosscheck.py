"""Loads the DuckDB reference queries that define each job's expected output independently of Spark.

Each query is stored in an ``sql`` directory next to its job and reads the input tables as views of the same name.
A ``${name}`` placeholder expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL query."""
    return name in _find_sql_files()


def load_equivalent_sql(name: str) -> str:
    """Load the reference query for the job ``name``, expanding placeholders recursively."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_equivalent_sql(match[1])})", query)
