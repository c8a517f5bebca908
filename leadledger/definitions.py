"""Reference SQL definitions of job outputs, for cross-checking results with DuckDB.

Each definition is stored in the ``sql`` directory next to its job and is written for clarity
rather than performance. ``${name}`` references another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_find_sql_files())


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` reference with its definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)


def load_definition(name: str) -> str:
    """Load a definition as one query. Source tables must be registered under their own names."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))
