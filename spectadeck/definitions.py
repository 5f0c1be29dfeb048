"""Reference SQL definitions of the named queries, in DuckDB's dialect.

Each package stores them in its `sql` folder. They specify a query's result as directly as
possible, using self-joins where that is clearest, and the tests compare the Spark jobs against
them. A `{{name}}` placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def get_sql_definition(name: str) -> str:
    """Return the SQL statement for `name` with all placeholders recursively expanded."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_sql_definition(match[1])})",
        _load_sql_files()[name],
    )


def list_definition_names() -> set[str]:
    return set(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
