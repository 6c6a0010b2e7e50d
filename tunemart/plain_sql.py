"""Reference implementations of the queries in plain, unoptimised DuckDB SQL.

Each `sql/<name>.sql` next to a query's code defines its expected result as simply as possible, over
views named after the tables of a data folder. Tests validate the Spark code against these
statements. The placeholder `{{other}}` expands to the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"there are {len(paths)} statements named {name}")
    return expand(paths[0].read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", statement
    )
