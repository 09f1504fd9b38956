"""DuckDB SQL stating what some queries return.

Each ``<query>.sql`` file computes the same result as the query of that
name over the tables registered as views under their table names. A
``{{other}}`` placeholder stands for the parenthesised SQL of ``other.sql``,
so derived results can build on earlier ones. The tests compare the Spark
queries with these statements on small tables.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}


def _expand(name: str, raw: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError(f"placeholder cycle at {name}")
    return _PLACEHOLDER.sub(lambda m: "(" + _expand(m.group(1), raw, depth + 1) + ")", raw[name])


def expand(text: str) -> str:
    """Replace ``{{name}}`` placeholders in ``text`` with the named SQL."""
    raw = _raw()
    return _PLACEHOLDER.sub(lambda m: "(" + _expand(m.group(1), raw) + ")", text)


def reference_sql() -> dict[str, str]:
    """Map of query name to its complete SQL text. Files whose name starts
    with an underscore are building blocks only."""
    raw = _raw()
    return {name: _expand(name, raw) for name in raw if not name.startswith("_")}
