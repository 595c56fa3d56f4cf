"""DuckDB reference queries for validating the jobs that can be expressed in SQL.

Each statement is stored next to its job in a file of the same name and expects the input
tables as views. It may reference the relations in ``sources/sql`` by name. A named query is
defined once over ``actions`` and ``reports``, which resolve to either file or topic sources.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_JOBS_DIR = Path(__file__).parent
_RELATIONS_DIR = _JOBS_DIR.parent / "sources" / "sql"


def load_equivalent_sql() -> dict[str, str]:
    """Return a mapping from job name to its complete SQL statement."""
    statements = {}
    for path in sorted(_JOBS_DIR.glob("*/*.sql")):
        if path.parent.name != "named" or path.stem in (
            "run_named_query",
            "live_query_changes",
        ):
            statements[path.stem] = prepend_ctes(path.read_text())
            continue
        for feed in ("file", "live"):
            input_ctes = {
                name: f"SELECT * FROM {feed}_{name}\n"
                for name in ("actions", "reports")
            }
            statements[f"{feed}_{path.stem}"] = prepend_ctes(
                path.read_text(), **input_ctes
            )
    statements["stream_user_window_report"] = statements["user_window_report"]
    return statements


def prepend_ctes(statement: str, **extra_relations: str) -> str:
    """Prepend a CTE for each relation that the statement depends on."""
    relations = {path.stem: path.read_text() for path in _RELATIONS_DIR.glob("*.sql")}
    relations |= extra_relations
    ctes = [
        f"{name} AS (\n{relations[name]})"
        for name in _resolve_dependencies(statement, relations)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str, relations: Mapping[str, str]) -> list[str]:
    """Return the relations that a statement transitively depends on, in topological order."""
    dependencies = []
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        if name in relations:
            dependencies += [*_resolve_dependencies(relations[name], relations), name]
    return list(dict.fromkeys(dependencies))
