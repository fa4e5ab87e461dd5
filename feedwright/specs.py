"""Plain-SQL specifications of the queries, in DuckDB's dialect.

A ``.sql`` file next to a query's code is its reference implementation, not optimized for scale.
Tests run both and compare the results. A file can declare dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether ``<name>.sql`` exists in the package."""
    return name in _SPEC_FILES


def load_spec(name: str) -> str:
    """Load the specification ``name`` as a single statement over the input tables."""
    return expand_dependencies(_SPEC_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prefix ``sql`` with its direct and transitive dependencies as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            body = _SPEC_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
