"""Reference SQL definitions of the jobs, used to cross-check their results on a second engine (DuckDB).

Each definition is a ``.sql`` file next to the job it describes. A ``-- uses: a, b`` line declares its
dependencies: other definitions that it references as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    paths = (
        path
        for subdir in ("sources", "plans", "streaming")
        for path in (_PACKAGE_DIR / subdir).rglob("*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def get_sql_definition(name: str) -> str:
    """Return a single query over the raw ledger tables that is equivalent to the job ``name``."""
    return inline_dependencies(_load_definitions()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
    ]
