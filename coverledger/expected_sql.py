"""Reference DuckDB SQL for each query, used to validate results independently.

Each ``.sql`` file is stored next to the code it describes. It can declare dependencies on other files with a
``-- uses: first, alias=second`` comment; these become common table expressions (CTEs), in that order.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_expected_sql(name: str) -> str:
    """Load the SQL for the query or shared CTE ``name``, with its dependencies inlined."""
    return resolve_sql_dependencies(sql_files()[name].read_text(encoding="utf-8"))


def resolve_sql_dependencies(sql: str) -> str:
    """Prepend the dependencies declared in ``sql`` as CTEs."""
    ctes = []
    for dependency in (
        entry.strip()
        for line in _USES_DIRECTIVE_RE.findall(sql)
        for entry in line.split(",")
    ):
        alias, _, source = dependency.partition("=")
        ctes.append(f"{alias} AS (\n{load_expected_sql(source or alias)}\n)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
