"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each `sql` directory holds one file per result, next to its Spark implementation. The files favour
clarity over performance, and the tests compare the Spark queries against them. A file may read the
input tables and the results of the files listed on its `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_definitions() -> list[str]:
    """Return the names of all results that have a SQL definition."""
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
