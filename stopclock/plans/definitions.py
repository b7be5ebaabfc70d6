"""Reference definitions of the named queries in DuckDB SQL.

The SQL is written for clarity rather than scale, and the tests compare every query against it. Each file
references input tables by name and declares its dependencies in a `-- uses: a, b` header. `${name}` expands
to a full definition as a subquery, with input table names resolved in the enclosing scope.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)\n", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        body = re.sub(
            r"\$\{(\w+)\}", lambda match: f"({load_sql_definition(match[1])})", sql
        )
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{body})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
