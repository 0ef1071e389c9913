"""Reference SQL queries for validating the output of the Spark jobs on another engine.

Each package stores them in ``sql/NAME.sql``, written for DuckDB against views named after the
input tables. A query may reference another by name, as if it were a table.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_find_sql_files())


def load(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
