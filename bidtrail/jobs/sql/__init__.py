"""DuckDB reference queries that compute each job's result from the input tables under the default settings.

The queries favour clarity over performance, and the tests validate the Spark jobs against them. A query can
reference another by its file name, without the extension.
"""

from __future__ import annotations

import re
from pathlib import Path

_STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _STATEMENTS


def sql_for(name: str, **filters: str) -> str:
    """Return the named query as standalone SQL, with its dependencies prepended as CTEs.

    Pass `table="condition"` to filter an input table.
    """
    ctes = {
        table: f"{table} AS (FROM main.{table} WHERE {condition})"
        for table, condition in filters.items()
    }

    def add_cte(query_name: str) -> None:
        query = _STATEMENTS[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if dependency in _STATEMENTS and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{query})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
