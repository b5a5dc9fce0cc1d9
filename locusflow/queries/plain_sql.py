"""DuckDB SQL reference implementations for testing the queries, written for clarity over speed.

``sql/<query>.sql`` computes a query's result from the input tables. It may also reference another
query, or one of the shared ``sql/steps``, as a table.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def plain_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    sql_files = {path.stem: path for path in _FOLDER.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = sql_files[name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[name] = sql

    add_cte(query_name)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {query_name}"
