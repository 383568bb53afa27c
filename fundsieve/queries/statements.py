"""DuckDB SQL reference implementations of the queries, used to validate the Spark plans independently.

Each file in a `*_sql` folder is one SELECT, written for clarity rather than scale. It references source
tables and other statements by name. An `_at_YYYYMMDD` suffix selects that table in a run as of that date,
which sees only the rows loaded by then. Generated columns, such as surrogate keys, are omitted.
"""

import re
from datetime import date
from pathlib import Path

from fundsieve.queries.context import AS_OF
from fundsieve.schemas import LOAD_TIMESTAMP, SOURCES

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*_sql/*.sql")
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+?)(?:_at_(\d{8}))?\b")


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the source tables for query `name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_table(table: str, as_of: date | None) -> str:
        cte_name = f"{table}_at_{as_of:%Y%m%d}" if as_of else table
        if cte_name in ctes:
            return cte_name
        if table in STATEMENT_FILES:
            sql = (
                STATEMENT_FILES[table]
                .read_text()
                .replace("$as_of", f"DATE '{as_of or AS_OF}'")
            )
            ctes[cte_name] = _TABLE_REFERENCE_PATTERN.sub(
                lambda match: f"{match[1]} {resolve_table(match[2], date.fromisoformat(match[3]) if match[3] else as_of)}",
                sql,
            )
            return cte_name
        if as_of and table in SOURCES and LOAD_TIMESTAMP in SOURCES[table].columns:
            ctes[cte_name] = (
                f"SELECT * FROM {table} WHERE CAST({LOAD_TIMESTAMP} AS DATE) <= DATE '{as_of}'\n"
            )
            return cte_name
        return table

    resolve_table(name, None)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
