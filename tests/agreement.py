"""Validate query results against the reference SQL run in DuckDB and against their expected schemas."""

from collections import Counter
from configparser import ConfigParser
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from fundsieve.queries.statements import STATEMENT_FILES, build_statement
from fundsieve.schemas import SOURCES

RESULT_SCHEMAS = ConfigParser()
RESULT_SCHEMAS.read(Path(__file__).with_name("result_shapes.ini"))


class DuckDbTables:
    """An in-memory DuckDB database with a view for each source table in a directory."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for name in SOURCES:
            self.connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def states(self, name: str) -> bool:
        return name in STATEMENT_FILES

    def result(self, name: str) -> pa.Table:
        return self.query(build_statement(name))

    def query(self, sql: str) -> pa.Table:
        return self.connection.sql(sql).to_arrow_table()


def assert_matches_sql(name: str, actual: pa.Table, tables: DuckDbTables) -> None:
    """Assert that types, values and duplicate counts match the reference SQL for the columns it returns."""
    expected = tables.result(name)
    projected = actual.select(
        [column for column in actual.column_names if column in expected.column_names]
    )
    assert projected.column_names == expected.column_names
    assert (
        projected.schema.types == expected.schema.types
    ), f"{projected.schema.types} != {expected.schema.types}"
    actual_rows = _row_counts(projected)
    expected_rows = _row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_schema_and_unique_key(name: str, actual: pa.Table) -> None:
    """Assert that the result has exactly the expected columns and types, and that its key, if any, is unique."""
    fields = from_arrow_schema(actual.schema, prefer_timestamp_ntz=True)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )
    assert columns == RESULT_SCHEMAS[name]["columns"].replace("\n", " ")
    if key := RESULT_SCHEMAS[name].get("key"):
        assert len(_row_counts(actual.select(key.split(", ")))) == actual.num_rows


def _row_counts(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        return (
            [value and f"{value:.12g}" for value in values]
            if pa.types.is_floating(column.type)
            else values
        )

    return Counter(zip(*map(normalize_column, table.columns), strict=True))
