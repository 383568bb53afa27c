"""Shared test utilities."""

from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from fundsieve.queries.catalog import QUERIES, Query
from fundsieve.sources.scratch import materialize
from fundsieve.sources.warehouse import Warehouse
from tests.agreement import assert_schema_and_unique_key


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, preserving duplicates and ignoring order."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def make_transaction(
    transaction_id: str,
    event_ts: datetime | str | None,
    amount: object,
    direction: str = "debit",
    account: str = "A",
    counterparty: str | None = None,
    country: str | None = "US",
    loaded: datetime = datetime(2026, 6, 1),
) -> tuple:
    """Build a raw_transactions row."""
    leading_fields = transaction_id, account, counterparty, None, country
    return (
        *leading_fields,
        str(amount),
        "USD",
        "WIRE",
        direction,
        event_ts and str(event_ts),
        "core",
        loaded,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_queries_in_parallel(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the queries named by a fixture's tests concurrently, which also checks that they share no state."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in (item.callspec.params["name"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


def edit_distance(first: str, second: str) -> int:
    prev_row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        row = [i]
        for j, b in enumerate(second):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
        prev_row = row
    return prev_row[-1]


@contextmanager
def failing_once(table: str) -> Iterator[None]:
    """Make the next write to `table` fail after its files are written but before they are committed."""
    original_publish = Warehouse._publish
    pending_failures = {table}

    def publish_or_fail(warehouse: Warehouse, name: str, commit: object) -> None:
        if name in pending_failures:
            pending_failures.clear()
            raise OSError(f"lost the connection while writing {name}")
        original_publish(warehouse, name, commit)

    with patch.object(Warehouse, "_publish", publish_or_fail):
        yield


def run_validated_query(query: Query, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a query and return its materialized result after validating the schema and key uniqueness."""
    result = materialize(query(spark, data_dir), "test")
    assert_schema_and_unique_key(query.__name__, result.toArrow())
    return result
