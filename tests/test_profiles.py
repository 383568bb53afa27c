"""Compare approximate profiling statistics with exact results from DuckDB."""

import pytest

from fundsieve.queries.profiles import (
    active_party_estimates,
    amount_quantiles,
    bronze_column_profile,
)
from fundsieve.queries.statements import build_statement
from tests.agreement import DuckDbTables


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    reference_db = DuckDbTables(data_dir)
    profile = bronze_column_profile(spark, data_dir).collect()
    assert len(profile) == 39
    for table, column, *stats, distinct_estimate in profile:
        aggregates = f"count(*), count(*) - count({column}), max(length({column})), count(DISTINCT {column})"
        *expected_stats, distinct_count = (
            reference_db.query(f"SELECT {aggregates} FROM {table}")
            .to_pylist()[0]
            .values()
        )
        assert (stats, distinct_estimate) == (
            expected_stats,
            approx_count(distinct_count),
        )


def test_amount_quantiles(spark, data_dir):
    groups = DuckDbTables(data_dir).query(
        f"""
        SELECT channel, direction, list(amount_usd ORDER BY amount_usd) AS amounts
        FROM ({build_statement("transactions_typed")}) WHERE amount_usd IS NOT NULL GROUP BY ALL"""
    )
    amounts_by_group = {
        (group["channel"], group["direction"]): group["amounts"]
        for group in groups.to_pylist()
    }

    quantiles = amount_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 5 * len(amounts_by_group)
    for channel, direction, permille, count, amount in quantiles:
        amounts = amounts_by_group[channel, direction]
        min_rank = amounts.index(amount) + 1
        max_rank = min_rank + amounts.count(amount) - 1
        tolerance = 0.0005 * count + 1
        assert count == len(amounts)
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_active_party_estimates(spark, data_dir):
    exact_counts = DuckDbTables(data_dir).query(f"""
        SELECT counterparty_country_standardized, period, count(*),
               count(DISTINCT account_id), count(DISTINCT counterparty_id)
        FROM (SELECT *, unnest([strftime(transaction_timestamp, '%Y-%m'), 'all']) AS period
              FROM ({build_statement("transactions_typed")}))
        WHERE counterparty_country_standardized IS NOT NULL AND transaction_timestamp IS NOT NULL
        GROUP BY ALL""")
    expected = {
        (country, period): (
            row_count,
            approx_count(account_count),
            approx_count(counterparty_count),
        )
        for country, period, row_count, account_count, counterparty_count in map(
            dict.values, exact_counts.to_pylist()
        )
    }
    assert {
        row[:2]: row[2:] for row in active_party_estimates(spark, data_dir).collect()
    } == expected
