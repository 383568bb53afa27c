"""Transaction parsing. Unparseable values are set to null and flagged; no rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundsieve.functions.parsing import is_unparseable, parse_amount, parse_timestamp
from fundsieve.functions.standardize import standard_country
from fundsieve.operators.joins import flag_members

# Non-key string columns of a parsed transaction.
DESCRIPTIVE_COLUMNS = (
    "counterparty_id",
    "counterparty_name",
    "counterparty_country_standardized",
    "channel",
    "direction",
)


def parse_transactions(
    raw_transactions: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per raw row, retaining `passthrough_columns`. Amounts are assumed to be in US dollars."""
    parsed = raw_transactions.withColumns(
        {
            "counterparty_country_standardized": standard_country(
                "counterparty_country"
            ),
            "amount_usd": parse_amount("amount"),
            "parsed_timestamp": parse_timestamp("transaction_timestamp"),
        }
    )
    return parsed.selectExpr(
        *passthrough_columns,
        "transaction_id",
        "account_id",
        "counterparty_id",
        "trim(counterparty_name) AS counterparty_name",
        "counterparty_country_standardized",
        "amount_usd",
        f"{is_unparseable('amount', 'amount_usd')} AS is_amount_unparseable",
        "upper(trim(channel)) AS channel",
        "lower(trim(direction)) AS direction",
        "parsed_timestamp AS transaction_timestamp",
        f"{is_unparseable('transaction_timestamp', 'parsed_timestamp')} AS is_txn_timestamp_unparseable",
        "load_timestamp",
    )


def add_transaction_date(transactions: DataFrame) -> DataFrame:
    """Add `transaction_date`."""
    return transactions.selectExpr(
        "*", "CAST(transaction_timestamp AS DATE) AS transaction_date"
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return each `transaction_id` that appears in more than one row."""
    return (
        transactions.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )


def flag_country_risk(
    transactions: DataFrame, high_risk_countries: DataFrame
) -> DataFrame:
    """Add `is_high_risk_counterparty_country`, which is false when the country is null."""
    return flag_members(
        transactions,
        "counterparty_country_standardized",
        high_risk_countries,
        "is_high_risk_counterparty_country",
    )
