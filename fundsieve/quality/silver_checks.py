"""The 40 bronze-to-silver data quality checks.

Orphaned and duplicate IDs are known source data issues, so some integrity checks fail on every run.
For those checks, what matters is whether the counts change between runs; see `history.drift`.
"""

from pyspark.sql import DataFrame

from fundsieve.functions.literals import sql_list
from fundsieve.operators.joins import flag_members
from fundsieve.quality.checks import (
    Check,
    Measure,
    expect_positive,
    expect_at_most,
    distinct,
    expect_equal,
    expect_non_empty,
    rows,
    row_percentage,
    expect_zero,
)
from fundsieve.sources.tables import Tables

# Maximum percentage of unparseable values in a column for a (pass, warn) result.
UNPARSEABLE_PCT_LIMITS = (1, 5)

# The expected values of the categorical columns.
CHANNELS = ("ACH", "CARD", "CASH", "WIRE")
DIRECTIONS = ("credit", "debit")
ACCOUNT_TYPES = ("checking", "savings")

# Substrings that indicate a US or UK alias was not standardized.
COUNTRY_ALIAS_SUBSTRINGS = (
    "united states",
    "u.s.a",
    "britain",
    "england",
    "united kingdom",
)


def _unknown_customers(tables: Tables) -> DataFrame:
    account_counts = tables["raw_account"].groupBy("customer_id").count()
    return account_counts.join(
        tables["raw_customer"].select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )


def _posting_accounts(tables: Tables) -> DataFrame:
    transaction_counts = tables["silver_transactions"].groupBy("account_id").count()
    return flag_members(
        transaction_counts,
        "account_id",
        tables["silver_account"].select("account_id"),
        "is_known",
    )


def _rows_per_account(tables: Tables) -> DataFrame:
    return tables["silver_account"].groupBy("account_id").count()


def _expect_no_country_aliases(party_type: str, table: str, column: str) -> Check:
    patterns = sql_list(f"%{substring}%" for substring in COUNTRY_ALIAS_SUBSTRINGS)
    return expect_zero(
        f"{party_type}_country_standardization_leftover_variants",
        rows(table, f"{column} ILIKE ANY {patterns}"),
    )


def _expect_parse_rate(name: str, table: str, flag_col: str) -> Check:
    return expect_at_most(
        name, row_percentage(table, flag_col), *UNPARSEABLE_PCT_LIMITS
    )


_ORPHANED_ACCOUNTS = Measure(_unknown_customers, "coalesce(sum(count), 0)")

COUNT_CHECKS = (
    *expect_non_empty(
        {
            "bronze_raw_customer": "raw_customer",
            "bronze_raw_account": "raw_account",
            "bronze_raw_transactions": "raw_transactions",
            "bronze_raw_watchlist": "raw_watchlist",
            "bronze_raw_rule": "raw_rule",
            "silver_customer": "silver_customer",
            "silver_account": "silver_account",
            "silver_transactions": "silver_transactions",
            "silver_watchlist": "silver_watchlist",
            "silver_customer_entity_map": "customer_entity_map",
            "silver_tmp_high_risk_countries": "high_risk_countries",
        }
    ),
    expect_equal(
        "transaction_row_count_match",
        rows("silver_transactions"),
        rows("raw_transactions"),
        "the rows in bronze",
    ),
    expect_equal(
        "watchlist_row_count_match",
        rows("silver_watchlist"),
        rows("raw_watchlist"),
        "the rows in bronze",
    ),
    expect_equal(
        "customer_entity_map_row_count_match",
        rows("customer_entity_map"),
        rows("raw_customer"),
        "the rows in bronze",
    ),
    Check(
        "customer_dedup_delta",
        "not negative, with one customer per resolved id",
        {
            "records": rows("raw_customer"),
            "customers": rows("silver_customer"),
            "resolved_ids": distinct("customer_entity_map", "customer_id_resolved"),
        },
        passes="{records} >= {customers} AND {customers} = {resolved_ids}",
        actual="{records} - {customers}",
    ),
    Check(
        "account_row_count_reconciliation",
        "the rows in bronze",
        {
            "kept": rows("silver_account"),
            "orphaned": _ORPHANED_ACCOUNTS,
            "records": rows("raw_account"),
        },
        passes="{kept} + {orphaned} = {records}",
        actual="{kept} + {orphaned}",
    ),
)

INTEGRITY_CHECKS = (
    expect_zero("accounts_orphaned_customers", _ORPHANED_ACCOUNTS),
    expect_zero(
        "transactions_orphaned_accounts",
        Measure(_posting_accounts, "coalesce(sum(if(is_known, 0, count)), 0)"),
    ),
    expect_zero("duplicate_transaction_ids", rows("silver_repeated_ids")),
    expect_zero("duplicate_account_ids", rows(_rows_per_account, "count > 1")),
)

PARSE_RATE_CHECKS = (
    _expect_parse_rate(
        "transactions_amount_unparseable_pct",
        "silver_transactions",
        "is_amount_unparseable",
    ),
    _expect_parse_rate(
        "transactions_timestamp_unparseable_pct",
        "silver_transactions",
        "is_txn_timestamp_unparseable",
    ),
    _expect_parse_rate(
        "customer_dob_unparseable_pct", "silver_customer", "is_dob_unparseable"
    ),
    _expect_parse_rate(
        "customer_pep_flag_unparseable_pct",
        "silver_customer",
        "is_pep_flag_unparseable",
    ),
    _expect_parse_rate(
        "account_open_date_unparseable_pct",
        "silver_account",
        "is_open_date_unparseable",
    ),
    expect_at_most(
        "customer_missing_business_type_pct",
        row_percentage("silver_customer", "is_business_type_missing"),
        10,
    ),
    expect_at_most(
        "customer_ssn_id_format_invalid_pct",
        row_percentage("silver_customer", "NOT is_id_format_valid"),
        1,
        10,
    ),
    expect_zero(
        "transactions_amount_null_after_cast",
        rows("silver_transactions", "amount_usd IS NULL AND NOT is_amount_unparseable"),
    ),
)

DOMAIN_CHECKS = (
    expect_zero(
        "channel_unexpected_values",
        rows("silver_transactions", f"channel NOT IN {sql_list(CHANNELS)}"),
    ),
    expect_zero(
        "direction_unexpected_values",
        rows("silver_transactions", f"direction NOT IN {sql_list(DIRECTIONS)}"),
    ),
    expect_zero(
        "transactions_negative_amounts", rows("silver_transactions", "amount_usd < 0")
    ),
    expect_zero(
        "account_type_unexpected_values",
        rows("silver_account", f"account_type NOT IN {sql_list(ACCOUNT_TYPES)}"),
        only_warn=True,
    ),
    _expect_no_country_aliases(
        "counterparty", "silver_transactions", "counterparty_country_standardized"
    ),
    _expect_no_country_aliases("customer", "silver_customer", "country_standardized"),
    _expect_no_country_aliases("watchlist", "silver_watchlist", "country_standardized"),
)

DERIVED_COLUMN_CHECKS = (
    expect_zero(
        "rolling_7day_txn_sum_unexpected_nulls",
        rows("silver_transactions", "rolling_7day_txn_sum IS NULL"),
    ),
    expect_zero(
        "txn_count_velocity_7day_unexpected_nulls",
        rows("silver_transactions", "txn_count_velocity_7day IS NULL"),
    ),
    expect_equal(
        "days_since_last_txn_null_count_matches_distinct_accounts",
        rows("silver_transactions", "days_since_last_txn IS NULL"),
        rows(_posting_accounts),
        "one per account",
    ),
    expect_positive(
        "high_risk_counterparty_country_flag_fires",
        rows("silver_transactions", "is_high_risk_counterparty_country"),
    ),
    Check(
        "high_risk_counterparty_country_flag_not_universally_true",
        "above 0% and below 95%",
        {
            "value": row_percentage(
                "silver_transactions", "is_high_risk_counterparty_country"
            )
        },
        passes="{value} > 0 AND {value} < 95",
        warns="{value} IS DISTINCT FROM 0",
    ),
)

ALL_CHECKS = (
    *COUNT_CHECKS,
    *INTEGRITY_CHECKS,
    *PARSE_RATE_CHECKS,
    *DOMAIN_CHECKS,
    *DERIVED_COLUMN_CHECKS,
)
