"""Audit logs that record each row excluded from the star schema and the reason for its exclusion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.literals import timestamp_ntz_lit
from fundsieve.operators.joins import flag_members, skew_aware_join, disable_broadcast
from fundsieve.operators.ranking import with_row_ids
from fundsieve.operators.sieve import with_keys
from fundsieve.plans.silver.accounts import superseded_accounts
from fundsieve.sources.scratch import materialize

# Why the dimension key lookup fails for a transaction on a known account; null if it succeeds.
_UNKEYED_REASON = """
    CASE WHEN counterparty_country_standardized IS NULL THEN 'no_country'
         WHEN transaction_date IS NULL THEN 'no_timestamp'
         WHEN NOT is_in_calendar THEN 'outside_calendar'
    END"""


def unmatched_watchlist_entries(
    watchlist: DataFrame, dim_geography: DataFrame, logged_at: datetime
) -> DataFrame:
    """Return watchlist entries whose country is null or not in the geography dimension."""
    excluded = watchlist.join(
        dim_geography, F.expr("country_standardized = country"), "left_anti"
    )
    excluded = excluded.selectExpr(
        "entity_name_standardized", "country_standardized", "program"
    )
    return _add_exclusion_columns(
        excluded, F.lit("no transaction names this entry's country"), logged_at
    )


def duplicate_accounts(accounts: DataFrame, logged_at: datetime) -> DataFrame:
    """Return account records superseded by another record with the same ID."""
    excluded = superseded_accounts(accounts).selectExpr(
        "account_id", "customer_id_resolved", "account_type", "status"
    )
    return _add_exclusion_columns(
        excluded, F.lit("another record of this account takes precedence"), logged_at
    )


def orphan_accounts(
    raw_account: DataFrame, raw_customer: DataFrame, logged_at: datetime
) -> DataFrame:
    """Return account records excluded from silver because their customer ID is null or unknown."""
    excluded = skew_aware_join(
        raw_account,
        raw_customer.select("customer_id").distinct(),
        ["customer_id"],
        "left_anti",
    )
    excluded = excluded.selectExpr("account_id", "customer_id", "load_timestamp")
    return _add_exclusion_columns(
        excluded,
        F.expr("if(customer_id IS NULL, 'no_customer', 'unknown_customer')"),
        logged_at,
    )


def orphan_transactions(
    transactions: DataFrame, dim_account: DataFrame, logged_at: datetime
) -> DataFrame:
    """Return transactions whose account is not in the account dimension."""
    # Materialize first, or Spark would push the join below the aggregate and shuffle an ID for every row.
    account_ids = materialize(
        transactions.select("account_id").distinct(), "posting-accounts"
    )
    unknown_ids = account_ids.join(
        disable_broadcast(dim_account), "account_id", "left_anti"
    )
    excluded = with_keys(transactions, materialize(unknown_ids, "unknown-accounts"))
    excluded = excluded.selectExpr(
        "transaction_id", "account_id", "amount_usd", "transaction_date"
    )
    return _add_exclusion_columns(
        excluded, F.lit("the account is unknown or has no known customer"), logged_at
    )


def unkeyed_transactions(
    transactions: DataFrame,
    dim_account: DataFrame,
    dim_date: DataFrame,
    logged_at: datetime,
) -> DataFrame:
    """Return transactions on known accounts with a null country, a null date or a date outside the date dimension."""
    invalid = (
        _flag_in_calendar(transactions, dim_date)
        .selectExpr(
            "transaction_id",
            "account_id",
            "amount_usd",
            "transaction_date",
            f"{_UNKEYED_REASON} AS reason",
        )
        .filter("reason IS NOT NULL")
    )
    excluded = invalid.join(dim_account, "account_id", "left_semi").selectExpr(
        *invalid.columns
    )
    return _add_exclusion_columns(excluded, F.col("reason"), logged_at).drop("reason")


def orphan_alerts(
    alerts: DataFrame, dim_account: DataFrame, logged_at: datetime
) -> DataFrame:
    """Return alerts whose account is not in the account dimension."""
    excluded = alerts.join(dim_account, "account_id", "left_anti")
    excluded = excluded.selectExpr(
        "alert_id",
        "rule_id",
        "account_id",
        "transaction_id",
        "alert_date",
        "risk_score",
    )
    return _add_exclusion_columns(
        excluded, F.lit("the account is unknown or has no known customer"), logged_at
    )


def duplicate_transactions(
    transactions: DataFrame,
    duplicate_ids: DataFrame,
    dim_account: DataFrame,
    dim_date: DataFrame,
    logged_at: datetime,
) -> DataFrame:
    """Return valid transactions dropped by deduplication, each compared with the retained (earliest) row for its ID."""
    duplicates = with_keys(transactions, duplicate_ids)
    eligible = _flag_in_calendar(duplicates, dim_date).filter(
        f"{_UNKEYED_REASON} IS NULL"
    )
    eligible = eligible.join(dim_account, "account_id", "left_semi")
    transaction_columns = [
        "transaction_id",
        "account_id",
        "amount_usd",
        "load_timestamp",
    ]
    numbered = with_row_ids(
        materialize(eligible.select(transaction_columns), "contested-rows")
    )
    retained = numbered.groupBy("transaction_id").agg(
        F.expr("min(struct(load_timestamp, row_id, amount_usd)) AS kept")
    )
    excluded = (
        skew_aware_join(numbered, retained, ["transaction_id"])
        .filter("row_id != kept.row_id")
        .selectExpr(
            *transaction_columns,
            "kept.amount_usd AS kept_amount_usd",
            "kept.load_timestamp AS kept_load_timestamp",
            "amount_usd - kept.amount_usd AS amount_difference",
        )
    )
    reason = """
        CASE WHEN load_timestamp = kept_load_timestamp THEN 'exact_copy'
             WHEN amount_usd IS DISTINCT FROM kept_amount_usd THEN 'amount_changed'
             ELSE 'resent'
        END"""
    return _add_exclusion_columns(excluded, F.expr(reason), logged_at)


def invalid_date_alerts(
    alerts: DataFrame, dim_account: DataFrame, dim_date: DataFrame, logged_at: datetime
) -> DataFrame:
    """Return alerts on known accounts with a null alert date, or an alert or disposition date outside `dim_date`."""
    reason = F.expr("""
        CASE WHEN alert_date IS NULL THEN 'no_alert_date'
             WHEN NOT has_alert_date_key THEN 'alert_outside_calendar'
             WHEN disposition_date IS NOT NULL AND NOT has_disposition_date_key THEN 'disposition_outside_calendar'
        END""")
    excluded = (
        _flag_alert_dates(alerts, dim_date)
        .filter(reason.isNotNull())
        .join(dim_account, "account_id", "left_semi")
    )
    return _add_exclusion_columns(excluded, reason, logged_at).select(
        *alerts.drop("country").columns, "exclusion_reason", "logged_at"
    )


def reconcile_transactions(
    transactions: DataFrame, dim_account: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return row counts and USD totals by outcome: loaded, or the first exclusion reason that applies."""
    classified = (
        _flag_in_calendar(transactions, dim_date)
        .join(
            dim_account.selectExpr("account_id", "true AS is_known"),
            "account_id",
            "left",
        )
        .selectExpr("*", f"if(is_known, {_UNKEYED_REASON}, 'orphan_account') AS reason")
    )
    # The earliest eligible row per ID is loaded, so the duplicate totals are the ID's totals minus that row.
    aggregated = classified.groupBy(
        "reason", F.expr("if(reason IS NULL, transaction_id, NULL)")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(amount_usd) AS amounts"),
        F.expr("sum(amount_usd) AS total"),
        F.expr("min_by(amount_usd, load_timestamp) AS loaded"),
    )
    duplicate_total = (
        "if(amounts > nvl2(loaded, 1, 0), total - coalesce(loaded, 0), NULL)"
    )
    outcomes = aggregated.selectExpr(f"""
        stack(3,
            reason, row_count, CAST(total AS DECIMAL(28, 2)),
            nvl2(reason, NULL, 'loaded'), 1L, CAST(loaded AS DECIMAL(28, 2)),
            nvl2(reason, NULL, 'repeated_id'), row_count - 1, CAST({duplicate_total} AS DECIMAL(28, 2))
        ) AS (outcome, row_count, amount)""")
    return (
        outcomes.filter("outcome IS NOT NULL AND row_count > 0")
        .groupBy("outcome")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_total"),
        )
    )


def reconcile_alerts(
    alerts: DataFrame, dim_account: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return alert and SAR counts by outcome: loaded, or the first exclusion reason that applies."""
    flagged = _flag_alert_dates(alerts, dim_date).join(
        dim_account, "account_id", "left"
    )
    outcome = """
        CASE WHEN account_key IS NULL THEN 'orphan_account'
             WHEN alert_date IS NULL THEN 'no_timestamp'
             WHEN NOT has_alert_date_key THEN 'outside_calendar'
             WHEN disposition_date IS NOT NULL AND NOT has_disposition_date_key THEN 'decided_outside_calendar'
             ELSE 'loaded'
        END AS outcome"""
    return flagged.groupBy(F.expr(outcome)).agg(
        F.expr("count(*) AS alert_count"),
        F.expr("count_if(disposition = 'sar_filed') AS sar_count"),
    )


def _flag_in_calendar(transactions: DataFrame, dim_date: DataFrame) -> DataFrame:
    return flag_members(
        transactions, "transaction_date", dim_date.select("full_date"), "is_in_calendar"
    )


def _flag_alert_dates(alerts: DataFrame, dim_date: DataFrame) -> DataFrame:
    for column in ("alert_date", "disposition_date"):
        alerts = flag_members(
            alerts, column, dim_date.select("full_date"), f"has_{column}_key"
        )
    return alerts


def _add_exclusion_columns(
    df: DataFrame, reason: Column, logged_at: datetime
) -> DataFrame:
    return df.withColumns(
        {"exclusion_reason": reason, "logged_at": timestamp_ntz_lit(logged_at)}
    )
