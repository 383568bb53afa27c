"""Star schema queries over the initial build: dimensions, facts and exclusion logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.jobs.inventory import star_inventory
from fundsieve.jobs.recipes import DIMENSIONS, EXCLUSION_LOGS, FACTS
from fundsieve.operators.merge import AUDIT_COLUMNS
from fundsieve.plans.star.exclusions import reconcile_alerts, reconcile_transactions
from fundsieve.plans.star.facts import with_business_keys
from fundsieve.queries.context import initial_build, stored_table


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions, facts and exclusion logs, and report row counts, USD totals and orphaned foreign keys."""
    return star_inventory(
        initial_build(spark, data_dir).store(
            "alert_candidates", *DIMENSIONS, *FACTS, *EXCLUSION_LOGS
        )
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension around the reporting date, with daily transaction row counts."""
    build = initial_build(spark, data_dir)
    calendar = build["dim_date"].drop(*AUDIT_COLUMNS)
    daily_counts = (
        build["transactions"].groupBy(F.expr("transaction_date AS full_date")).count()
    )
    joined_df = calendar.join(daily_counts, "full_date", "left")
    return joined_df.selectExpr(
        *calendar.columns, "coalesce(count, 0) AS transaction_rows"
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counterparty countries with their region, high-risk flag and sanctioned flag."""
    return stored_table(spark, data_dir, "dim_geography").drop(*AUDIT_COLUMNS)


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deduplicated row per account, with its owner."""
    return _store_with_business_keys(spark, data_dir, "dim_account", "customer_key")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact table with detection flags and account and country business keys."""
    return _store_with_business_keys(
        spark, data_dir, "fact_transactions", "account_key", "geo_key"
    )


def fact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert fact table with SLA metrics and rule, account and country business keys."""
    return _store_with_business_keys(
        spark, data_dir, "fact_alerts", "rule_key", "account_key", "geo_key"
    ).drop("disposition")


def fact_customer_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end risk snapshots for customers alerted on that day, with their reports filed to date."""
    return _store_with_business_keys(
        spark, data_dir, "fact_customer_risk_snapshot", "customer_key"
    )


def excluded_watchlist_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of watchlist entries whose country is not in the geography dimension."""
    return stored_table(spark, data_dir, "excluded_watchlist_entities")


def excluded_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of account records dropped when deduplicating by account ID."""
    return stored_table(spark, data_dir, "excluded_duplicate_accounts")


def excluded_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of account records omitted from silver because they have no matching customer."""
    return stored_table(spark, data_dir, "excluded_orphan_accounts")


def excluded_orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of transactions whose account is not in the account dimension."""
    return stored_table(spark, data_dir, "excluded_orphan_transactions")


def excluded_unkeyed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of known accounts' transactions missing a country, timestamp or date dimension row."""
    return stored_table(spark, data_dir, "excluded_unkeyed_transactions")


def excluded_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of alerts whose account is not in the account dimension."""
    return stored_table(spark, data_dir, "excluded_orphan_alerts")


def excluded_repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of duplicate and re-sent transactions, with both corrected and loaded amounts."""
    return stored_table(spark, data_dir, "excluded_repeated_transactions")


def excluded_misdated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion log of known accounts' alerts rejected for their alert date or disposition date."""
    return stored_table(spark, data_dir, "excluded_misdated_alerts")


def transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw transaction counts and USD totals. Each row is either loaded or excluded for one reason."""
    inputs = initial_build(spark, data_dir).fetch(
        "transactions", "dim_account", "dim_date"
    )
    return reconcile_transactions(*inputs.values())


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile alerts and filed reports. Each is either loaded or excluded for one reason."""
    return reconcile_alerts(
        *initial_build(spark, data_dir)
        .fetch("alerts", "dim_account", "dim_date")
        .values()
    )


def _store_with_business_keys(
    spark: SparkSession, data_dir: str, name: str, *keys: str
) -> DataFrame:
    build = initial_build(spark, data_dir)
    return with_business_keys(build.store(name)[name], build, *keys).drop(
        *AUDIT_COLUMNS
    )
