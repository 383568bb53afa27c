"""Queries that build individual silver tables or the whole silver layer."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.inventory import silver_inventory
from fundsieve.jobs.recipes import SILVER_TABLES
from fundsieve.jobs.restatement import (
    merge_late_transactions,
    restated_windows,
    write_partitioned_by_month,
)
from fundsieve.plans.silver.accounts import parse_accounts
from fundsieve.plans.silver.customers import resolve_entities
from fundsieve.queries.context import AS_OF, initial_build, incremental_builds
from fundsieve.sources.tables import SourceTables, loaded_by_sql


def transactions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, standardized transactions with flags for unparseable amounts and timestamps."""
    return initial_build(spark, data_dir)["transactions_typed"]


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed transactions with their account's seven-day velocity and the high-risk-country flag."""
    return initial_build(spark, data_dir)["silver_transactions"]


def customer_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customer records with flags for unparseable birth dates and PEP values."""
    return initial_build(spark, data_dir)["customer_typed"]


def customer_entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer record to its resolved ID, matching on normalized name and birth date."""
    return resolve_entities(customer_typed(spark, data_dir))


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per resolved customer, with age and data quality flags."""
    return initial_build(spark, data_dir)["silver_customer"]


def silver_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed account records linked to resolved customers, with account age and the new-account flag."""
    return parse_accounts(
        SourceTables(spark, data_dir)["raw_account"],
        customer_entity_map(spark, data_dir),
        AS_OF,
    )


def silver_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanctions watchlist with standardized names, types, countries and dates."""
    return initial_build(spark, data_dir)["silver_watchlist"]


def high_risk_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that appear on the watchlist."""
    return initial_build(spark, data_dir)["high_risk_countries"]


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all six silver tables, and report row, key and flagged-row counts for each."""
    return silver_inventory(initial_build(spark, data_dir).store(*SILVER_TABLES))


def velocity_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this quarter's loads into last quarter's silver transactions, and return the restated windows."""
    previous_build, current_build = incremental_builds(spark, data_dir)
    write_partitioned_by_month(
        current_build.warehouse, previous_build["silver_transactions"]
    )
    new_transactions = current_build["transactions"].filter(
        f"NOT {loaded_by_sql(previous_build.as_of)}"
    )
    return restated_windows(
        merge_late_transactions(current_build.warehouse, new_transactions)
    )
