"""Approximate data profiles for detecting source drift and setting thresholds."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.quality import profiles
from fundsieve.queries.context import initial_build
from fundsieve.schemas import FEEDS
from fundsieve.sources.tables import SourceTables


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, max length and approximate distinct count of every string column in bronze."""
    sources = SourceTables(spark, data_dir)
    return profiles.column_profile({name: sources[name] for name in FEEDS})


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel and direction."""
    return profiles.amount_quantiles(
        initial_build(spark, data_dir)["transactions_typed"]
    )


def active_party_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts and counterparties per country, by month and overall."""
    return profiles.estimate_active_parties(
        initial_build(spark, data_dir)["dated_transactions"]
    )
