"""Investigation queries: name screening, entity resolution, funds tracing and case grouping."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.plans.investigation.cases import group_into_cases
from fundsieve.plans.investigation.dossiers import compile_dossiers
from fundsieve.plans.investigation.identities import (
    cluster_identities,
    find_likely_duplicates,
)
from fundsieve.plans.investigation.layering import find_longest_chains
from fundsieve.plans.investigation.round_trips import round_trips
from fundsieve.plans.investigation.screening import (
    find_exact_watchlist_matches,
    find_fuzzy_watchlist_matches,
)
from fundsieve.plans.investigation.transfer_legs import match_legs
from fundsieve.queries.context import initial_build


def watchlist_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose counterparty name matches a watchlist entry."""
    build = initial_build(spark, data_dir)
    return find_exact_watchlist_matches(
        build["dated_transactions"], build["silver_watchlist"]
    )


def watchlist_fuzzy_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and counterparty names within an edit distance of 2 of a watchlist name."""
    build = initial_build(spark, data_dir)
    return find_fuzzy_watchlist_matches(
        build["customer_typed"], build["transactions_typed"], build["silver_watchlist"]
    )


def customer_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: IDs with the same birth date and very similar names."""
    return find_likely_duplicates(initial_build(spark, data_dir)["customer_typed"])


def customer_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are transitively linked by the same name and birth date, or the same tax ID."""
    return cluster_identities(initial_build(spark, data_dir)["customer_typed"])


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count and chain origin of each large pass-through transfer."""
    build = initial_build(spark, data_dir)
    return find_longest_chains(build["transactions_typed"], build["raw_account"])


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large transfers, including branch postings, whose funds return to the sender in any number of hops."""
    build = initial_build(spark, data_dir)
    return round_trips(build["postings"], build["raw_account"])


def transfer_leg_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each internal transfer leg to its opposite leg to identify missing or mismatched legs."""
    build = initial_build(spark, data_dir)
    return match_legs(build["transactions_typed"], build["raw_account"])


def alert_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the customer's last 90 days of activity on all accounts, and prior alerts and SARs."""
    return compile_dossiers(initial_build(spark, data_dir))


def alert_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerted accounts into cases when they share an owner or are linked by large transfers."""
    build = initial_build(spark, data_dir)
    return group_into_cases(
        build["alert_candidates"],
        build["settled_accounts"],
        build["transactions_typed"],
    )
