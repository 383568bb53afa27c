"""Incremental star schema loads: replay earlier quarters, then merge in the current run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundsieve.concurrency import run_in_parallel
from fundsieve.jobs.build import Build
from fundsieve.jobs.exclusion_history import archive_logs, record_lifetimes
from fundsieve.operators.merge import AUDIT_COLUMNS, Scd2Policy
from fundsieve.plans.star.customer_history import ratings_at_alert_time, risk_trend
from fundsieve.plans.star.dimensions import (
    FULL_HISTORY,
    RATING_HISTORY,
    RATING_HISTORY_CURRENT_DETAILS,
)
from fundsieve.plans.star.facts import with_business_keys
from fundsieve.queries.context import (
    AS_OF,
    ONE_QUARTER_AGO,
    TWO_QUARTERS_AGO,
    initial_build,
    incremental_builds,
)

_INSERTED_RUN = f"if(inserted_on < DATE '{AS_OF}', 1, 2) AS inserted_run"


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension after three quarterly runs, tracking risk rating changes."""
    return _run_quarterly_builds(spark, data_dir, RATING_HISTORY)["dim_customer"]


def dim_customer_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, tracking risk rating, PEP status, country and business type."""
    return _run_quarterly_builds(spark, data_dir, FULL_HISTORY)["dim_customer"]


def dim_customer_current_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version customers by risk rating, updating the current version's other attributes and score in place."""
    return _run_quarterly_builds(spark, data_dir, RATING_HISTORY_CURRENT_DETAILS)[
        "dim_customer"
    ]


def dim_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after two runs, with the customer version that each account references."""
    current_build = _store_sequentially(
        incremental_builds(spark, data_dir), "dim_account", ahead=["settled_accounts"]
    )
    return (
        current_build["dim_account"]
        .join(current_build["dim_customer"], "customer_key")
        .selectExpr(
            "account_key",
            "account_id",
            "customer_id",
            "effective_date AS customer_effective_date",
            "account_type",
            "is_new_account_flag",
            "status",
            _INSERTED_RUN,
        )
    )


def fact_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact table after upserting a quarter's new, late-arriving and redelivered rows."""
    prefetch_tables = ["settled_accounts", "screened_transactions"]
    current_build = _store_sequentially(
        incremental_builds(spark, data_dir), "fact_transactions", prefetch_tables
    )
    return (
        with_business_keys(
            current_build["fact_transactions"], current_build, "account_key", "geo_key"
        )
        .selectExpr("*", _INSERTED_RUN, "updated_on IS NOT NULL AS flags_changed")
        .drop(*AUDIT_COLUMNS)
    )


def dim_rule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule dimension after upserting the revised rule file into the current rules."""
    previous_build, current_build = incremental_builds(spark, data_dir)
    previous_build.store("dim_rule")
    current_build.use("raw_rule", current_build["raw_rule_revision"])
    return current_build["dim_rule"].selectExpr("*", _INSERTED_RUN).drop(*AUDIT_COLUMNS)


def dim_watchlist_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist dimension after loading last quarter's watchlist and then the current one."""
    previous_build, current_build = incremental_builds(spark, data_dir)
    previous_build.use(
        "silver_watchlist",
        current_build["silver_watchlist"].filter(
            f"list_date <= DATE '{previous_build.as_of}'"
        ),
    )
    previous_build.store("dim_watchlist")
    entries = with_business_keys(
        current_build["dim_watchlist"], current_build, "geo_key"
    )
    return entries.selectExpr("*", _INSERTED_RUN).drop(*AUDIT_COLUMNS)


def customer_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts and filed SARs per customer at each month end, including customers with no alerts."""
    return risk_trend(initial_build(spark, data_dir), AS_OF)


def alert_rating_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the customer's risk rating as of the alert date and the current rating."""
    current_build = _run_quarterly_builds(spark, data_dir, RATING_HISTORY)
    return ratings_at_alert_time(
        *current_build.fetch(
            "alert_candidates", "settled_accounts", "dim_customer"
        ).values()
    )


def exclusion_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the exclusion logs of three quarterly runs, and report when each record was excluded and cleared."""
    builds = incremental_builds(spark, data_dir, (TWO_QUARTERS_AGO, ONE_QUARTER_AGO))
    for build in builds:
        archive_logs(build)
    return record_lifetimes(builds[-1].warehouse)


def _run_quarterly_builds(
    spark: SparkSession, data_dir: str, policy: Scd2Policy
) -> Build:
    builds = incremental_builds(
        spark, data_dir, (TWO_QUARTERS_AGO, ONE_QUARTER_AGO), policy
    )
    return _store_sequentially(builds, "dim_customer", ahead=["scored_customers"])


def _store_sequentially(
    builds: Sequence[Build], name: str, ahead: Sequence[str]
) -> Build:
    """Merge table `name` in each earlier build, and return the last build, which merges it lazily on first read.

    The tables in `ahead` have no cross-build dependencies, so all builds prefetch them in parallel.
    """
    for build in builds:
        build.keep(name)
    run_in_parallel(builds[0].spark, lambda build: build.fetch(*ahead), builds)
    for build in builds[:-1]:
        build.store(name)
    return builds[-1]
