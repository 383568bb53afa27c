"""Table specs: the transformation, upstream dependencies and write mode of each table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from fundsieve.operators.packing import with_packed_strings
from fundsieve.plans.detection import alerts as alerting
from fundsieve.plans.detection.rules import (
    deduplicate_rules,
    parse_rules,
    materialize_in_scope,
)
from fundsieve.plans.silver.accounts import deduplicate_accounts, parse_accounts
from fundsieve.plans.silver.customers import (
    build_golden_customers,
    resolve_entities,
    parse_customers,
)
from fundsieve.plans.silver.transactions import (
    DESCRIPTIVE_COLUMNS,
    add_transaction_date,
    find_duplicate_ids,
    flag_country_risk,
    parse_transactions,
)
from fundsieve.plans.silver.velocity import add_velocity, look_up_velocity
from fundsieve.plans.silver.watchlist import (
    get_watchlist_countries,
    standardize_watchlist,
)
from fundsieve.plans.star import dimensions, exclusions, facts
from fundsieve.sources.warehouse import Label, Warehouse

if TYPE_CHECKING:
    from fundsieve.jobs.build import Build

# Tables written by each stage of the batch pipeline.
SILVER_TABLES = (
    "customer_entity_map",
    "silver_customer",
    "silver_account",
    "silver_watchlist",
    "high_risk_countries",
    "silver_transactions",
)
HIT_TABLES = {rule_type: f"{rule_type}_hits" for rule_type in alerting.DETECTORS}
DETECTION_TABLES = (
    "unusable_rules",
    *HIT_TABLES.values(),
    "customer_base_risk",
    "alert_candidates",
)
DIMENSIONS = (
    "dim_date",
    "dim_geography",
    "dim_rule",
    "dim_watchlist",
    "dim_customer",
    "dim_account",
)
FACTS = ("fact_transactions", "fact_alerts", "fact_customer_risk_snapshot")
EXCLUSION_LOGS = (
    "excluded_watchlist_entities",
    "excluded_duplicate_accounts",
    "excluded_orphan_transactions",
    "excluded_orphan_alerts",
)
ADDITIONAL_EXCLUSION_LOGS = (
    "excluded_orphan_accounts",
    "excluded_unkeyed_transactions",
    "excluded_repeated_transactions",
    "excluded_misdated_alerts",
)

DeriveFn = Callable[["Build"], DataFrame]
WriteFn = Callable[[Warehouse, str, DataFrame, Label | None], DataFrame]


@dataclass(frozen=True)
class Recipe:
    """Defines how a table is computed and written.

    `derive` returns the rows that `write` saves to the warehouse; on the initial load, this is the full table.
    A `shared` table is expensive and widely reused, so it is computed only once even if the run does not store it.
    Storing a table also stores its `stored_with` dimension, which keeps their keys consistent.
    """

    derive: DeriveFn
    write: WriteFn = Warehouse.replace
    always_stored: bool = False
    shared: bool = False
    stored_with: str | None = None


TABLE_SPECS: dict[str, Recipe] = {}


def table(**options) -> Callable[[DeriveFn], DeriveFn]:
    """Register a `Recipe` for the decorated function, using the function name as the table name."""

    def register(derive: DeriveFn) -> DeriveFn:
        TABLE_SPECS[derive.__name__] = Recipe(derive, **options)
        return derive

    return register


# Silver


@table()
def silver_watchlist(build: Build) -> DataFrame:
    return standardize_watchlist(build["raw_watchlist"])


@table()
def high_risk_countries(build: Build) -> DataFrame:
    return get_watchlist_countries(build["silver_watchlist"])


@table()
def customer_typed(build: Build) -> DataFrame:
    return parse_customers(build["raw_customer"])


@table(shared=True)
def customer_entity_map(build: Build) -> DataFrame:
    return resolve_entities(build["customer_typed"])


@table()
def silver_customer(build: Build) -> DataFrame:
    return build_golden_customers(
        build["customer_typed"], build["customer_entity_map"], build.as_of
    )


@table()
def silver_account(build: Build) -> DataFrame:
    return parse_accounts(
        build["raw_account"], build["customer_entity_map"], build.as_of
    )


@table(shared=True)
def settled_accounts(build: Build) -> DataFrame:
    return deduplicate_accounts(build["silver_account"])


@table()
def transactions_typed(build: Build) -> DataFrame:
    return parse_transactions(build["raw_transactions"])


@table()
def postings(build: Build) -> DataFrame:
    """Union the typed transactions with the branch postings."""
    branch_df = build["branch_postings"].selectExpr(
        "string(posting_id) AS transaction_id", "* EXCEPT (posting_id)"
    )
    return build["transactions_typed"].union(parse_transactions(branch_df))


@table()
def dated_transactions(build: Build) -> DataFrame:
    return add_transaction_date(build["transactions_typed"])


@table()
def silver_transactions(build: Build) -> DataFrame:
    enriched_df = with_packed_strings(
        build["dated_transactions"], DESCRIPTIVE_COLUMNS, add_velocity
    )
    return flag_country_risk(enriched_df, build["high_risk_countries"])


@table()
def transactions(build: Build) -> DataFrame:
    """Return the silver transactions for downstream steps, skipping velocity if the run does not store them."""
    if build.stores("silver_transactions"):
        return build["silver_transactions"]
    return flag_country_risk(build["dated_transactions"], build["high_risk_countries"])


@table()
def silver_repeated_ids(build: Build) -> DataFrame:
    return find_duplicate_ids(build["silver_transactions"])


@table(shared=True)
def repeated_ids(build: Build) -> DataFrame:
    """Return duplicate IDs for downstream steps, reusing the silver quality gate's result if the run stores it."""
    if build.stores("silver_repeated_ids"):
        return build["silver_repeated_ids"]
    return find_duplicate_ids(build["transactions"])


# Detection


@table()
def rule_table(build: Build) -> DataFrame:
    return deduplicate_rules(build["raw_rule"])


@table()
def unusable_rules(build: Build) -> DataFrame:
    return (
        parse_rules(build["rule_table"])
        .filter("status != 'usable'")
        .select("rule_id", "rule_type", "status")
    )


@table()
def screened_transactions(build: Build) -> DataFrame:
    return materialize_in_scope(build["transactions"], build.rules)


def _hits(rule_type: str, build: Build) -> DataFrame:
    return alerting.DETECTORS[rule_type](build["screened_transactions"], build.rules)


TABLE_SPECS.update(
    {name: Recipe(partial(_hits, rule_type)) for rule_type, name in HIT_TABLES.items()}
)


@table()
def scored_customers(build: Build) -> DataFrame:
    return alerting.add_base_risk(
        *build.fetch(
            "silver_customer", "silver_account", "high_risk_countries"
        ).values()
    )


@table()
def customer_base_risk(build: Build) -> DataFrame:
    return build["scored_customers"].select(
        "customer_id_resolved", "customer_base_risk_score"
    )


@table()
def owner_risk(build: Build) -> DataFrame:
    return alerting.owner_risk(
        *build.fetch("settled_accounts", "customer_base_risk").values()
    )


@table()
def all_hits(build: Build) -> DataFrame:
    return alerting.combine_hits(
        dict(zip(HIT_TABLES, build.fetch(*HIT_TABLES.values()).values(), strict=True))
    )


@table()
def alert_candidates(build: Build) -> DataFrame:
    hits_df = build.fetch("all_hits", "owner_risk")["all_hits"]
    if "txn_count_velocity_7day" not in hits_df.columns:
        hits_df = look_up_velocity(
            hits_df, "alert_date", build["transactions"], build["screened_transactions"]
        )
    return alerting.score_alerts(hits_df, build["owner_risk"])


@table()
def alerts(build: Build) -> DataFrame:
    return alerting.add_dispositions(build["alert_candidates"], build["case_reviews"])


# Dimensions


@table(write=Warehouse.append, always_stored=True)
def dim_date(build: Build) -> DataFrame:
    return dimensions.new_calendar_days(
        build.warehouse.get("dim_date"), build.spark, build.as_of
    )


@table(always_stored=True)
def dim_geography(build: Build) -> DataFrame:
    target_df = build.warehouse.get("dim_geography")
    return dimensions.upsert_geography(
        target_df, build["transactions"], build["high_risk_countries"], build.as_of
    )


@table(always_stored=True)
def dim_rule(build: Build) -> DataFrame:
    return dimensions.upsert_rules(
        build.warehouse.get("dim_rule"), build["rule_table"], build.as_of
    )


@table(write=Warehouse.append, always_stored=True)
def dim_watchlist(build: Build) -> DataFrame:
    target_df = build.warehouse.get("dim_watchlist")
    return dimensions.new_watchlist_entries(
        target_df, build["silver_watchlist"], build["dim_geography"], build.as_of
    )


# Surrogate keys are only stable once written. Runs that do not store the two large dimensions use the
# natural keys (customer and account IDs) instead, which is sufficient for report joins.


@table(stored_with="dim_account")
def dim_customer(build: Build) -> DataFrame:
    if not build.stores("dim_customer"):
        versions_df = dimensions.merge_customers_scd2(
            None, build["scored_customers"], build.as_of
        )
        return versions_df.withColumn("customer_key", versions_df["customer_id"])
    target_df = build.warehouse.get("dim_customer")
    return dimensions.merge_customers_scd2(
        target_df, build["scored_customers"], build.as_of, build.customer_history
    )


@table(stored_with="dim_customer")
def dim_account(build: Build) -> DataFrame:
    if not build.stores("dim_account"):
        return build["settled_accounts"].selectExpr(
            "account_id AS account_key", "customer_id AS customer_key", "*"
        )
    accounts_df, customers_df = build.fetch("settled_accounts", "dim_customer").values()
    return dimensions.upsert_accounts(
        build.warehouse.get("dim_account"), accounts_df, customers_df, build.as_of
    )


# Facts


def _merge_transactions(
    warehouse: Warehouse, name: str, changes: DataFrame, label: Label | None
) -> DataFrame:
    """Upsert in a single commit: append new rows and store the few rows with changed flags as revisions."""
    return warehouse.revise(
        name, changes, ["transaction_key"], label, is_new="updated_on IS NULL"
    )


@table(write=_merge_transactions, stored_with="dim_account")
def fact_transactions(build: Build) -> DataFrame:
    inputs = build.fetch(
        "dim_date",
        "dim_geography",
        "dim_account",
        "structuring_hits",
        "rapid_movement_hits",
    )
    hit_dfs = inputs["structuring_hits"], inputs["rapid_movement_hits"]
    target_df = build.warehouse.get("fact_transactions")
    source_df = build["transactions"]
    if target_df is not None:
        target_df, source_df = facts.find_merge_candidates(
            target_df, source_df, *hit_dfs
        )
    if target_df is None and (
        build.stores("silver_transactions") or build.stores("transactions")
    ):
        facts_df = facts.build_transaction_facts_bulk(
            source_df, build["repeated_ids"], inputs, *hit_dfs
        )
    else:
        facts_df = facts.build_transaction_facts(source_df, inputs, *hit_dfs)
    return facts.find_transaction_changes(target_df, facts_df, build.as_of)


@table(stored_with="dim_account")
def fact_alerts(build: Build) -> DataFrame:
    inputs = build.fetch(
        "alerts", "dim_date", "dim_geography", "dim_rule", "dim_account"
    )
    return facts.build_alert_facts(inputs["alerts"], inputs)


@table(write=Warehouse.append, stored_with="dim_account")
def fact_customer_risk_snapshot(build: Build) -> DataFrame:
    target_df = build.warehouse.get("fact_customer_risk_snapshot")
    return facts.new_risk_snapshots(target_df, build["fact_alerts"], build, build.as_of)


# Exclusion logs


@table()
def excluded_watchlist_entities(build: Build) -> DataFrame:
    return exclusions.unmatched_watchlist_entries(
        build["silver_watchlist"], build["dim_geography"], build.run_time
    )


@table()
def excluded_duplicate_accounts(build: Build) -> DataFrame:
    return exclusions.duplicate_accounts(build["silver_account"], build.run_time)


@table()
def excluded_orphan_accounts(build: Build) -> DataFrame:
    return exclusions.orphan_accounts(
        build["raw_account"], build["raw_customer"], build.run_time
    )


@table()
def excluded_orphan_transactions(build: Build) -> DataFrame:
    return exclusions.orphan_transactions(
        build["transactions"], build["dim_account"], build.run_time
    )


@table()
def excluded_unkeyed_transactions(build: Build) -> DataFrame:
    inputs = build.fetch("transactions", "dim_account", "dim_date")
    return exclusions.unkeyed_transactions(*inputs.values(), build.run_time)


@table()
def excluded_orphan_alerts(build: Build) -> DataFrame:
    return exclusions.orphan_alerts(
        *build.fetch("alert_candidates", "dim_account").values(), build.run_time
    )


@table()
def excluded_repeated_transactions(build: Build) -> DataFrame:
    inputs = build.fetch("transactions", "repeated_ids", "dim_account", "dim_date")
    return exclusions.duplicate_transactions(*inputs.values(), build.run_time)


@table()
def excluded_misdated_alerts(build: Build) -> DataFrame:
    return exclusions.invalid_date_alerts(
        *build.fetch("alerts", "dim_account", "dim_date").values(), build.run_time
    )
