"""Queries for detection rules, rule hits, scored alerts, backtesting and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.recipes import DETECTION_TABLES
from fundsieve.plans.detection import (
    across_accounts,
    dormancy,
    rapid_movement,
    structuring,
    tuning,
)
from fundsieve.plans.detection.alerts import DETECTORS
from fundsieve.plans.detection.rules import (
    CTR_THRESHOLD,
    HIGH_RISK_COUNTRY,
    RAPID_MOVEMENT,
    STRUCTURING,
    evidence_columns,
    filter_rules_by_type,
    parse_rules,
    materialize_in_scope,
    collect_usable_rules,
)
from fundsieve.plans.star.dimensions import upsert_rules
from fundsieve.queries.context import initial_build
from fundsieve.sources.tables import SourceTables


def rule_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds and status of all current and revised rules, so that none silently stops firing."""
    sources = SourceTables(spark, data_dir)
    current_rules = parse_rules(sources["raw_rule"]).selectExpr(
        "'current' AS edition", "*"
    )
    return current_rules.unionByName(
        parse_rules(sources["raw_rule_revision"]).selectExpr(
            "'revision' AS edition", "*"
        )
    )


def structuring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest cluster of debits just below a reporting threshold."""
    return _hits(spark, data_dir, STRUCTURING)


def rapid_movement_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first debit that moves out a large credit shortly after it was received."""
    return _hits(spark, data_dir, RAPID_MOVEMENT)


def high_risk_country_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large transactions with a counterparty in a watchlist country."""
    return _hits(spark, data_dir, HIGH_RISK_COUNTRY)


def ctr_threshold_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions at or above the currency transaction report (CTR) threshold."""
    return _hits(spark, data_dir, CTR_THRESHOLD)


def customer_base_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an explainable risk score from 0 to 100 for each resolved customer."""
    return initial_build(spark, data_dir)["customer_base_risk"]


def rule_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every usable rule, store the hits and the skipped rules, and return the scored alerts."""
    return (
        initial_build(spark, data_dir)
        .store(*DETECTION_TABLES)["alert_candidates"]
        .drop("country")
    )


def alert_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts, each with its final disposition, if any."""
    return initial_build(spark, data_dir).store("alerts")["alerts"].drop("country")


def structuring_deposit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the structuring rules to credits to detect structured deposits."""
    build = initial_build(spark, data_dir)
    hits = structuring.structuring_hits(
        build["transactions_typed"], build.rules, direction="credit"
    )
    return hits.drop(*evidence_columns(hits))


def structuring_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct structuring episode per account, with its time span and total amount."""
    build = initial_build(spark, data_dir)
    return structuring.structuring_episodes(build["transactions_typed"], build.rules)


def rapid_movement_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rapid outflow per account, with its most recent funding credit."""
    build = initial_build(spark, data_dir)
    rules = filter_rules_by_type(build.rules, RAPID_MOVEMENT)
    candidates = rapid_movement.select_candidate_movements(
        materialize_in_scope(build["transactions"], rules), rules
    )
    return rapid_movement.find_rapid_outflows(candidates, rules)


def dormant_account_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large postings on dormant accounts, including branch postings."""
    build = initial_build(spark, data_dir)
    return dormancy.dormancy_hits(
        build["postings"], dormancy.dormancy_rules(build["rule_table"])
    )


def ctr_daily_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash by customer, day and direction across all accounts, and flag reportable totals."""
    build = initial_build(spark, data_dir)
    return across_accounts.daily_cash_totals(
        build["postings"], build["settled_accounts"], build.rules
    )


def customer_structuring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest cluster of debits that spans multiple accounts."""
    build = initial_build(spark, data_dir)
    return across_accounts.find_customer_clusters(
        build["postings"], build["settled_accounts"], build.rules
    )


def rule_sar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SAR transactions that each rule detects, uniquely detects and misses, and those all rules miss."""
    build = initial_build(spark, data_dir)
    return tuning.report_coverage(
        *build.fetch(
            "all_hits", "rule_table", "raw_transactions", "case_reviews"
        ).values()
    )


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revised rule file and report the alerts and filed SARs that each rule would gain and lose."""
    build = initial_build(spark, data_dir)
    revised_rules = upsert_rules(
        build["dim_rule"], build["raw_rule_revision"], build.as_of
    )
    return tuning.backtest_rule_revision(
        build["transactions"],
        revised_rules.select("rule_id"),
        build.rules,
        collect_usable_rules(revised_rules),
        build["case_reviews"],
    )


def threshold_tuning_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert volume and yield of each amount rule at 0.5x to 2x its threshold."""
    build = initial_build(spark, data_dir)
    return tuning.threshold_matrix(
        build["transactions"], build.rules, build["case_reviews"]
    )


def structuring_tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts that each structuring rule would flag over a grid of windows, counts and directions."""
    build = initial_build(spark, data_dir)
    return tuning.structuring_grid(build["transactions_typed"], build.rules)


def _hits(spark: SparkSession, data_dir: str, rule_type: str) -> DataFrame:
    build = initial_build(spark, data_dir)
    transactions = build["transactions"]
    return DETECTORS[rule_type](
        transactions.drop(*evidence_columns(transactions)), build.rules
    )
