"""Data quality queries: the silver and gold gates, their check groups and their run history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.gates import evaluate_checks, run_gold_gate, run_silver_gate
from fundsieve.jobs.recipes import (
    DETECTION_TABLES,
    DIMENSIONS,
    EXCLUSION_LOGS,
    FACTS,
    SILVER_TABLES,
)
from fundsieve.quality import gold_checks, history, silver_checks
from fundsieve.quality.checks import Check
from fundsieve.queries.context import AS_OF, initial_build, incremental_builds

_ALL_TABLES = (
    *SILVER_TABLES,
    *DETECTION_TABLES,
    "alerts",
    *DIMENSIONS,
    *FACTS,
    *EXCLUSION_LOGS,
)


def silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver, run its 40 checks, and return the results added to the audit table."""
    build = initial_build(spark, data_dir)
    build.store(*SILVER_TABLES)
    return run_silver_gate(build)


def gold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver and gold, run the 47 gold checks, and return the results added to the audit table."""
    build = initial_build(spark, data_dir)
    build.store(*_ALL_TABLES)
    return run_gold_gate(build)


def dq_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both quality gates and list the checks by result status."""
    build = initial_build(spark, data_dir)
    build.store(*_ALL_TABLES)
    run_silver_gate(build)
    run_gold_gate(build)
    return history.summary(build.warehouse["dq_results"])


def dq_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last quarter's silver gate results with the current run's to detect drift in known failures."""
    for build in incremental_builds(spark, data_dir):
        build.store(*SILVER_TABLES)
        run_silver_gate(build)
    return history.drift(build.warehouse["dq_results"], history.SILVER_GATE)


def dq_silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the bronze and silver tables are non-empty and their row counts reconcile."""
    return _run_checks(spark, data_dir, silver_checks.COUNT_CHECKS)


def dq_silver_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphaned accounts, orphaned transactions and duplicate IDs."""
    return _run_checks(spark, data_dir, silver_checks.INTEGRITY_CHECKS)


def dq_silver_parse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rates of unparseable, missing and malformed values are within their thresholds."""
    return _run_checks(spark, data_dir, silver_checks.PARSE_RATE_CHECKS)


def dq_silver_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unexpected categorical values, unstandardized country aliases and negative amounts."""
    return _run_checks(spark, data_dir, silver_checks.DOMAIN_CHECKS)


def dq_silver_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the velocity columns are populated and the high-risk flag is set on some but not all rows."""
    return _run_checks(spark, data_dir, silver_checks.DERIVED_COLUMN_CHECKS)


def dq_gold_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every silver source, gold table and hit table is non-empty."""
    return _run_checks(spark, data_dir, gold_checks.POPULATION_CHECKS)


def dq_gold_reference_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the date, rule, geography and watchlist dimensions with their sources."""
    return _run_checks(spark, data_dir, gold_checks.lookup_dimension_checks(AS_OF))


def dq_gold_party_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customer and account dimensions with silver and the duplicate account log."""
    return _run_checks(spark, data_dir, gold_checks.PARTY_DIMENSION_CHECKS)


def dq_gold_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact tables and exclusion logs together account for all transactions and alerts."""
    return _run_checks(spark, data_dir, gold_checks.FACT_CHECKS)


def dq_gold_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that alert disposition rates, scores, dates and flags are within their expected ranges."""
    return _run_checks(spark, data_dir, gold_checks.BUSINESS_CHECKS)


def _run_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate checks on an initial build, storing each required table as the batch job would."""
    build = initial_build(spark, data_dir)
    build.keep(*_ALL_TABLES)
    return evaluate_checks(build, checks).drop("expected_value")
