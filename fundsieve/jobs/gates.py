"""Silver and gold data quality gates. They record check results; a FAIL does not stop the pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.literals import timestamp_ntz_lit
from fundsieve.functions.times import utc_now
from fundsieve.jobs.build import Build
from fundsieve.quality import gold_checks, silver_checks
from fundsieve.quality.checks import Check, evaluate, referenced_tables
from fundsieve.quality.history import GOLD_GATE, SILVER_GATE, as_audit_rows


def evaluate_checks(build: Build, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks on the tables of a build."""
    build.fetch(*referenced_tables(checks))
    return evaluate(checks, build)


def run_silver_gate(build: Build) -> DataFrame:
    """Append the bronze and silver check results to `dq_results`, and return this run's rows."""
    return _record_check_results(build, SILVER_GATE, silver_checks.ALL_CHECKS)


def run_gold_gate(build: Build) -> DataFrame:
    """Append the silver and gold check results to `dq_results`, and return this run's rows."""
    return _record_check_results(build, GOLD_GATE, gold_checks.all_checks(build.as_of))


def _record_check_results(
    build: Build, stage: str, checks: Sequence[Check]
) -> DataFrame:
    run_time = utc_now()
    results_df = as_audit_rows(evaluate_checks(build, checks), stage, run_time)
    history_df = build.warehouse.append(
        "dq_results", results_df, build.label and build.label._replace(writer=stage)
    )
    return history_df.filter(F.col("run_timestamp") == timestamp_ntz_lit(run_time))
