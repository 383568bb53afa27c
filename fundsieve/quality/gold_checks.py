"""The 47 data-quality checks between the silver and gold layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.plans.detection.alerts import MAX_RISK_SCORE
from fundsieve.plans.star.facts import SERVICE_LEVEL_DAYS
from fundsieve.quality.checks import (
    Check,
    Measure,
    expect_positive,
    distinct,
    expect_equal,
    expect_non_empty,
    rows,
    row_percentage,
    warn_outside_range,
    expect_zero,
)
from fundsieve.sources.tables import Tables

# Expected ranges for the false-positive and SAR rates, as percentages of closed alerts.
FALSE_POSITIVE_BAND = (88, 95)
SAR_BAND = (5, 10)

# Maximum allowed number of days from alert to disposition.
LONGEST_INVESTIGATION_DAYS = 90


def _decided_after_calendar(tables: Tables) -> DataFrame:
    max_date = tables["dim_date"].selectExpr("max(full_date)").scalar()
    return tables["alerts"].filter(F.col("disposition_date") > max_date)


def _unmatched_watchlist_entries(tables: Tables) -> DataFrame:
    join_condition = F.expr("country_standardized = country")
    return tables["silver_watchlist"].join(
        tables["dim_geography"], join_condition, "left_anti"
    )


def _expect_unique(name: str, table: str, key: str) -> Check:
    return expect_equal(name, distinct(table, key), rows(table), "one key per row")


def _disposition_percentage(disposition: str) -> Measure:
    return row_percentage(
        "alerts", f"disposition = '{disposition}'", among="disposition IS NOT NULL"
    )


POPULATION_CHECKS = expect_non_empty(
    {
        "silver_transactions_source": "transactions",
        "silver_account_source": "silver_account",
        "silver_customer_source": "silver_customer",
        "silver_watchlist_source": "silver_watchlist",
        "gold_dim_date": "dim_date",
        "gold_dim_geography": "dim_geography",
        "gold_dim_rule": "dim_rule",
        "gold_dim_watchlist": "dim_watchlist",
        "gold_dim_customer": "dim_customer",
        "gold_dim_account": "dim_account",
        "gold_fact_transactions": "fact_transactions",
        "gold_fact_alerts": "fact_alerts",
        "gold_fact_customer_risk_snapshot": "fact_customer_risk_snapshot",
        "gold_alert_candidates": "alert_candidates",
        "gold_alerts": "alerts",
        "gold_tmp_structuring_hits": "structuring_hits",
        "gold_tmp_rapid_movement_hits": "rapid_movement_hits",
        "gold_tmp_high_risk_country_hits": "high_risk_country_hits",
        "gold_tmp_ctr_hits": "ctr_threshold_hits",
    }
)


def lookup_dimension_checks(as_of: date) -> tuple[Check, ...]:
    """Return the checks for the date, rule, geography and watchlist dimensions."""
    as_of_row_count = rows("dim_date", f"full_date = DATE '{as_of}'")
    country_count = distinct("transactions", "counterparty_country_standardized")
    unmatched_count = rows(_unmatched_watchlist_entries)
    return (
        Check(
            "dim_date_covers_as_of_date",
            "1",
            {"value": as_of_row_count},
            passes="{value} = 1",
        ),
        expect_zero("dim_date_covers_disposition_tail", rows(_decided_after_calendar)),
        expect_equal(
            "dim_rule_row_count_match",
            rows("dim_rule"),
            rows("raw_rule"),
            "the rules in bronze",
        ),
        expect_equal(
            "dim_geography_row_count_match",
            rows("dim_geography"),
            country_count,
            "the countries in silver",
        ),
        expect_zero(
            "dim_geography_region_populated",
            rows("dim_geography", "coalesce(region = 'Unmapped', true)"),
        ),
        expect_equal(
            "dim_watchlist_row_count_match",
            rows("dim_watchlist"),
            rows("silver_watchlist"),
            "all entries",
        ),
        expect_zero(
            "watchlist_entities_missing_geography", unmatched_count, only_warn=True
        ),
        expect_equal(
            "watchlist_audit_trail_complete",
            rows("excluded_watchlist_entities"),
            unmatched_count,
            "the entries left out",
        ),
    )


PARTY_DIMENSION_CHECKS = (
    expect_equal(
        "dim_customer_current_row_count_match",
        rows("dim_customer", "is_current"),
        rows("silver_customer"),
        "the customers in silver",
    ),
    expect_zero(
        "dim_customer_duplicate_current_flag",
        rows(
            lambda tables: tables["dim_customer"]
            .filter("is_current")
            .groupBy("customer_id")
            .count(),
            "count > 1",
        ),
    ),
    expect_equal(
        "dim_account_row_count_match",
        rows("dim_account"),
        distinct("silver_account", "account_id"),
        "the account ids in silver",
    ),
    Check(
        "duplicate_account_audit_trail_complete",
        "all but one record per account id",
        {
            "value": rows("excluded_duplicate_accounts"),
            "records": rows("silver_account"),
            "accounts": distinct("silver_account", "account_id"),
        },
        passes="{value} = {records} - {accounts}",
    ),
    _expect_unique("dim_account_unique_account_id", "dim_account", "account_id"),
)

FACT_CHECKS = (
    Check(
        "fact_transactions_row_count_reconciliation",
        "the transactions in silver",
        {
            "loaded": rows("fact_transactions"),
            "logged": rows("excluded_orphan_transactions"),
            "all": rows("transactions"),
        },
        passes="{loaded} + {logged} = {all}",
        actual="{loaded} + {logged}",
    ),
    Check(
        "excluded_orphan_transactions_value",
        "any amount; for information",
        {"value": Measure("excluded_orphan_transactions", "sum(amount_usd)")},
        passes="true",
    ),
    _expect_unique(
        "fact_transactions_unique_transaction_key",
        "fact_transactions",
        "transaction_key",
    ),
    _expect_unique("fact_alerts_unique_alert_key", "fact_alerts", "alert_key"),
    Check(
        "alert_candidates_hit_union_match",
        "the hits of all rules",
        {
            "value": rows("alert_candidates"),
            "structuring": rows("structuring_hits"),
            "rapid": rows("rapid_movement_hits"),
            "country": rows("high_risk_country_hits"),
            "threshold": rows("ctr_threshold_hits"),
        },
        passes="{value} = {structuring} + {rapid} + {country} + {threshold}",
    ),
    expect_equal(
        "alerts_row_count_match",
        rows("alerts"),
        rows("alert_candidates"),
        "the alert candidates",
    ),
    Check(
        "fact_alerts_row_count_reconciliation",
        "all alerts; a gap that the orphan log explains only warns",
        {
            "value": rows("fact_alerts"),
            "all": rows("alerts"),
            "logged": rows("excluded_orphan_alerts"),
        },
        passes="{value} = {all}",
        warns="{value} + {logged} = {all}",
    ),
)

BUSINESS_CHECKS = (
    warn_outside_range(
        "disposition_mix_false_positive_pct",
        _disposition_percentage("false_positive"),
        *FALSE_POSITIVE_BAND,
    ),
    warn_outside_range(
        "disposition_mix_sar_filed_pct", _disposition_percentage("sar_filed"), *SAR_BAND
    ),
    expect_zero(
        "risk_score_out_of_bounds",
        rows("alerts", f"risk_score NOT BETWEEN 0 AND {MAX_RISK_SCORE}"),
    ),
    expect_zero(
        "disposition_date_before_alert_date",
        rows("alerts", "disposition_date < alert_date"),
    ),
    expect_zero(
        "time_to_disposition_days_out_of_bounds",
        rows(
            "fact_alerts",
            f"time_to_disposition_days NOT BETWEEN 0 AND {LONGEST_INVESTIGATION_DAYS}",
        ),
    ),
    expect_zero(
        "sla_overdue_flag_consistency",
        rows(
            "fact_alerts",
            f"is_sla_overdue_flag != (time_to_disposition_days > {SERVICE_LEVEL_DAYS})",
        ),
    ),
    expect_positive(
        "fact_transactions_structuring_flag_fires",
        rows("fact_transactions", "structuring_flag"),
    ),
    expect_positive(
        "fact_transactions_rapid_movement_flag_fires",
        rows("fact_transactions", "rapid_movement_flag"),
    ),
)


def all_checks(as_of: date) -> tuple[Check, ...]:
    return (
        *POPULATION_CHECKS,
        *lookup_dimension_checks(as_of),
        *PARTY_DIMENSION_CHECKS,
        *FACT_CHECKS,
        *BUSINESS_CHECKS,
    )
