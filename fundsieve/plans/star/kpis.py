"""Dashboard KPI views computed from the gold tables.

Each fact table is aggregated by dimension key before it is joined to a dimension or another fact table. This
prevents join fan-out and avoids skew by reducing a high-volume account or country to a single row.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.ratios import mean, percent, ratio
from fundsieve.functions.times import date_to_key, month_ends
from fundsieve.operators.joins import skew_aware_join, disable_broadcast
from fundsieve.plans.star.dimensions import HISTORY_MONTHS
from fundsieve.plans.star.facts import SERVICE_LEVEL_DAYS
from fundsieve.sources.tables import Tables


def views(report_date: date) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the builder for each published view, keyed by view name."""
    return {
        "kpi_alert_funnel": alert_funnel,
        "kpi_sla_compliance": partial(sla_compliance, report_date=report_date),
        "kpi_disposition_breakdown": disposition_breakdown,
        "kpi_rule_performance": rule_performance,
        "kpi_structuring_hit_rate": structuring_hit_rate,
        "kpi_geo_risk_summary": geo_risk_summary,
        "kpi_geo_region_summary": geo_region_summary,
        "kpi_segment_concentration": segment_concentration,
        "kpi_new_account_alert_rate": new_account_alert_rate,
        "kpi_account_structuring_flag": account_structuring_flag,
        "kpi_alert_pep_flag": alert_pep_flag,
        "kpi_account_alert_rate": account_alert_rate,
    }


def alert_funnel(gold: Tables) -> DataFrame:
    """Count transactions, alerts and SARs per calendar month, including months with no activity."""
    return (
        _add_activity_counts(gold, "dim_date", "date_key")
        .groupBy("year", "month")
        .agg(*_sums("transaction_count", "alert_count", "sar_count"))
        .selectExpr(
            "*",
            f"{percent('sar_count', 'alert_count')} AS alert_to_sar_conversion_pct",
            f"CAST({ratio('transaction_count', 'alert_count', 0)} AS BIGINT) AS transaction_to_alert_ratio",
        )
        .orderBy("year", "month")
    )


def sla_compliance(gold: Tables, report_date: date) -> DataFrame:
    """Compute SLA compliance by disposition month for alerts closed on or before the report date."""
    return (
        gold["fact_alerts"]
        .filter(f"disposition_date_key <= {date_to_key(report_date)}")
        .join(
            gold["dim_date"].selectExpr(
                "date_key AS disposition_date_key", "year", "month"
            ),
            "disposition_date_key",
        )
        .groupBy("year", "month")
        .agg(
            F.expr("count(*) AS disposed_alert_count"),
            F.expr("count_if(is_sla_overdue_flag) AS overdue_count"),
            F.expr(
                f"{percent('count_if(NOT is_sla_overdue_flag)', 'count(*)')} AS sla_compliance_pct"
            ),
            F.expr(f"{mean('time_to_disposition_days', 1)} AS avg_days_to_disposition"),
        )
        .orderBy("year", "month")
    )


def disposition_breakdown(gold: Tables) -> DataFrame:
    """Count alerts and SARs per rule name."""
    per_rule = _count_alerts_by(gold, "rule_key").join(gold["dim_rule"], "rule_key")
    return per_rule.groupBy("rule_name").agg(*_sums("alert_count", "sar_count"))


def rule_performance(gold: Tables) -> DataFrame:
    """Compute each rule's false-positive rate, SAR conversion rate, mean risk score and mean time to disposition.

    Rules are sorted by false-positive rate, highest first.
    """
    false_positives = "count_if(disposition NOT IN ('sar_filed', 'true_positive'))"
    per_rule = (
        gold["fact_alerts"]
        .groupBy("rule_key")
        .agg(
            F.expr("count(*) AS alert_count"),
            F.expr(
                f"{percent(false_positives, 'count(disposition)')} AS false_positive_rate_pct"
            ),
            F.expr(
                f"{percent('count_if(alert_to_sar_flag)', 'count(disposition)')} AS sar_conversion_rate_pct"
            ),
            F.expr(f"{mean('risk_score', 1)} AS avg_risk_score"),
            F.expr(
                f"{mean('time_to_disposition_days', 1)} AS avg_time_to_disposition_days"
            ),
        )
    )
    rules = gold["dim_rule"].selectExpr("rule_key", "rule_id", "rule_name", "rule_type")
    return (
        rules.join(per_rule, "rule_key")
        .drop("rule_key")
        .orderBy(F.desc("false_positive_rate_pct"), "rule_id")
    )


def structuring_hit_rate(gold: Tables) -> DataFrame:
    """Return a single row counting the accounts with transactions and those flagged for structuring."""
    return _structuring_per_account(gold).selectExpr(
        "count(*) AS total_active_accounts",
        "count_if(structuring_flag) AS accounts_with_structuring_pattern",
    )


def geo_risk_summary(gold: Tables) -> DataFrame:
    """Return transaction count, alert count and alert rate per counterparty country, highest rate first."""
    countries = _add_activity_counts(gold, "dim_geography", "geo_key").selectExpr(
        "country",
        "region",
        "is_high_risk_country",
        "is_sanctioned_country",
        "transaction_count",
        "alert_count",
    )
    return _rank_by_alert_rate(countries, "country")


def geo_region_summary(gold: Tables) -> DataFrame:
    """Return country, transaction and alert counts and the alert rate per region, highest rate first."""
    regions = (
        _add_activity_counts(gold, "dim_geography", "geo_key")
        .groupBy("region")
        .agg(
            F.expr("count(*) AS country_count"),
            F.expr("count_if(is_high_risk_country) AS high_risk_country_count"),
            *_sums("transaction_count", "alert_count"),
        )
    )
    return _rank_by_alert_rate(regions, "region")


def segment_concentration(gold: Tables) -> DataFrame:
    """Compute the share of current customers and of alerts for each risk rating and PEP segment."""
    per_customer = (
        _count_alerts_by(gold, "account_key")
        .join(disable_broadcast(gold["dim_account"]), "account_key")
        .groupBy("customer_key")
        .agg(*_sums("alert_count"))
    )
    segments = (
        gold["dim_customer"]
        .filter("is_current")
        .join(disable_broadcast(per_customer), "customer_key", "left")
        .groupBy("risk_rating", "pep_flag")
        .agg(F.expr("count(*) AS customer_count"), *_sums("alert_count"))
    )
    # The unpartitioned windows process only one row per segment. A subquery for the totals would rescan the facts.
    return segments.selectExpr(
        "risk_rating",
        "pep_flag",
        "customer_count",
        f"{percent('customer_count', 'sum(customer_count) OVER ()')} AS pct_of_customers",
        "alert_count",
        f"{percent('alert_count', 'sum(alert_count) OVER ()')} AS pct_of_alerts",
    ).orderBy(F.desc("pct_of_alerts"), "risk_rating", "pep_flag")


def new_account_alert_rate(gold: Tables) -> DataFrame:
    """Compute alerts per 100 accounts for new accounts, established accounts and those of unknown age."""
    return _by_account_age(gold).selectExpr(
        "is_new_account_flag",
        "account_count",
        "alert_count",
        f"{percent('alert_count', 'account_count')} AS alerts_per_100_accounts",
    )


def account_alert_rate(gold: Tables) -> DataFrame:
    """Compute the share of new and of established accounts with an alert. Accounts of unknown age report zero."""
    alerted_count = "if(is_new_account_flag IS NULL, 0, alerted_accounts)"
    return _by_account_age(gold).selectExpr(
        "is_new_account_flag",
        "account_count AS total_accounts",
        f"{alerted_count} AS alerted_accounts",
        f"CAST({ratio(alerted_count, 'account_count', 4)} AS DECIMAL(5, 4)) AS new_account_alert_rate",
    )


def account_structuring_flag(gold: Tables) -> DataFrame:
    """Return each account with transactions and whether any of them is flagged for structuring."""
    accounts = gold["dim_account"].selectExpr("account_key", "account_id")
    return accounts.join(
        disable_broadcast(_structuring_per_account(gold)), "account_key"
    )


def alert_pep_flag(gold: Tables) -> DataFrame:
    """Return each alert with the account holder's current politically exposed person (PEP) flag; null if unknown."""
    pep_flags = (
        gold["dim_customer"].filter("is_current").selectExpr("customer_key", "pep_flag")
    )
    accounts = skew_aware_join(
        gold["dim_account"], disable_broadcast(pep_flags), ["customer_key"], "left"
    )
    return (
        gold["fact_alerts"]
        .join(gold["dim_rule"], "rule_key")
        .join(accounts, "account_key")
        .selectExpr("alert_key", "rule_id", "account_id", "transaction_id", "pep_flag")
    )


def disposition_mix(alerts: DataFrame) -> DataFrame:
    """Summarize alert dispositions in one row, including the false-positive rate and the broader non-SAR rate."""
    outcomes = {
        "false_positive": "false_positive",
        "true_positive": "true_positive",
        "sar": "sar_filed",
    }
    closed_count = "alert_count - open_count"
    return alerts.selectExpr(
        "count(*) AS alert_count",
        "count_if(disposition IS NULL) AS open_count",
        *(
            f"count_if(disposition = '{disposition}') AS {name}_count"
            for name, disposition in outcomes.items()
        ),
    ).selectExpr(
        "*",
        *(
            f"{percent(f'{name}_count', closed_count)} AS {name}_pct"
            for name in outcomes
        ),
        f"{percent(f'{closed_count} - sar_count', closed_count)} AS not_sar_pct",
    )


def alert_backlog(alerts: DataFrame, report_date: date) -> DataFrame:
    """Return the open alert count, overdue count and maximum alert age for each month end with a backlog.

    This complements the SLA compliance view, which covers only closed alerts.
    """
    month_end_literals = ", ".join(
        f"DATE '{day}'" for day in month_ends(report_date, HISTORY_MONTHS)
    )
    days_open = "datediff(month_end, alert_date)"
    return (
        alerts.groupBy("alert_date", "disposition_date")
        .count()
        .selectExpr("*", f"explode(array({month_end_literals})) AS month_end")
        .filter(
            "alert_date <= month_end AND (disposition_date IS NULL OR disposition_date > month_end)"
        )
        .groupBy("month_end")
        .agg(
            F.expr("sum(count) AS waiting_alerts"),
            F.expr(
                f"sum(if({days_open} > {SERVICE_LEVEL_DAYS}, count, 0)) AS overdue_alerts"
            ),
            F.expr(f"max({days_open}) AS longest_wait_days"),
        )
        .orderBy("month_end")
    )


def _sums(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def _count_alerts_by(gold: Tables, key: str) -> DataFrame:
    counts = F.expr("count(*) AS alert_count"), F.expr(
        "count_if(alert_to_sar_flag) AS sar_count"
    )
    return gold["fact_alerts"].groupBy(key).agg(*counts)


def _add_activity_counts(gold: Tables, dimension: str, key: str) -> DataFrame:
    """Add transaction, alert and SAR counts to every row of a dimension."""
    transaction_counts = (
        gold["fact_transactions"]
        .groupBy(key)
        .agg(F.expr("count(*) AS transaction_count"))
    )
    joined = (
        gold[dimension]
        .join(transaction_counts, key, "left")
        .join(_count_alerts_by(gold, key), key, "left")
    )
    return joined.fillna(0, ["transaction_count", "alert_count", "sar_count"])


def _rank_by_alert_rate(geo_counts: DataFrame, tiebreak_column: str) -> DataFrame:
    alert_rates = geo_counts.selectExpr(
        "*", f"{percent('alert_count', 'transaction_count')} AS alerts_per_100_txn"
    )
    return alert_rates.orderBy(F.desc_nulls_last("alerts_per_100_txn"), tiebreak_column)


def _structuring_per_account(gold: Tables) -> DataFrame:
    return (
        gold["fact_transactions"]
        .groupBy("account_key")
        .agg(F.expr("bool_or(structuring_flag) AS structuring_flag"))
    )


def _by_account_age(gold: Tables) -> DataFrame:
    return (
        gold["dim_account"]
        .join(
            disable_broadcast(_count_alerts_by(gold, "account_key")),
            "account_key",
            "left",
        )
        .groupBy("is_new_account_flag")
        .agg(
            F.expr("count(*) AS account_count"),
            F.expr("count(alert_count) AS alerted_accounts"),
            *_sums("alert_count"),
        )
    )
