"""Single-transaction rules: the currency transaction report (CTR) threshold and high-risk country payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.plans.detection.rules import (
    CTR_THRESHOLD,
    HIGH_RISK_COUNTRY,
    Rule,
    clamp_threshold,
    evidence_columns,
    filter_in_scope,
    filter_rules_by_type,
    cross_join_settings,
)

_RULE_COLUMNS = {
    "rule_id": "STRING",
    "min_amt": "DECIMAL(28, 2)",
    "in_any_country": "BOOLEAN",
}


def qualifying_rows(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per transaction and matching amount rule. Also supports streaming DataFrames.

    High-risk-country rules require the `is_high_risk_counterparty_country` column.
    """
    rules = filter_rules_by_type(rules, HIGH_RISK_COUNTRY, CTR_THRESHOLD)
    settings = [
        (
            rule.rule_id,
            clamp_threshold(rule.min_amt, "amount"),
            rule.rule_type == CTR_THRESHOLD,
        )
        for rule in rules
    ]
    df = cross_join_settings(
        filter_in_scope(transactions, rules), settings, _RULE_COLUMNS
    ).filter("amount_usd >= min_amt")
    if filter_rules_by_type(rules, HIGH_RISK_COUNTRY):
        return df.filter("in_any_country OR is_high_risk_counterparty_country")
    return df


def high_risk_country_hits(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return transactions at or above a rule's threshold whose counterparty is in a watchlist country."""
    return _earliest_loaded(
        qualifying_rows(transactions, filter_rules_by_type(rules, HIGH_RISK_COUNTRY))
    )


def ctr_threshold_hits(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return transactions at or above a rule's CTR threshold."""
    return _earliest_loaded(
        qualifying_rows(transactions, filter_rules_by_type(rules, CTR_THRESHOLD))
    )


def _earliest_loaded(qualifying_rows: DataFrame) -> DataFrame:
    fields = ", ".join(
        [
            "load_timestamp",
            "transaction_timestamp AS alert_date",
            *evidence_columns(qualifying_rows),
        ]
    )
    return (
        qualifying_rows.groupBy("rule_id", "account_id", "transaction_id")
        .agg(F.expr(f"min(struct({fields})) AS hit"))
        .selectExpr("rule_id", "account_id", "transaction_id", "hit.*")
        .drop("load_timestamp")
    )
