"""Detect dormant accounts that are reactivated by a large posting."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.plans.detection.alerts import ALERT_KEY
from fundsieve.plans.detection.rules import (
    clamp_threshold,
    read_parameters,
    cross_join_settings,
)

DORMANT_ACCOUNT = "dormant_account"

_RULE_COLUMNS = {
    "rule_id": "STRING",
    "idle_days": "BIGINT",
    "min_amt": "DECIMAL(28, 2)",
}


class DormancyRule(NamedTuple):
    """A rule matching postings of at least `min_amt` on accounts inactive for at least `idle_days` calendar days."""

    rule_id: str
    idle_days: int
    min_amt: int


def dormancy_rules(rules_df: DataFrame) -> list[DormancyRule]:
    """Collect the dormant-account rules that have both required parameters."""
    rules = read_parameters(
        rules_df.filter(f"rule_type = '{DORMANT_ACCOUNT}'"), DormancyRule._fields[1:]
    )
    rows = rules.select(*DormancyRule._fields).dropna().collect()
    return [
        DormancyRule(rule_id, int(idle_days), int(min_amt))
        for rule_id, idle_days, min_amt in rows
    ]


def dormancy_hits(postings: DataFrame, rules: list[DormancyRule]) -> DataFrame:
    """Return the postings that reactivate a dormant account under each rule, with the previous activity timestamp."""
    settings = [
        (
            r.rule_id,
            clamp_threshold(r.idle_days, "count"),
            clamp_threshold(r.min_amt, "amount"),
        )
        for r in rules
    ]
    min_idle_days = min((idle_days for _, idle_days, _ in settings), default=1)
    min_amount = min((min_amt for _, _, min_amt in settings), default="NULL")
    timestamped = postings.filter("transaction_timestamp IS NOT NULL")
    gaps = _find_activity_gaps(timestamped, within_days=min_idle_days < 1).filter(
        f"days_idle >= {min_idle_days}"
    )
    reactivations = timestamped.filter(f"amount_usd >= {min_amount}").join(
        gaps, ["account_id", "transaction_timestamp"]
    )
    hit_sql = "struct(load_timestamp, transaction_timestamp AS alert_date, amount_usd, previous_activity_at, days_idle)"
    return (
        cross_join_settings(reactivations, settings, _RULE_COLUMNS)
        .filter("days_idle >= idle_days AND amount_usd >= min_amt")
        .groupBy(*ALERT_KEY)
        .agg(F.expr(f"min({hit_sql}) AS hit"))
        .select(*ALERT_KEY, "hit.*")
        .drop("load_timestamp")
    )


def _find_activity_gaps(postings: DataFrame, within_days: bool) -> DataFrame:
    """Return each account's first timestamp per day, with the previous activity timestamp and the gap in days.

    If `within_days` is true, intraday gaps are included too. To keep window partitions small, each one holds either
    an account's active days or its timestamps for a single day.
    """
    day_sql = "CAST(transaction_timestamp AS DATE)"
    per_day = postings.groupBy("account_id", F.expr(f"{day_sql} AS day")).agg(
        F.expr("min(transaction_timestamp) AS transaction_timestamp"),
        F.expr("max(transaction_timestamp) AS closing"),
    )
    lag_sql = "lag({}) OVER (PARTITION BY {} ORDER BY transaction_timestamp) AS previous_activity_at"
    gaps = per_day.selectExpr(
        "account_id", "transaction_timestamp", lag_sql.format("closing", "account_id")
    )
    if within_days:
        timestamps = postings.select("account_id", "transaction_timestamp").distinct()
        gaps = gaps.union(
            timestamps.selectExpr(
                "*", lag_sql.format("transaction_timestamp", f"account_id, {day_sql}")
            )
        )
    return gaps.selectExpr(
        "*", f"datediff({day_sql}, CAST(previous_activity_at AS DATE)) AS days_idle"
    )
