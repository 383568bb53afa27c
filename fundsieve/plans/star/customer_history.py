"""Customer risk over time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import date_to_key, month_ends
from fundsieve.operators.joins import skew_aware_join
from fundsieve.plans.star.dimensions import HISTORY_MONTHS
from fundsieve.sources.tables import Tables


def risk_trend(gold: Tables, as_of: date) -> DataFrame:
    """Return one row per current customer and monitored month end, with cumulative alert and SAR counts."""
    month_end_keys = [date_to_key(day) for day in month_ends(as_of, HISTORY_MONTHS)]

    # Aggregate to one wide row of counts per alerted customer, then unpivot to one row per month.
    agg_exprs = [
        F.expr(count_sql)
        for key in month_end_keys
        for count_sql in (
            f"count_if(date_key div 100 = {key // 100}) AS alerts_{key}",
            f"count_if(date_key <= {key}) AS alerts_by_{key}",
            f"count_if(date_key <= {key} AND alert_to_sar_flag) AS sars_by_{key}",
        )
    ]
    alert_counts = (
        gold["fact_alerts"]
        .join(gold["dim_account"], "account_key")
        .groupBy("customer_key")
        .agg(*agg_exprs)
    )
    stack_args = ", ".join(
        f"{key}L, alerts_{key}, alerts_by_{key}, sars_by_{key}"
        for key in month_end_keys
    )
    measures = ["alert_count", "cumulative_alert_count", "cumulative_sar_count"]
    return (
        gold["dim_customer"]
        .filter("is_current")
        .join(alert_counts, "customer_key", "left")
        .selectExpr(
            "*",
            f"stack({len(month_end_keys)}, {stack_args}) AS (date_key, {', '.join(measures)})",
        )
        .selectExpr(
            "customer_id",
            "date_key",
            "customer_base_risk_score AS customer_risk_score",
            *measures,
        )
        .fillna(0, measures)
    )


def ratings_at_alert_time(
    alerts: DataFrame, deduped_accounts: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return alerts on known accounts with the owner's risk rating as of the alert date and their current rating.

    A customer has at most one version per run, so the history is small enough to join to each account as an array.
    """
    versions = dim_customer.groupBy("customer_id").agg(
        F.expr(
            "collect_list(struct(effective_date, end_date, risk_rating)) AS versions"
        ),
        F.expr("max(risk_rating) FILTER (WHERE is_current) AS current_rating"),
    )
    is_effective = "v -> v.effective_date <= alert_date AND (v.end_date IS NULL OR v.end_date > alert_date)"
    return (
        skew_aware_join(
            alerts,
            skew_aware_join(deduped_accounts, versions, ["customer_id"], "left"),
            ["account_id"],
        )
        .selectExpr("*", f"get(filter(versions, {is_effective}), 0) AS version")
        .selectExpr(
            "rule_id",
            "account_id",
            "transaction_id",
            "alert_date",
            "customer_id",
            "version.effective_date AS version_effective_date",
            "version.risk_rating AS rating_at_alert",
            "current_rating",
        )
    )
