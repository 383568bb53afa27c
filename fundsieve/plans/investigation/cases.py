"""Group related alerts into cases so that one investigator can review them together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.graphs import connected_components, build_group_edges
from fundsieve.operators.joins import skew_aware_join
from fundsieve.plans.investigation.transfers import large_debits
from fundsieve.sources.scratch import materialize


def group_into_cases(
    alerts: DataFrame, settled_accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Group alerted accounts into cases: connected components linked by shared owners and large transfers."""
    per_account = alerts.groupBy("account_id").agg(
        F.expr("count(*) AS alerts"), F.expr("max(risk_score) AS risk_score")
    )
    owners = settled_accounts.select("account_id", "customer_id")
    alerted_accounts = materialize(
        per_account.join(owners, "account_id", "left"), "alerted-accounts"
    )

    owner_edges = build_group_edges(
        alerted_accounts.selectExpr("account_id AS node", "customer_id AS group")
    )
    transfer_edges = (
        large_debits(transactions)
        .selectExpr("account_id AS node", "counterparty_id AS other")
        .join(alerted_accounts, F.expr("node = account_id"), "left_semi")
        .join(alerted_accounts, F.expr("other = account_id"), "left_semi")
    )
    cases = connected_components(
        alerted_accounts, "account_id", owner_edges.unionByName(transfer_edges)
    )
    cases = cases.withColumnRenamed("component", "case_id")
    totals = cases.groupBy("case_id").agg(
        F.expr("count(*) AS case_accounts"),
        F.expr("sum(alerts) AS case_alerts"),
        F.expr("max(risk_score) AS case_risk_score"),
    )
    return skew_aware_join(cases.select("account_id", "case_id"), totals, ["case_id"])
