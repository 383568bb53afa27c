"""Customer-level detection of activity that is split across multiple accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.ranking import first_per_key
from fundsieve.operators.trailing import add_rolling_sums
from fundsieve.plans.detection.rules import CTR_THRESHOLD, Rule, filter_rules_by_type
from fundsieve.plans.detection.structuring import select_band_rows
from fundsieve.sources.scratch import materialize

_RULE_CUSTOMER_KEY = ["rule_id", "customer_id"]


def daily_cash_totals(
    postings: DataFrame, settled_accounts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Sum cash per party, day and direction, and flag totals that meet the currency transaction report threshold.

    The party is the account's owner, or the account itself if the owner is unknown. Postings are deduplicated by
    transaction ID, keeping the earliest load.
    """
    cash = postings.filter("channel = 'CASH' AND direction IN ('credit', 'debit')")
    cash = cash.filter("amount_usd > 0 AND transaction_timestamp IS NOT NULL")
    per_account = (
        first_per_key(cash, ["transaction_id"], "load_timestamp")
        .groupBy(
            "account_id",
            F.expr("CAST(transaction_timestamp AS DATE) AS cash_date"),
            "direction",
        )
        .agg(
            F.expr("sum(amount_usd) AS total"),
            F.expr("max(amount_usd) AS largest"),
            F.expr("count(*) AS postings"),
        )
    )
    thresholds = [
        rule.smallest_amount for rule in filter_rules_by_type(rules, CTR_THRESHOLD)
    ]
    return (
        per_account.join(settled_accounts, "account_id", "left")
        .groupBy(
            F.expr("nvl2(customer_id, 'customer', 'account') AS party_kind"),
            F.expr("coalesce(customer_id, account_id) AS party_id"),
            "cash_date",
            "direction",
        )
        .agg(
            F.expr("CAST(sum(total) AS DECIMAL(28, 2)) AS cash_total"),
            F.expr("max(largest) AS largest_amount"),
            F.expr("sum(postings) AS transaction_count"),
            F.expr("count(*) AS account_count"),
        )
        .withColumn(
            "is_reportable",
            F.expr(f"cash_total >= {min(thresholds)}" if thresholds else "false"),
        )
    )


def find_customer_clusters(
    postings: DataFrame, settled_accounts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the latest cluster of debits spanning two or more accounts for each structuring rule and customer."""
    per_second = (
        select_band_rows(postings, rules)
        .groupBy(
            "rule_id",
            "window_seconds",
            "min_count",
            "account_id",
            "second",
            "transaction_timestamp",
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(amount_usd) AS amount"),
            F.expr("min(struct(transaction_id, load_timestamp)) AS first_row"),
        )
    )
    owners = settled_accounts.select("account_id", "customer_id")
    per_second = materialize(
        skew_aware_join(per_second, owners, ["account_id"]), "owned-band-rows"
    )
    latest_first = "struct(-second, first_row, account_id, transaction_timestamp)"
    return (
        skew_aware_join(
            per_second, _latest_multi_account_seconds(per_second), _RULE_CUSTOMER_KEY
        )
        .filter("second BETWEEN last_second - window_seconds AND last_second")
        .groupBy(*_RULE_CUSTOMER_KEY, "account_id")
        .agg(
            F.expr("sum(row_count) AS rows"),
            F.expr("sum(amount) AS amount"),
            F.expr(f"min({latest_first}) AS hit"),
        )
        .groupBy(*_RULE_CUSTOMER_KEY)
        .agg(
            F.expr("min(hit).account_id AS account_id"),
            F.expr("min(hit).first_row.transaction_id AS transaction_id"),
            F.expr("min(hit).transaction_timestamp AS alert_date"),
            F.expr("sum(rows) AS cluster_count"),
            F.expr("CAST(sum(amount) AS DECIMAL(28, 2)) AS cluster_amount"),
            F.expr("count(*) AS account_count"),
            F.expr("max(rows) AS max_per_account"),
        )
    )


def _latest_multi_account_seconds(per_second: DataFrame) -> DataFrame:
    """Return the epoch second at which the latest multi-account cluster ends for each rule and customer.

    A window spans multiple accounts if and only if the customer's row count exceeds that of every single account.
    """
    per_account = add_rolling_sums(
        per_second,
        ["rule_id", "account_id"],
        "window_seconds",
        {"own_rows": "row_count"},
    )
    per_customer = per_account.groupBy(
        *_RULE_CUSTOMER_KEY, "window_seconds", "min_count", "second"
    ).agg(F.expr("sum(row_count) AS row_count"), F.expr("max(own_rows) AS own_rows"))
    return (
        add_rolling_sums(
            per_customer,
            _RULE_CUSTOMER_KEY,
            "window_seconds",
            {"cluster_count": "row_count"},
        )
        .filter("cluster_count >= min_count AND cluster_count > own_rows")
        .groupBy(*_RULE_CUSTOMER_KEY)
        .agg(F.expr("max(second) AS last_second"))
    )
