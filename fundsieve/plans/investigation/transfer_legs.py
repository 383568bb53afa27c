"""Reconciliation of the debit and credit legs of internal transfers."""

from pyspark.sql import DataFrame

from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.ranking import first_per_key

# Legs must share a payer, payee and timestamp to match. `untimed_id` keeps legs with a null timestamp unmatched.
_MATCH_KEY = ["payer_id", "payee_id", "transaction_timestamp", "untimed_id"]


def match_legs(transactions: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Pair debit and credit legs one-to-one and label each 'matched', 'amount_mismatch' or 'unmatched'.

    Legs with equal amounts are paired first, followed by the remaining legs with the same match key. Both passes
    share one shuffle, partitioned by account pair and timestamp.
    """
    account_ids = (
        raw_account.select("account_id")
        .union(transactions.select("account_id"))
        .distinct()
        .toDF("counterparty_id")
    )
    internal = skew_aware_join(
        transactions.filter("direction IN ('debit', 'credit')"),
        account_ids,
        ["counterparty_id"],
        "left_semi",
    )
    legs = first_per_key(internal, ["transaction_id"], "load_timestamp").selectExpr(
        "transaction_id",
        "direction",
        "if(direction = 'debit', account_id, counterparty_id) AS payer_id",
        "if(direction = 'debit', counterparty_id, account_id) AS payee_id",
        "transaction_timestamp",
        "amount_usd",
        "if(transaction_timestamp IS NULL, transaction_id, NULL) AS untimed_id",
    )
    by_amount = _pair_by_rank(legs.repartition(*_MATCH_KEY), "amount_usd")
    by_amount = by_amount.selectExpr(
        *legs.columns, "if(amount_usd IS NULL, NULL, partner) AS twin"
    )
    return _pair_by_rank(by_amount, "twin IS NULL").selectExpr(
        *legs.columns[:-1],
        "nvl2(twin, 'matched', nvl2(partner, 'amount_mismatch', 'unmatched')) AS match_status",
        "coalesce(twin, partner).transaction_id AS partner_transaction_id",
        "coalesce(twin, partner).amount_usd AS partner_amount_usd",
    )


def _pair_by_rank(legs: DataFrame, partition_expr: str) -> DataFrame:
    """Add `partner` by pairing the k-th debit with the k-th credit for each match key and `partition_expr` value."""
    partition_by = f"PARTITION BY {', '.join(_MATCH_KEY)}, {partition_expr}"
    ranked = legs.selectExpr(
        "*",
        f"row_number() OVER ({partition_by}, direction ORDER BY transaction_id) AS turn",
    )
    other_leg = f"(struct(transaction_id, amount_usd)) OVER ({partition_by}, turn ORDER BY direction)"
    return ranked.selectExpr(
        *legs.columns, f"coalesce(lag{other_leg}, lead{other_leg}) AS partner"
    )
