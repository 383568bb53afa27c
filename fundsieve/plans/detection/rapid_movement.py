"""Detect rapid movement of funds: a large credit soon followed by a debit of a similar or larger amount.

A credit of at least `min_amt` matches a debit on the same account that is strictly later, by at most
`window_days`, and at least `min_pct_outbound` times as large. The pairs are never enumerated, because their
number grows quadratically with an account's transaction count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import SECONDS_PER_DAY, epoch_second
from fundsieve.operators.ranking import first_per_key
from fundsieve.operators.spans import aggregate_covering_spans
from fundsieve.operators.trailing import add_preceding_min
from fundsieve.plans.detection.rules import (
    RAPID_MOVEMENT,
    Rule,
    clamp_threshold,
    evidence_columns,
    filter_in_scope,
    filter_rules_by_type,
    cross_join_settings,
)

_RULE_ACCOUNT_KEY = ["rule_id", "window_seconds", "account_id"]
_DEBIT_COLUMNS = [
    *_RULE_ACCOUNT_KEY,
    "second",
    "size",
    "transaction_id",
    "load_timestamp",
]

# Each rule's outbound share has its own numerator and denominator, so it stays exact regardless of other rules.
_RULE_COLUMNS = {
    "rule_id": "STRING",
    "min_amt": "DECIMAL(28, 2)",
    "window_seconds": "BIGINT",
    "numerator": "DECIMAL(20, 0)",
    "denominator": "DECIMAL(38, 0)",
}

# For shares below 1, cents * numerator stays under this cap, so any larger denominator rounds to the same result.
_MAX_DENOMINATOR = 10**36

# Maximum time range that one task sorts per account, regardless of a rule's window length.
_SLICE_SECONDS = 7 * SECONDS_PER_DAY


def select_candidate_movements(
    transactions: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Select the credits and debits that could match under each rapid-movement rule.

    For a debit, `size` is its amount in cents; for a credit, it is the minimum `size` of a matching debit.
    """
    rules = [
        rule
        for rule in filter_rules_by_type(rules, RAPID_MOVEMENT)
        if rule.window_days > 0
    ]
    settings = [
        (
            rule.rule_id,
            clamp_threshold(rule.min_amt, "amount"),
            rule.window_seconds,
            rule.outbound_share.numerator,
            min(rule.outbound_share.denominator, _MAX_DENOMINATOR),
        )
        for rule in rules
    ]
    # If the quotient overflows, fall back to the product: both are outside the range of possible amounts.
    ceil_div_sql = "CAST(try_divide(product + pmod(-product, denominator), denominator) AS DECIMAL(38, 0))"
    return (
        cross_join_settings(
            filter_in_scope(transactions, rules), settings, _RULE_COLUMNS
        )
        .filter(
            "direction = 'debit' OR (direction = 'credit' AND amount_usd >= min_amt)"
        )
        .filter("transaction_timestamp IS NOT NULL")
        .withColumn("second", epoch_second("transaction_timestamp"))
        .selectExpr(
            "*",
            "CAST(amount_usd * 100 AS DECIMAL(18, 0)) AS cents",
            "cents * numerator AS product",
        )
        .selectExpr(
            "*",
            f"if(direction = 'credit', coalesce({ceil_div_sql}, product), cents) AS size",
        )
    )


def rapid_movement_hits(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the earliest debit that matches a credit for each rule and account.

    A debit has a match if and only if it matches the credit with the smallest `size` in its window.
    """
    movements = select_candidate_movements(transactions, rules)
    evidence = evidence_columns(transactions)
    debit_fields = ", ".join(
        [
            "transaction_timestamp",
            "transaction_id",
            "load_timestamp",
            "amount_usd",
            *evidence,
        ]
    )
    group_key = [*_RULE_ACCOUNT_KEY, "second"]
    credits = (
        _credits(movements)
        .groupBy(*group_key)
        .agg(F.expr("min(struct(size, amount_usd)) AS credit"))
    )
    debits = (
        _debits(movements)
        .groupBy(*group_key, "size")
        .agg(F.expr(f"min(struct({debit_fields})) AS debit"))
    )
    slice_seconds = (
        _SLICE_SECONDS if _max_window_seconds(rules) > _SLICE_SECONDS else None
    )
    return (
        add_preceding_min(
            debits,
            credits,
            _RULE_ACCOUNT_KEY,
            "window_seconds",
            "credit",
            slice_seconds,
        )
        .filter("size >= credit.size")
        .groupBy("rule_id", "account_id")
        .agg(F.expr("min(struct(debit, credit)) AS earliest"))
        .selectExpr(
            "rule_id",
            "account_id",
            "earliest.debit.transaction_id",
            "earliest.debit.transaction_timestamp AS alert_date",
            "earliest.credit.amount_usd AS inbound_amount",
            "earliest.debit.amount_usd AS outbound_amount",
            *(f"earliest.debit.{name}" for name in evidence),
        )
    )


def find_rapid_outflows(movements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every matched debit with its count of matching credits and the latest of them.

    `movements` is the output of `select_candidate_movements`.
    """
    credits = _credits(movements)
    recency = (
        "struct(-second AS age, transaction_id, load_timestamp, amount_usd) AS latest"
    )
    spans = _funding_spans(credits, recency).unionByName(
        _deduplicated_credit_spans(credits), allowMissingColumns=True
    )
    debits = _debits(movements).select(
        *_DEBIT_COLUMNS, "transaction_timestamp", "amount_usd"
    )
    matched_debits = _aggregate_credits(
        debits, spans, rules, {"latest": "min", "credit_count": "sum"}
    )
    return first_per_key(
        matched_debits, ["rule_id", "account_id", "transaction_id"], "load_timestamp"
    ).selectExpr(
        "rule_id",
        "account_id",
        "transaction_id",
        "transaction_timestamp AS alert_date",
        "amount_usd AS outbound_amount",
        "credit_count",
        "latest.transaction_id AS inbound_transaction_id",
        "latest.amount_usd AS inbound_amount",
    )


def find_first_pairings(movements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each matched debit ID with the earliest time by which both it and a matching credit were loaded.

    `movements` is the output of `select_candidate_movements`.
    """
    spans = _funding_spans(_credits(movements), "load_timestamp AS credit_loaded_at")
    return (
        _aggregate_credits(
            _debits(movements).select(*_DEBIT_COLUMNS),
            spans,
            rules,
            {"credit_loaded_at": "min"},
        )
        .groupBy("rule_id", "account_id", "transaction_id")
        .agg(
            F.expr(
                "min(greatest(load_timestamp, credit_loaded_at)) AS first_detected_at"
            )
        )
    )


def _credits(movements: DataFrame) -> DataFrame:
    return movements.filter("direction = 'credit'")


def _debits(movements: DataFrame) -> DataFrame:
    return movements.filter("direction = 'debit'")


def _funding_spans(credits: DataFrame, value_sql: str) -> DataFrame:
    """Convert each credit to the time span in which it can fund a debit."""
    return credits.selectExpr(
        *_RULE_ACCOUNT_KEY,
        "second + 1 AS first_second",
        "second + window_seconds AS last_second",
        "size",
        value_sql,
    )


def _deduplicated_credit_spans(credits: DataFrame) -> DataFrame:
    """Build spans that count each credit ID once, even if it was re-sent with different amounts or timestamps.

    Each ID's timeline is split wherever the funding span of one of its versions starts or ends. The resulting
    spans don't overlap, and each takes the minimum `size` of the versions that cover it.
    """
    credit_key = [*_RULE_ACCOUNT_KEY, "transaction_id"]
    versions = credits.groupBy(*credit_key, "second").agg(F.expr("min(size) AS size"))
    boundaries = versions.selectExpr(
        *credit_key, "explode(array(second + 1, second + window_seconds + 1)) AS second"
    )
    lead_sql = (
        f"lead(second) OVER (PARTITION BY {', '.join(credit_key)} ORDER BY second)"
    )
    return (
        add_preceding_min(boundaries, versions, credit_key, "window_seconds", "size")
        .selectExpr(
            *_RULE_ACCOUNT_KEY,
            "second AS first_second",
            f"{lead_sql} - 1 AS last_second",
            "size",
            "1L AS credit_count",
        )
        .filter("size IS NOT NULL")
    )


def _aggregate_credits(
    debits: DataFrame,
    spans: DataFrame,
    rules: Sequence[Rule],
    aggregates: Mapping[str, str],
) -> DataFrame:
    return aggregate_covering_spans(
        debits.distinct(),
        spans,
        _RULE_ACCOUNT_KEY,
        _max_window_seconds(rules),
        aggregates,
    )


def _max_window_seconds(rules: Sequence[Rule]) -> int:
    return max(
        [
            1,
            *(
                rule.window_seconds
                for rule in filter_rules_by_type(rules, RAPID_MOVEMENT)
            ),
        ]
    )
