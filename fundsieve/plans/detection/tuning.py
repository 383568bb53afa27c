"""Rule backtests and what-if analyses over the full history, each in a single scan of the transactions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.functions.ratios import percent
from fundsieve.functions.times import SECONDS_PER_HOUR
from fundsieve.operators.trailing import add_rolling_sums
from fundsieve.plans.detection.alerts import (
    ALERT_KEY,
    get_latest_dispositions,
    find_hits,
    add_dispositions,
)
from fundsieve.plans.detection.rules import (
    CTR_THRESHOLD,
    HIGH_RISK_COUNTRY,
    STRUCTURING,
    Rule,
    clamp_threshold,
    filter_rules_by_type,
    materialize_in_scope,
    cross_join_settings,
)
from fundsieve.plans.detection.structuring import select_band_rows
from fundsieve.plans.detection.thresholds import qualifying_rows
from fundsieve.sources.scratch import materialize

# Default values for the parameter sweeps.
THRESHOLD_PERCENTAGES = (50, 75, 100, 125, 150, 200)
WINDOW_HOURS = (24, 48, 72, 120, 168)
MIN_COUNTS = (2, 3, 4, 5)


def backtest_rule_revision(
    transactions: DataFrame,
    rule_ids: DataFrame,
    current: Sequence[Rule],
    revised: Sequence[Rule],
    case_reviews: DataFrame,
) -> DataFrame:
    """Count the hits and suspicious activity reports (SARs) that the revision adds and drops for each of `rule_ids`.

    Both rule versions are evaluated together, and unchanged rules are evaluated only once.
    """
    # Temporarily prefix each rule ID with its version: c (current), r (revised) or b (both).
    prefixes = {rule: "c" for rule in current} | {
        rule: "b" if rule in current else "r" for rule in revised
    }
    variants = [
        replace(rule, rule_id=prefix + rule.rule_id)
        for rule, prefix in prefixes.items()
    ]
    hits = (
        find_hits(materialize_in_scope(transactions, variants), variants)
        .selectExpr(
            "left(rule_id, 1) AS edition",
            "substr(rule_id, 2) AS rule_id",
            "account_id",
            "transaction_id",
        )
        .groupBy(*ALERT_KEY)
        .agg(
            F.expr("bool_or(edition != 'r') AS is_current"),
            F.expr("bool_or(edition != 'c') AS is_revised"),
        )
    )
    counts = (
        add_dispositions(hits, case_reviews)
        .groupBy("rule_id")
        .agg(
            F.expr("count_if(is_current) AS current_hits"),
            F.expr("count_if(is_revised) AS revised_hits"),
            F.expr("count_if(NOT is_current) AS added_hits"),
            F.expr("count_if(NOT is_revised) AS dropped_hits"),
            F.expr(
                "count_if(NOT is_current AND disposition = 'sar_filed') AS added_sars"
            ),
            F.expr(
                "count_if(NOT is_revised AND disposition = 'sar_filed') AS dropped_sars"
            ),
        )
    )
    return _fill_missing_counts(rule_ids, counts)


def threshold_matrix(
    transactions: DataFrame,
    rules: Sequence[Rule],
    case_reviews: DataFrame,
    percentages: Sequence[int] = THRESHOLD_PERCENTAGES,
) -> DataFrame:
    """Count hits, accounts and dispositions for each amount rule at the given percentages of its current threshold.

    A `trial_amount` that overflows its column is returned as null, but the threshold is still applied.
    """
    rules = filter_rules_by_type(rules, HIGH_RISK_COUNTRY, CTR_THRESHOLD)
    amounts = [
        (rule.rule_id, pct, Decimal(f"{rule.min_amt * pct}e-2"))
        for rule, pct in product(rules, percentages)
    ]
    trials = _settings_table(
        transactions.sparkSession,
        [
            (rule_id, pct, amount, clamp_threshold(amount, "amount"))
            for rule_id, pct, amount in amounts
        ],
        {
            "rule_id": "STRING",
            "threshold_pct": "INT",
            "trial_amount": "STRING",
            "trial_limit": "DECIMAL(28, 2)",
        },
    ).withColumn("trial_amount", F.col("trial_amount").try_cast("decimal(28, 2)"))
    relaxed_rules = [
        replace(rule, min_amt=min(rule.min_amt * pct // 100 for pct in percentages))
        for rule in rules
    ]
    # A re-sent transaction counts as a hit if its maximum amount meets the threshold.
    max_amounts = (
        qualifying_rows(transactions, relaxed_rules)
        .groupBy(*ALERT_KEY)
        .agg(F.expr("max(amount_usd) AS amount_usd"))
    )
    counts = (
        add_dispositions(max_amounts, case_reviews)
        .join(trials, "rule_id")
        .filter("amount_usd >= trial_limit")
        .groupBy(*trials.columns)
        .agg(
            F.expr("count(*) AS hit_count"),
            F.expr("count(DISTINCT account_id) AS account_count"),
            F.expr("count(disposition) AS decided_count"),
            F.expr("count_if(disposition = 'false_positive') AS false_positive_count"),
            F.expr("count_if(disposition = 'sar_filed') AS sar_count"),
        )
    )
    return _fill_missing_counts(trials, counts).drop("trial_limit")


def structuring_grid(
    transactions: DataFrame,
    rules: Sequence[Rule],
    window_hours: Sequence[int] = WINDOW_HOURS,
    min_counts: Sequence[int] = MIN_COUNTS,
) -> DataFrame:
    """Count the in-band rows and accounts each structuring rule would flag per direction, window and minimum count."""
    rule_ids = [rule.rule_id for rule in filter_rules_by_type(rules, STRUCTURING)]
    grid = _settings_table(
        transactions.sparkSession,
        list(product(rule_ids, ("debit", "credit"), window_hours, min_counts)),
        {
            "rule_id": "STRING",
            "direction": "STRING",
            "window_hrs": "INT",
            "min_count": "INT",
        },
    )
    keys = ["rule_id", "direction", "account_id"]
    per_second = (
        select_band_rows(transactions, rules, direction=None)
        .groupBy(*keys, "second")
        .count()
    )
    windows = per_second.withColumn("window_hrs", F.explode(F.lit(list(window_hours))))
    counts = (
        add_rolling_sums(
            windows,
            [*keys, "window_hrs"],
            f"window_hrs * {SECONDS_PER_HOUR}L",
            {"cluster_count": "count"},
        )
        .withColumn("min_count", F.explode(F.lit(list(min_counts))))
        .filter("cluster_count >= min_count")
        .groupBy(*grid.columns)
        .agg(
            F.expr("sum(count) AS qualifying_rows"),
            F.expr("count(DISTINCT account_id) AS account_count"),
        )
    )
    return _fill_missing_counts(grid, counts)


def report_coverage(
    hits: DataFrame, rules: DataFrame, transactions: DataFrame, case_reviews: DataFrame
) -> DataFrame:
    """Report detection coverage per rule and overall.

    Counts the flagged transactions and filed SARs, those flagged by only one rule, and the missed SARs.
    """
    sars = (
        get_latest_dispositions(case_reviews)
        .filter("disposition = 'sar_filed'")
        .selectExpr("transaction_id", "true is_sar")
    )
    reported = materialize(
        transactions.select("transaction_id").join(sars, "transaction_id").distinct(),
        "reported",
    )
    flagged = hits.groupBy("transaction_id").agg(
        F.expr("collect_set(rule_id) AS rules")
    )
    counts = (
        flagged.join(reported, "transaction_id", "left")
        .selectExpr(
            "is_sar",
            "size(rules) = 1 AS is_sole",
            "explode(array_append(rules, NULL)) AS caught_by",
        )
        .groupBy("caught_by")
        .agg(
            F.expr("count(*) AS caught_transactions"),
            F.expr("count_if(is_sar) AS caught_sars"),
            F.expr("count_if(is_sole) AS sole_transactions"),
            F.expr("count_if(is_sole AND is_sar) AS sole_sars"),
        )
    )
    all_rules = _settings_table(
        hits.sparkSession, [("all", None)], {"scope": "STRING", "rule_id": "STRING"}
    )
    scopes = all_rules.union(rules.selectExpr("'rule'", "rule_id"))
    sar_count = reported.count()
    return (
        scopes.join(counts, F.expr("rule_id <=> caught_by"), "left")
        .drop("caught_by")
        .fillna(0)
        .selectExpr("*", f"{sar_count} - caught_sars AS missed_sars")
        .selectExpr(
            "*",
            f"{percent('caught_sars', 'caught_sars + missed_sars')} AS sar_coverage_pct",
        )
    )


def _settings_table(
    spark: SparkSession, settings: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    return cross_join_settings(spark.range(1, numPartitions=1), settings, schema).drop(
        "id"
    )


def _fill_missing_counts(settings: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join `counts` onto `settings` and fill missing counts with 0."""
    return settings.join(counts, settings.columns, "left").fillna(0)
