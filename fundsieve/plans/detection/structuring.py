"""Detect structuring: multiple debits just below a reporting threshold on one account within a short window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import epoch_second
from fundsieve.operators.ranking import first_per_key
from fundsieve.operators.trailing import bucket_start_sql, add_rolling_sums
from fundsieve.plans.detection.rules import (
    STRUCTURING,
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
    "max_amt": "DECIMAL(28, 2)",
    "window_seconds": "BIGINT",
    "min_count": "BIGINT",
}
_RULE_ACCOUNT_KEY = ["rule_id", "window_seconds", "min_count", "account_id"]

# Rows in one bucket of this length are at most a window apart.
_BUCKET_LENGTH = "greatest(window_seconds + 1, 1)"


def select_band_rows(
    transactions: DataFrame, rules: Sequence[Rule], direction: str | None = "debit"
) -> DataFrame:
    """Select the timestamped transactions in each structuring rule's amount band and add the rule's settings.

    Pass `direction=None` to include both debits and credits.
    """
    rules = filter_rules_by_type(rules, STRUCTURING)
    settings = [
        (
            rule.rule_id,
            clamp_threshold(rule.min_amt, "amount"),
            clamp_threshold(rule.max_amt, "amount"),
            rule.window_seconds,
            clamp_threshold(rule.min_count, "count"),
        )
        for rule in rules
    ]
    directions = [direction] if direction else ["debit", "credit"]
    return (
        cross_join_settings(
            filter_in_scope(transactions, rules), settings, _RULE_COLUMNS
        )
        .filter(
            "amount_usd BETWEEN min_amt AND max_amt AND transaction_timestamp IS NOT NULL"
        )
        .filter(F.col("direction").isin(directions))
        .withColumn("second", epoch_second("transaction_timestamp"))
    )


def structuring_hits(
    transactions: DataFrame, rules: Sequence[Rule], direction: str = "debit"
) -> DataFrame:
    """Return the latest transaction that completes a cluster for each rule and account."""
    return find_latest_clusters(select_band_rows(transactions, rules, direction))


def find_latest_clusters(band_rows: DataFrame) -> DataFrame:
    """Return the latest in-band row with at least `min_count` rows in its window for each rule and account."""
    evidence = evidence_columns(band_rows)
    first_row_sql = f"min(struct({', '.join(['transaction_id', 'load_timestamp', *evidence])})) AS first_row"
    return (
        _cluster_counts(band_rows, first_row_sql)
        .filter("cluster_count >= min_count")
        .groupBy("rule_id", "account_id")
        .agg(
            F.expr(
                "max(struct(transaction_timestamp, cluster_count, first_row)) AS latest"
            )
        )
        .selectExpr(
            "rule_id",
            "account_id",
            "latest.first_row.transaction_id",
            "latest.transaction_timestamp AS alert_date",
            "latest.cluster_count",
            *(f"latest.first_row.{name}" for name in evidence),
        )
    )


def structuring_episodes(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Sessionize in-band debits on gaps longer than the rule's window and return the episodes containing a cluster."""
    counts = _cluster_counts(
        select_band_rows(transactions, rules), "sum(amount_usd) AS amount"
    )
    # An episode cannot split within a bucket, so gap detection sorts an account's buckets instead of its rows.
    buckets = counts.groupBy(
        *_RULE_ACCOUNT_KEY, F.expr(bucket_start_sql("second", _BUCKET_LENGTH))
    ).agg(
        F.expr("min(transaction_timestamp) AS started_at"),
        F.expr("max(transaction_timestamp) AS ended_at"),
        F.expr("sum(row_count) AS debit_count"),
        F.expr("sum(amount) AS amount"),
        F.expr("max(cluster_count) AS peak_count"),
    )
    window_spec = "PARTITION BY rule_id, account_id ORDER BY started_at"
    return (
        buckets.selectExpr(
            "*",
            f"CAST(started_at - lag(ended_at) OVER ({window_spec}) AS BIGINT) AS gap",
        )
        .selectExpr("*", f"count_if(gap > window_seconds) OVER ({window_spec}) AS run")
        .groupBy(*_RULE_ACCOUNT_KEY, "run")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(debit_count) AS debit_count"),
            F.expr("CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount"),
            F.expr("max(peak_count) AS peak_count"),
        )
        .filter("peak_count >= min_count")
        .drop("window_seconds", "min_count", "run")
    )


def find_first_detections(band_rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the earliest load timestamp at which a cluster was complete for each rule and account that has one.

    This is the minimum, over all windows, of the `min_count`-th earliest load timestamp in the window. Any
    `min_count` rows in one bucket form a cluster, so a bucket's later loads cannot change the result.
    """
    rows_per_bucket = max(
        [1, *(rule.min_count for rule in filter_rules_by_type(rules, STRUCTURING))]
    )
    bucketed = band_rows.selectExpr(
        *_RULE_ACCOUNT_KEY,
        "second",
        "load_timestamp",
        f"{bucket_start_sql('second', _BUCKET_LENGTH)} AS bucket",
    )
    earliest = first_per_key(
        bucketed, ["rule_id", "account_id", "bucket"], "load_timestamp", rows_per_bucket
    )
    adjacent_buckets = (
        earliest.withColumn(
            "bucket", F.expr(f"explode(array(bucket, bucket + {_BUCKET_LENGTH}))")
        )
        .groupBy(*_RULE_ACCOUNT_KEY, "bucket")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(load_timestamp, second))) AS by_load"
            )
        )
    )
    window_rows_sql = "filter(by_load, other -> own.second - other.second BETWEEN 0 AND window_seconds)"
    nth_row_sql = f"if(min_count < 1, own, try_element_at({window_rows_sql}, try_cast(min_count AS INT)))"
    return (
        adjacent_buckets.groupBy("rule_id", "account_id")
        .agg(
            F.expr(
                f"min(array_min(transform(by_load, own -> {nth_row_sql}.load_timestamp))) AS first_detected_at"
            )
        )
        .filter("first_detected_at IS NOT NULL")
    )


def _cluster_counts(band_rows: DataFrame, agg_sql: str) -> DataFrame:
    """Compute the row count, `agg_sql` and the rolling window count per rule, account and second."""
    per_second = band_rows.groupBy(
        *_RULE_ACCOUNT_KEY, "second", "transaction_timestamp"
    ).agg(F.expr("count(*) AS row_count"), F.expr(agg_sql))
    return add_rolling_sums(
        per_second,
        ["rule_id", "account_id"],
        "window_seconds",
        {"cluster_count": "row_count"},
    )
