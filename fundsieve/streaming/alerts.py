"""Alert detection on a stream of raw transactions.

Transactions can arrive months late and must not be dropped, so there is no watermark. Each rule's state (the
few rows in its scope) is kept in warehouse tables rather than the state store, so multiple tasks can read a
high-volume account in parallel. Each micro-batch reads only the day partitions near its own rows and writes
only new or changed alerts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.trailing import bucket_start_sql
from fundsieve.plans.detection.alerts import ALERT_KEY
from fundsieve.plans.detection.rapid_movement import (
    find_first_pairings,
    select_candidate_movements,
)
from fundsieve.plans.detection.rules import Rule
from fundsieve.plans.detection.structuring import (
    select_band_rows,
    find_first_detections,
    find_latest_clusters,
)
from fundsieve.plans.detection.thresholds import qualifying_rows
from fundsieve.plans.silver.transactions import flag_country_risk, parse_transactions
from fundsieve.sources.scratch import materialize
from fundsieve.sources.warehouse import Label, Warehouse
from fundsieve.streaming.history import (
    read_history,
    append_history,
    filter_to_batch_range,
)
from fundsieve.streaming.running import run_stream

THRESHOLD_ALERTS = "threshold_alerts"
STRUCTURING_ALERTS = "structuring_alerts"
RAPID_MOVEMENT_ALERTS = "rapid_movement_alerts"

_RULE_ACCOUNT_KEY = ["rule_id", "account_id"]
_HISTORY_COLUMNS = [*ALERT_KEY, "window_seconds", "second", "load_timestamp"]


def raise_threshold_alerts(
    stream: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    high_risk_countries: DataFrame,
    owner_risk: DataFrame,
    every: str | None = None,
) -> None:
    """Append deduplicated reporting-threshold and high-risk-country alerts, with the owner's base risk score."""

    def process_batch(batch_df: DataFrame, write_id: Label) -> None:
        alerts = skew_aware_join(
            _filter_new_hits(batch_df.distinct(), warehouse, THRESHOLD_ALERTS),
            owner_risk,
            ["account_id"],
            "left",
        )
        warehouse.append(
            THRESHOLD_ALERTS, alerts.fillna({"customer_base_risk_score": 0}), write_id
        )

    hits = qualifying_rows(
        flag_country_risk(parse_transactions(stream), high_risk_countries), rules
    )
    run_stream(
        hits.select(*ALERT_KEY), warehouse, THRESHOLD_ALERTS, process_batch, every
    )


def track_structuring(
    stream: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    every: str | None = None,
) -> None:
    """Upsert each account's latest structuring cluster, with the load time at which a cluster was first detected.

    New rows can only make a cluster later or larger, and its detection earlier, so batch results
    can be merged with existing alerts using max and min.
    """

    def process_batch(batch_df: DataFrame, write_id: Label) -> None:
        history = materialize(
            _append_and_read_history(
                batch_df, warehouse, "structuring_history", write_id
            ),
            "nearby-rows",
        )
        alerts = find_latest_clusters(history).join(
            find_first_detections(history, rules), _RULE_ACCOUNT_KEY
        )
        existing_alerts = warehouse.get(STRUCTURING_ALERTS)
        changes = (
            alerts
            if existing_alerts is None
            else _find_changed_alerts(
                materialize(alerts, "batch-alerts"), existing_alerts
            )
        )
        warehouse.revise(STRUCTURING_ALERTS, changes, _RULE_ACCOUNT_KEY, write_id)

    band_rows = select_band_rows(parse_transactions(stream), rules).select(
        *_HISTORY_COLUMNS, "min_count", "transaction_timestamp"
    )
    run_stream(band_rows, warehouse, STRUCTURING_ALERTS, process_batch, every)


def track_rapid_movement(
    stream: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    every: str | None = None,
) -> None:
    """Append an alert for each debit as soon as it matches a credit, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, write_id: Label) -> None:
        matched_debits = find_first_pairings(
            _append_and_read_history(batch_df, warehouse, "movement_history", write_id),
            rules,
        )
        warehouse.append(
            RAPID_MOVEMENT_ALERTS,
            _filter_new_hits(matched_debits, warehouse, RAPID_MOVEMENT_ALERTS),
            write_id,
        )

    movements = select_candidate_movements(parse_transactions(stream), rules).select(
        *_HISTORY_COLUMNS, "direction", "size"
    )
    run_stream(movements, warehouse, RAPID_MOVEMENT_ALERTS, process_batch, every)


def _append_and_read_history(
    batch_df: DataFrame, warehouse: Warehouse, table: str, write_id: Label
) -> DataFrame:
    """Append a batch to a rule's history, and return history covering at least one window either side of its rows."""
    new_events = materialize(batch_df, "arrivals")
    window_size = "greatest(window_seconds, 1)"
    bucket = bucket_start_sql("second", window_size)
    affected_buckets = new_events.selectExpr(
        "rule_id",
        "account_id",
        f"explode(array({bucket} - {window_size}, {bucket}, {bucket} + {window_size})) AS bucket",
    )
    append_history(warehouse, table, new_events, write_id)
    time_ranges = new_events.selectExpr(
        f"second - {window_size} AS first_second",
        f"second + {window_size} AS last_second",
    )
    history = read_history(warehouse, table, time_ranges).selectExpr(
        "*", f"{bucket} AS bucket"
    )
    return skew_aware_join(
        history, affected_buckets.distinct(), affected_buckets.columns, "left_semi"
    ).drop("bucket")


def _find_changed_alerts(alerts: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Merge a batch's structuring alerts with existing ones by rule and account, and return new or changed alerts."""
    matched_alerts = filter_to_batch_range(existing_alerts, alerts, "account_id").join(
        alerts, _RULE_ACCOUNT_KEY, "left_semi"
    )
    latest_cluster_sql = "max(struct(alert_date, cluster_count, transaction_id))"
    return (
        alerts.unionByName(
            matched_alerts.withColumn("is_stored", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*_RULE_ACCOUNT_KEY)
        .agg(
            F.expr(f"{latest_cluster_sql} AS latest"),
            F.expr("min(first_detected_at) AS first_detected_at"),
            F.expr(f"{latest_cluster_sql} FILTER (WHERE is_stored) AS stored_latest"),
            F.expr(
                "min(first_detected_at) FILTER (WHERE is_stored) AS stored_detection"
            ),
        )
        .filter(
            "NOT (latest <=> stored_latest AND first_detected_at <=> stored_detection)"
        )
        .selectExpr("*", "latest.*")
        .select(alerts.columns)
    )


def _filter_new_hits(hits: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    existing_alerts = warehouse.get(table)
    if existing_alerts is None:
        return hits
    hits = materialize(hits, "batch-hits")
    # Semi-join against the small set of hits first; a direct anti-join would shuffle the existing alerts.
    existing_keys = (
        filter_to_batch_range(existing_alerts, hits, "transaction_id")
        .select(ALERT_KEY)
        .join(hits, ALERT_KEY, "left_semi")
    )
    return hits.join(existing_keys, ALERT_KEY, "left_anti")
