"""Incremental metrics over a stream of raw transactions, including late, duplicate and re-sent rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.ratios import percent
from fundsieve.functions.times import epoch_second
from fundsieve.operators.joins import flag_members, skew_aware_join
from fundsieve.plans.silver.transactions import add_transaction_date, parse_transactions
from fundsieve.plans.silver.velocity import WINDOW_SECONDS
from fundsieve.quality.checks import verdict_sql
from fundsieve.quality.silver_checks import UNPARSEABLE_PCT_LIMITS
from fundsieve.sources.scratch import materialize
from fundsieve.sources.warehouse import Label, Warehouse
from fundsieve.streaming.history import (
    read_history,
    append_history,
    filter_to_batch_range,
)
from fundsieve.streaming.running import run_stream

ACCOUNT_VELOCITY = "account_velocity"
LOAD_QUALITY = "dq_daily_loads"

# A row is late if it is loaded more than this many days after its transaction date.
EXPECTED_DELAY_DAYS = 1

_RECENT_ACTIVITY = "account_recent_activity"


def track_account_velocity(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain each account's latest transaction time, seven-day sum and count as of that time, and total row count.

    The latest transaction time never decreases, so expired rows cannot re-enter the window. Each micro-batch
    stores per-second aggregates for rows still in the window and upserts metrics only for its own accounts.
    """
    is_in_window = f"second >= last_second - {WINDOW_SECONDS}"

    def process_batch(batch_df: DataFrame, write_id: Label) -> None:
        agg_exprs = F.expr("count(*) AS row_count"), F.expr("sum(amount_usd) AS amount")
        batch_totals = materialize(
            batch_df.groupBy("account_id", "transaction_timestamp", "second").agg(
                *agg_exprs
            ),
            "arrivals",
        )
        accounts = materialize(
            _merge_account_state(batch_totals, warehouse.get(ACCOUNT_VELOCITY)),
            "batch-accounts",
        )
        recent_totals = skew_aware_join(batch_totals, accounts, ["account_id"]).filter(
            is_in_window
        )
        append_history(
            warehouse,
            _RECENT_ACTIVITY,
            recent_totals.select("account_id", "second", "row_count", "amount"),
            write_id,
        )

        windows = accounts.selectExpr(
            f"last_second - {WINDOW_SECONDS} AS first_second", "last_second"
        )
        metrics = (
            skew_aware_join(
                read_history(warehouse, _RECENT_ACTIVITY, windows),
                accounts,
                ["account_id"],
            )
            .filter(is_in_window)
            .groupBy("account_id", "last_transaction_at")
            .agg(
                F.expr("CAST(sum(amount) AS DECIMAL(28, 2)) AS rolling_7day_txn_sum"),
                F.expr("sum(row_count) AS txn_count_velocity_7day"),
                F.expr("max(total_rows) AS total_rows"),
            )
        )
        warehouse.revise(ACCOUNT_VELOCITY, metrics, ["account_id"], write_id)

    transactions = parse_transactions(stream).select(
        "account_id", "transaction_timestamp", "amount_usd"
    )
    transactions = transactions.withColumn(
        "second", epoch_second("transaction_timestamp")
    ).filter("second IS NOT NULL")
    run_stream(transactions, warehouse, ACCOUNT_VELOCITY, process_batch, every)


def watch_load_quality(
    stream: DataFrame,
    warehouse: Warehouse,
    accounts: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain unparseable, orphan and late row counts per load date, and check the parse failure rate."""
    count_conditions = {
        "row_count": "true",
        "bad_amount_rows": "is_amount_unparseable",
        "bad_timestamp_rows": "is_txn_timestamp_unparseable",
        "orphan_rows": "NOT is_known_account",
        "late_rows": f"datediff(CAST(load_timestamp AS DATE), transaction_date) > {EXPECTED_DELAY_DAYS}",
    }
    unparseable_pct = percent(
        "greatest(bad_amount_rows, bad_timestamp_rows)", "row_count"
    )
    check_result = verdict_sql(
        *(f"{unparseable_pct} <= {limit}" for limit in UNPARSEABLE_PCT_LIMITS)
    )

    def process_batch(batch_df: DataFrame, write_id: Label) -> None:
        daily_counts = (
            flag_members(
                batch_df,
                "account_id",
                accounts.select("account_id"),
                "is_known_account",
            )
            .groupBy(F.expr("CAST(load_timestamp AS DATE) AS load_date"))
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in count_conditions.items()
                )
            )
        )
        existing_counts = warehouse.get(LOAD_QUALITY)
        if existing_counts is not None:
            combined_counts = daily_counts.unionByName(
                existing_counts.drop("check_result")
            )
            daily_counts = combined_counts.groupBy("load_date").agg(
                *(F.sum(name).alias(name) for name in count_conditions)
            )
        warehouse.replace(
            LOAD_QUALITY,
            daily_counts.selectExpr("*", f"{check_result} AS check_result"),
            write_id,
        )

    transactions = add_transaction_date(parse_transactions(stream)).select(
        "account_id",
        "load_timestamp",
        "transaction_date",
        "is_amount_unparseable",
        "is_txn_timestamp_unparseable",
    )
    run_stream(transactions, warehouse, LOAD_QUALITY, process_batch, every)


def _merge_account_state(
    batch_totals: DataFrame, existing_metrics: DataFrame | None
) -> DataFrame:
    """Return the latest transaction time and row count for each account in a batch, merged with `existing_metrics`."""
    account_state = batch_totals.selectExpr(
        "account_id",
        "transaction_timestamp AS last_transaction_at",
        "row_count AS total_rows",
    )
    if existing_metrics is not None:
        existing_state = filter_to_batch_range(
            existing_metrics, batch_totals, "account_id"
        ).select(account_state.columns)
        account_state = account_state.union(
            existing_state.join(
                batch_totals.select("account_id").distinct(), "account_id", "left_semi"
            )
        )
    return (
        account_state.groupBy("account_id")
        .agg(
            F.expr("max(last_transaction_at) AS last_transaction_at"),
            F.expr("sum(total_rows) AS total_rows"),
        )
        .withColumn("last_second", epoch_second("last_transaction_at"))
    )
