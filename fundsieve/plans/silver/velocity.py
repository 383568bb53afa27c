"""Account velocity: rolling seven-day transaction sum and count, and days since the previous transaction.

A row's window covers its account's rows from exactly 168 hours earlier through its own timestamp, including ties.
An account's rows with a null timestamp form one separate window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import SECONDS_PER_DAY, epoch_second
from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.ranking import with_row_ids
from fundsieve.operators.trailing import add_rolling_sums
from fundsieve.sources.scratch import materialize

WINDOW_DAYS = 7
WINDOW_SECONDS = WINDOW_DAYS * SECONDS_PER_DAY

# Accounts with more rows than this are treated as skewed and split across multiple tasks.
SKEW_THRESHOLD_ROWS = 50_000
# Maximum number of skewed account ids to broadcast. Above this, all accounts are treated as skewed.
MAX_BROADCAST_ACCOUNTS = 1_000_000

# Epoch second substituted for null timestamps, far outside the range of real values.
_NULL_TIME_SENTINEL = -(2**50)

# Window aggregates and the output columns derived from them.
_MEASURES = {
    "rows": "count(*)",
    "amounts": "count(amount_usd)",
    "dollars": "sum(amount_usd)",
}
_WINDOW_COLUMNS = (
    "CAST(if(window_amounts > 0, window_dollars, NULL) AS DECIMAL(28, 2)) AS rolling_7day_txn_sum",
    "window_rows AS txn_count_velocity_7day",
)


def add_velocity(
    transactions: DataFrame,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
    max_broadcast: int = MAX_BROADCAST_ACCOUNTS,
) -> DataFrame:
    """Add the velocity columns to parsed transactions that have a `transaction_date`.

    Non-skewed accounts use plain window functions, which need one shuffle. Skewed accounts (more than `busy_rows`
    rows), such as settlement accounts, use a multi-stage plan in which the work per task is independent of account
    size. Both strategies produce the same results.
    """
    counts = transactions.groupBy("account_id").count()
    skewed_accounts = materialize(
        counts.filter(f"count > {busy_rows}").select("account_id"), "busy-accounts"
    )
    skewed_count = skewed_accounts.count()
    if skewed_count == 0:
        return _velocity_by_window(transactions)
    if skewed_count > max_broadcast:
        return _velocity_by_second(with_row_ids(transactions))
    skewed_ids = F.broadcast(skewed_accounts.toDF("busy_id"))
    is_skewed = F.expr("account_id = busy_id")
    non_skewed = _velocity_by_window(
        transactions.join(skewed_ids, is_skewed, "left_anti")
    )
    skewed_transactions = materialize(
        transactions.join(skewed_ids, is_skewed, "left_semi"), "busy-transactions"
    )
    return non_skewed.unionByName(
        _velocity_by_second(with_row_ids(skewed_transactions))
    )


def look_up_velocity(
    df: DataFrame, time_column: str, transactions: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add `txn_count_velocity_7day` to rows whose account and timestamp match a transaction in `targets`.

    Only the days around the target transactions are sorted, which is much cheaper than `add_velocity`.
    """

    def select_keys(source: DataFrame) -> DataFrame:
        return source.select(
            "account_id", _time_sort_key("transaction_timestamp").alias("second")
        )

    def period_sql(second_expr: str) -> str:
        return f"shiftright({second_expr}, {WINDOW_SECONDS.bit_length()})"

    boundary_periods = (
        f"array({period_sql('second')}, {period_sql(f'second - {WINDOW_SECONDS}')})"
    )
    periods = (
        select_keys(targets)
        .selectExpr("account_id", f"explode({boundary_periods}) AS period")
        .distinct()
    )
    history = select_keys(transactions).selectExpr(
        "*", f"{period_sql('second')} AS period"
    )
    per_second = (
        skew_aware_join(history, periods, periods.columns)
        .groupBy("account_id", "second")
        .count()
    )
    # The final aggregate tells the optimizer the keys are unique, so it can eliminate the join if the count is unused.
    counts = (
        add_rolling_sums(
            per_second, ["account_id"], WINDOW_SECONDS, {"window_rows": "count"}
        )
        .join(select_keys(targets).distinct(), ["account_id", "second"])
        .groupBy("account_id", "second")
        .agg(F.expr("max(window_rows) AS txn_count_velocity_7day"))
    )
    keyed = df.withColumn("second", _time_sort_key(time_column))
    return skew_aware_join(keyed, counts, ["account_id", "second"], "left").drop(
        "second"
    )


def _time_sort_key(column: str) -> Column:
    """Return the timestamp in epoch seconds, or `_NULL_TIME_SENTINEL` if it is null."""
    return F.coalesce(epoch_second(column), F.lit(_NULL_TIME_SENTINEL))


def _velocity_by_window(transactions: DataFrame) -> DataFrame:
    # Account ids often share a prefix, so sort by a hash first to keep Spark's prefix comparison effective.
    sort_keys = {
        "account_hash": F.xxhash64("account_id"),
        "second": _time_sort_key("transaction_timestamp"),
    }
    window_spec = "PARTITION BY account_hash, account_id ORDER BY second"
    # RANGE frames allow only one sort key, but Spark reuses the finer sort order that `lag` requires first.
    previous_date = (
        f"lag(transaction_date) OVER ({window_spec}, transaction_id, load_timestamp)"
    )

    def rolling_sql(aggregate: str) -> str:
        """Return SQL that subtracts two running totals, since Spark would recompute a sliding frame for every row."""
        expired_frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {WINDOW_SECONDS + 1} PRECEDING"
        )
        return f"{aggregate} OVER ({window_spec}) - coalesce({aggregate} OVER ({window_spec} {expired_frame}), 0)"

    # Derive the sort keys after the shuffle because they compress poorly.
    return (
        transactions.repartition("account_id")
        .withColumns(sort_keys)
        .selectExpr(
            "*", f"datediff(transaction_date, {previous_date}) AS days_since_last_txn"
        )
        .selectExpr(
            "*",
            *(
                f"{rolling_sql(aggregate)} AS window_{name}"
                for name, aggregate in _MEASURES.items()
            ),
        )
        .selectExpr(*transactions.columns, *_WINDOW_COLUMNS, "days_since_last_txn")
    )


def _velocity_by_second(transactions: DataFrame) -> DataFrame:
    """Compute the metrics once per account and second, then join them back to the input. Requires a `row_id`."""
    keyed = transactions.withColumn("second", _time_sort_key("transaction_timestamp"))
    per_second = keyed.groupBy("account_id", "transaction_date", "second").agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in _MEASURES.items()),
        F.expr(
            "min(struct(transaction_id, load_timestamp, row_id)).row_id AS first_id"
        ),
    )
    per_second = materialize(per_second, "busy-instants")

    # Only an account's first transaction of the day can have `days_since_last_txn` > 0.
    previous_date = (
        "lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date)"
    )
    first_per_day = (
        per_second.filter("transaction_date IS NOT NULL")
        .groupBy("account_id", "transaction_date")
        .agg(
            F.expr("min(second) AS second"),
            F.expr("min_by(first_id, second) AS opener_id"),
        )
        .selectExpr(
            "account_id",
            "second",
            "opener_id",
            f"datediff(transaction_date, {previous_date}) AS idle_days",
        )
    )
    per_second = per_second.drop("transaction_date", "first_id").join(
        first_per_day, ["account_id", "second"], "left"
    )
    metrics = add_rolling_sums(
        per_second,
        ["account_id"],
        WINDOW_SECONDS,
        {f"window_{name}": name for name in _MEASURES},
    )

    # Many rows in the same second produce a skewed join partition, which Spark splits.
    return keyed.join(metrics, ["account_id", "second"], "left").selectExpr(
        *(name for name in transactions.columns if name != "row_id"),
        *_WINDOW_COLUMNS,
        """CASE WHEN row_id = opener_id THEN idle_days
                WHEN transaction_date IS NOT NULL THEN 0
           END AS days_since_last_txn""",
    )
