"""Incrementally merge new and late-arriving rows into the silver transactions without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.sieve import sift, without_keys
from fundsieve.plans.silver.velocity import WINDOW_DAYS, add_velocity
from fundsieve.sources.scratch import materialize
from fundsieve.sources.warehouse import Label, Warehouse

_TABLE = "silver_transactions"
_MONTH_EXPR = "coalesce(year(transaction_date) * 100 + month(transaction_date), 0)"

# Rows with a null timestamp share a sentinel day that falls long after all real days.
_NULL_DAY_SENTINEL = 1 << 30
_DAY_EXPR = f"coalesce(unix_date(transaction_date), {_NULL_DAY_SENTINEL}) AS day"
_ACCOUNT_DAY_KEYS = ["account_id", "day"]

_OLD_VELOCITY_COLUMNS = {
    "old_sum": "rolling_7day_txn_sum",
    "old_count": "txn_count_velocity_7day",
    "old_days": "days_since_last_txn",
}


def write_partitioned_by_month(
    warehouse: Warehouse, transactions_df: DataFrame
) -> DataFrame:
    """Write the silver transactions partitioned by month, the layout required to merge late-arriving rows.

    Rows are not repartitioned first. This writes one file per task and month, but avoids a second full-row shuffle.
    """
    return warehouse.replace(_TABLE, transactions_df, partition_by=_MONTH_EXPR)


def merge_late_transactions(
    warehouse: Warehouse, incoming_df: DataFrame, write_id: Label | None = None
) -> DataFrame:
    """Insert `incoming_df`, which lacks only the velocity columns, and restate the affected existing rows.

    An incoming row affects its account's rows in the week starting on its date and on the next active day. Only month
    partitions in which an existing value changes are rewritten. After a full rebuild, the table is first partitioned
    by month. Returns the inserted and recomputed rows, the latter with their previous values in `old_sum` and
    `old_count`.
    """
    if warehouse.version(_TABLE).partition_by != _MONTH_EXPR:
        write_partitioned_by_month(warehouse, warehouse[_TABLE])
    days_df = materialize(
        _required_account_days(warehouse[_TABLE], incoming_df), "restated-days"
    )
    candidates_df, _ = sift(
        warehouse.get(_TABLE, _distinct_months(days_df)).selectExpr("*", _DAY_EXPR),
        days_df.select(_ACCOUNT_DAY_KEYS),
    )
    context_df = skew_aware_join(
        candidates_df, days_df.drop("transaction_date"), _ACCOUNT_DAY_KEYS
    )
    recomputed_df = materialize(
        _recompute_velocity(context_df, incoming_df), "restated-transactions"
    )

    is_restated = " OR ".join(
        f"{old} IS DISTINCT FROM {new}" for old, new in _OLD_VELOCITY_COLUMNS.items()
    )
    changed_months = _distinct_months(
        recomputed_df.filter(f"old_count IS NOT NULL AND ({is_restated})")
    )
    target_df = warehouse.get(_TABLE, changed_months)
    unaffected_df = without_keys(
        target_df.selectExpr("*", _DAY_EXPR),
        days_df.filter("is_affected").select(_ACCOUNT_DAY_KEYS),
    )
    upserts_df = recomputed_df.filter(
        F.isnull("old_count") | F.expr(f"string({_MONTH_EXPR})").isin(changed_months)
    )
    merged_df = unaffected_df.select(target_df.columns).union(
        upserts_df.select(target_df.columns)
    )
    warehouse.append_partitioned(
        _TABLE, merged_df, _MONTH_EXPR, write_id, drop=changed_months
    )
    return recomputed_df


def restated_windows(recomputed_df: DataFrame) -> DataFrame:
    """Return the old and new aggregates for each existing account and timestamp whose 7-day window gained rows."""
    return (
        recomputed_df.filter(
            "transaction_timestamp IS NOT NULL AND txn_count_velocity_7day > old_count"
        )
        .selectExpr(
            "account_id",
            "transaction_timestamp",
            "old_sum",
            "rolling_7day_txn_sum AS new_sum",
            "old_count",
            "txn_count_velocity_7day AS new_count",
        )
        .distinct()
    )


def _distinct_months(df: DataFrame) -> list[str]:
    return [str(month) for (month,) in df.selectExpr(_MONTH_EXPR).distinct().collect()]


def _required_account_days(target_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing account-days affected by incoming rows, plus those needed to recompute their velocity."""
    combined_df = target_df.selectExpr(
        "account_id", _DAY_EXPR, "true AS is_stored"
    ).union(incoming_df.selectExpr("account_id", _DAY_EXPR, "false"))
    # Encode each account's days as one bitmap per 64 days, and explode them into rows only after the shuffles.
    mask = "shiftleft(1L, day & 63)"
    bitmaps_df = combined_df.groupBy(
        "account_id", F.expr("day & ~63 AS first_day")
    ).agg(
        F.expr(f"bit_or(if(is_stored, {mask}, 0L)) AS stored"),
        F.expr(f"bit_or(if(is_stored, 0L, {mask})) AS arrived"),
    )
    window = "PARTITION BY account_id ORDER BY day"
    week_before = f"{WINDOW_DAYS} PRECEDING AND CURRENT ROW"
    week_after = f"CURRENT ROW AND {WINDOW_DAYS} FOLLOWING"

    def propagate_flag(flag: str, frame: str, offset_fn: str) -> str:
        return f"bool_or({flag}) OVER ({window} RANGE BETWEEN {frame}) OR {offset_fn}({flag}, 1, false) OVER ({window})"

    return (
        bitmaps_df.selectExpr(
            "*", "bool_or(arrived != 0) OVER (PARTITION BY account_id) AS is_touched"
        )
        .filter("is_touched AND account_id IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(stored | arrived, place) = 1")
        .selectExpr(
            "account_id",
            "first_day + place AS day",
            "getbit(stored, place) = 1 AS is_stored",
            "getbit(arrived, place) = 1 AS has_arrival",
        )
        .selectExpr(
            "*", f"{propagate_flag('has_arrival', week_before, 'lag')} AS is_affected"
        )
        .selectExpr(
            "*", f"{propagate_flag('is_affected', week_after, 'lead')} AS is_needed"
        )
        .filter("is_needed AND is_stored")
        .selectExpr(
            *_ACCOUNT_DAY_KEYS,
            f"date_from_unix_date(nullif(day, {_NULL_DAY_SENTINEL})) AS transaction_date",
            "is_affected",
        )
    )


def _recompute_velocity(context_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    old_value_exprs = (f"{new} AS {old}" for old, new in _OLD_VELOCITY_COLUMNS.items())
    history_df = context_df.selectExpr(
        *incoming_df.columns, *old_value_exprs, "is_affected"
    ).unionByName(
        incoming_df.selectExpr("*", "true AS is_affected"), allowMissingColumns=True
    )
    return (
        add_velocity(materialize(history_df, "restated-history"))
        .filter("is_affected")
        .drop("is_affected")
    )
