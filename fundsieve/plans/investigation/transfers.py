"""Large internal transfers and their predecessor and successor relationships.

A transfer is a successor of another if it is sent from the account that received the other, strictly later and
within 72 hours, for 90% to 100% of the amount. Settlement accounts have too many transfers to enumerate all pairs,
so most operations aggregate over a transfer's predecessors or successors instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import SECONDS_PER_HOUR, epoch_second
from fundsieve.operators.joins import tiled_join, skew_aware_join
from fundsieve.operators.ranking import first_per_key
from fundsieve.operators.spans import aggregate_covering_spans
from fundsieve.operators.trailing import bucket_start_sql

LARGE_TRANSFER_THRESHOLD = 10_000
MAX_GAP_SECONDS = 72 * SECONDS_PER_HOUR
MIN_FORWARDED_PERCENT = 90

_MAX_CENTS = 10**18

# A successor's amount is in either the lower part of its predecessor's band or the upper part of the band below.
# In both cases, the range check reduces to one inequality: successor `size` >= predecessor `size`.
_INBOUND_BOUNDS_SQL = "stack(2, 'at most', band, -cents, 'at least', band - 1, least_cents_passed_on) AS (bound, band, size)"
_OUTBOUND_BOUNDS_SQL = (
    "stack(2, 'at most', band, -cents, 'at least', band, cents) AS (bound, band, size)"
)
_HOP_JOIN_KEY = ["junction", "band", "bound"]


def large_debits(transactions: DataFrame) -> DataFrame:
    """Return debits of at least `LARGE_TRANSFER_THRESHOLD` to another party."""
    payments = transactions.filter(
        "direction = 'debit' AND counterparty_id != account_id"
    )
    return payments.filter(f"amount_usd >= {LARGE_TRANSFER_THRESHOLD}")


def internal_transfers(transactions: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Return timestamped `large_debits` to internal accounts, deduplicated to the earliest loaded row per id."""
    internal_accounts = raw_account.selectExpr(
        "account_id AS counterparty_id"
    ).distinct()
    timestamped = large_debits(transactions).filter("transaction_timestamp IS NOT NULL")
    internal = skew_aware_join(
        timestamped, internal_accounts, ["counterparty_id"], "left_semi"
    )
    edges_sql = ", ".join(f"{edge}L" for edge in _band_edges())
    return (
        first_per_key(internal, ["transaction_id"], "load_timestamp")
        .withColumn("second", epoch_second("transaction_timestamp"))
        .selectExpr("*", "CAST(amount_usd * 100 AS BIGINT) AS cents")
        .selectExpr(
            "transaction_id",
            "account_id",
            "counterparty_id",
            "transaction_timestamp",
            "second",
            "amount_usd",
            "cents",
            f"CAST(ceil(amount_usd * {MIN_FORWARDED_PERCENT}) AS BIGINT) AS least_cents_passed_on",
            f"size(filter(array({edges_sql}), edge -> edge <= cents)) AS band",
        )
    )


def aggregate_predecessors(
    later: DataFrame, earlier: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate each `later` transfer's predecessors in `earlier`, omitting transfers that have none."""
    inbound = earlier.selectExpr(
        "counterparty_id AS junction", "second", _INBOUND_BOUNDS_SQL, *aggregates
    )
    outbound = later.selectExpr(
        "transaction_id", "account_id AS junction", "second", _OUTBOUND_BOUNDS_SQL
    )
    return _aggregate_within_max_gap(outbound, inbound, aggregates, on=())


def aggregate_successors(
    earlier: DataFrame,
    later: DataFrame,
    aggregates: Mapping[str, str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each `earlier` transfer's successors in `later`, using the `on` columns as additional join keys."""

    def negate_time_and_size(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (second, size)", "-second AS second", "-size AS size"
        )

    inbound = earlier.selectExpr(
        "transaction_id",
        "counterparty_id AS junction",
        "second",
        _INBOUND_BOUNDS_SQL,
        *on,
    )
    outbound = later.selectExpr(
        "account_id AS junction", "second", _OUTBOUND_BOUNDS_SQL, *aggregates, *on
    )
    return _aggregate_within_max_gap(
        negate_time_and_size(inbound), negate_time_and_size(outbound), aggregates, on
    )


def find_hops(
    earlier: DataFrame, later: DataFrame, tile_rows: int = 2_000
) -> DataFrame:
    """Return all (transaction_id, next_id) pairs of an `earlier` transfer and a successor in `later`."""
    period_sql = bucket_start_sql("second", MAX_GAP_SECONDS)
    inbound = earlier.selectExpr(
        "transaction_id", "counterparty_id AS junction", "second", _INBOUND_BOUNDS_SQL
    ).selectExpr(
        "*", f"explode(array({period_sql}, {period_sql} + {MAX_GAP_SECONDS})) AS period"
    )
    outbound = later.selectExpr(
        "transaction_id", "account_id AS junction", "second", _OUTBOUND_BOUNDS_SQL
    ).selectExpr(
        *_HOP_JOIN_KEY,
        f"{period_sql} AS period",
        "transaction_id AS next_id",
        "second AS next_second",
        "size AS next_size",
    )
    return (
        tiled_join(inbound, outbound, [*_HOP_JOIN_KEY, "period"], tile_rows)
        .filter(
            f"next_second - second BETWEEN 1 AND {MAX_GAP_SECONDS} AND next_size >= size"
        )
        .select("transaction_id", "next_id")
    )


def _aggregate_within_max_gap(
    points: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, str],
    on: Sequence[str],
) -> DataFrame:
    span_bounds = (
        "second + 1 AS first_second",
        f"second + {MAX_GAP_SECONDS} AS last_second",
    )
    spans = events.selectExpr("* EXCEPT (second)", *span_bounds)
    per_bound = aggregate_covering_spans(
        points, spans, [*_HOP_JOIN_KEY, *on], MAX_GAP_SECONDS, aggregates
    )
    agg_exprs = (
        F.expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    )
    return per_bound.groupBy("transaction_id").agg(*agg_exprs)


def _band_edges() -> list[int]:
    """Return band edges in cents. Each is the smallest amount too large to have the previous edge as a successor."""
    edges = [LARGE_TRANSFER_THRESHOLD * 100]
    while edges[-1] < _MAX_CENTS:
        edges.append(edges[-1] * 100 // MIN_FORWARDED_PERCENT + 1)
    return edges
