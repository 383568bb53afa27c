"""Round-trip detection: chains of transfers that return funds to the originating account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.plans.investigation.transfers import (
    find_hops,
    internal_transfers,
    aggregate_predecessors,
    aggregate_successors,
)
from fundsieve.sources.scratch import iterate, materialize


def round_trips(transactions: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Find transfers that start a round trip, each with its earliest return and the minimum hop count to reach it.

    The search runs backward from candidate returns, one hop per iteration, tracking each intermediate transfer's
    best path to every reachable originating (`home`) account. The first transfer of a chain is left out of the
    pairwise join: it only needs the path to its own account, which is an aggregate over its successors.
    """
    transfers = materialize(internal_transfers(transactions, raw_account), "transfers")
    transfers = materialize(_flag_linked_transfers(transfers), "chained-transfers")
    first_legs = transfers.filter("is_followed").withColumn("home", F.col("account_id"))
    origins = first_legs.groupBy("home").agg(
        F.expr("min(second) AS first_sent"), F.expr("max(cents) AS most_sent")
    )
    return_leg_sql = (
        "struct(transaction_timestamp, transaction_id, amount_usd) AS ending"
    )
    returns = (
        skew_aware_join(
            transfers.filter("follows").withColumn("home", F.col("counterparty_id")),
            origins,
            ["home"],
        )
        .filter("second > first_sent AND cents <= most_sent")
        .selectExpr(
            "transaction_id",
            "home",
            f"struct({return_leg_sql}, 1 AS hops) AS way",
            "true AS is_news",
        )
    )
    returns = materialize(returns, "returns")
    inner_legs = transfers.filter("follows AND is_followed")
    last_legs = transfers.filter("NOT is_followed").join(
        returns, "transaction_id", "left_semi"
    )
    inner_hops = materialize(
        find_hops(inner_legs, inner_legs.unionByName(last_legs)), "hops"
    )

    paths = iterate(
        returns,
        lambda current: _propagate_paths_backward(current, inner_hops),
        _has_converged,
        "ways-home",
    )
    best_paths = aggregate_successors(
        first_legs, transfers.join(paths, "transaction_id"), {"way": "min"}, on=["home"]
    )
    return first_legs.join(best_paths, "transaction_id").selectExpr(
        "transaction_id",
        "account_id",
        "transaction_timestamp AS sent_at",
        "amount_usd AS sent_amount",
        "way.ending.transaction_id AS return_transaction_id",
        "way.ending.transaction_timestamp AS returned_at",
        "way.ending.amount_usd AS returned_amount",
        "way.hops + 1 AS hop_count",
    )


def _flag_linked_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers that are in a chain, flagging those with a predecessor (`follows`) or successor (`is_followed`)."""
    following = aggregate_predecessors(
        transfers, transfers.withColumn("follows", F.lit(True)), {"follows": "max"}
    )
    followed = aggregate_successors(
        transfers,
        transfers.withColumn("is_followed", F.lit(True)),
        {"is_followed": "max"},
    )
    return transfers.join(
        following.join(followed, "transaction_id", "full").fillna(False),
        "transaction_id",
    )


def _propagate_paths_backward(ways: DataFrame, inner_hops: DataFrame) -> DataFrame:
    """Extend newly found paths one hop backward, keeping the best path per transfer and originating account."""
    frontier = ways.filter("is_news").withColumnRenamed("transaction_id", "next_id")
    candidates = inner_hops.join(frontier, "next_id").selectExpr(
        "transaction_id",
        "home",
        "struct(way.ending, way.hops + 1 AS hops) AS way",
        "true AS is_news",
    )
    return (
        candidates.unionByName(ways.withColumn("is_news", F.lit(False)))
        .groupBy("transaction_id", "home")
        .agg(F.expr("min(struct(way, is_news)) AS best"))
        .select("transaction_id", "home", "best.*")
    )


def _has_converged(ways: DataFrame) -> bool:
    return ways.filter("is_news").isEmpty()
