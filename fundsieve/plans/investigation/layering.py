"""Layering detection: chains of large transfers that forward most of the amount at each hop."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.graphs import connected_components, follow_to_roots
from fundsieve.operators.joins import skew_aware_join
from fundsieve.plans.investigation.transfers import (
    MAX_GAP_SECONDS,
    internal_transfers,
    aggregate_predecessors,
)
from fundsieve.sources.scratch import iterate, materialize

_PARENT_UPDATE_SCHEMA = "transaction_id string, better_parent string"


def find_longest_chains(transactions: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Return each transfer that has a predecessor, with the length and origin of the longest chain ending at it.

    Uses policy iteration. Each transfer starts with its latest predecessor as its parent, and chain lengths are
    computed in a logarithmic number of passes. Transfers with multiple predecessors are then reassigned to a parent
    with a better chain until convergence. In densely connected groups of accounts, a time-ordered scan propagates
    improvements in one pass, so these also converge within a few iterations.
    """
    transfers = materialize(internal_transfers(transactions, raw_account), "transfers")
    candidates = transfers.selectExpr(
        "*", "1 AS predecessors", "struct(second, transaction_id) AS latest"
    )
    parents = aggregate_predecessors(
        transfers, candidates, {"predecessors": "sum", "latest": "max"}
    )
    initial = transfers.join(parents, "transaction_id", "left").selectExpr(
        *transfers.columns,
        "latest.transaction_id AS parent",
        "predecessors > 1 AS has_choice",
        "0 AS chain_length",
        "transaction_id AS origin",
    )
    chains = iterate(
        _update_chain_metrics(materialize(initial, "parents")),
        _reassign_parents,
        _has_converged,
        "chains",
    )
    return chains.where("chain_length > 1").selectExpr(
        "transaction_id",
        "account_id",
        "counterparty_id",
        "chain_length",
        "origin AS origin_transaction_id",
    )


def _update_chain_metrics(chains: DataFrame) -> DataFrame:
    """Recompute each chain's length and origin from the parent pointers, setting `has_changed` if either differs."""
    roots = follow_to_roots(
        chains.where("parent IS NOT NULL").selectExpr(
            "transaction_id AS node", "parent"
        )
    )
    length = F.expr("coalesce(hops, 0) + 1")
    origin = F.expr("coalesce(root, transaction_id)")
    has_changed = (length != F.col("chain_length")) | (origin != F.col("origin"))
    return (
        chains.join(roots, F.expr("transaction_id = node"), "left")
        .withColumns(
            {"chain_length": length, "origin": origin, "has_changed": has_changed}
        )
        .drop(*roots.columns)
    )


def _reassign_parents(chains: DataFrame) -> DataFrame:
    """Reassign each transfer to its best predecessor (longest chain, then lowest origin) if that improves its chain.

    Chains improve monotonically, so those unchanged since they were last evaluated can be skipped as candidates.
    """
    candidate_sql = (
        "struct(-chain_length - 1 AS rank, origin, -second, transaction_id) AS best"
    )
    candidates = chains.where("has_changed").selectExpr("*", candidate_sql)
    best_parents = aggregate_predecessors(
        chains.where("has_choice"), candidates, {"best": "min"}
    )
    is_better = "coalesce(best.rank < -chain_length OR (best.rank = -chain_length AND best.origin < origin), false)"
    updates = {
        "parent": F.expr(f"if({is_better}, best.transaction_id, parent)"),
        "has_changed": F.expr(is_better),
    }
    updates["reach"] = F.expr(f"if({is_better}, -best.rank, chain_length)")
    updates["reached_from"] = F.expr(f"if({is_better}, best.origin, origin)")
    updated = materialize(
        chains.join(best_parents, "transaction_id", "left")
        .withColumns(updates)
        .drop("best"),
        "parents",
    )
    improved = (
        updated
        if updated.where("has_changed").isEmpty()
        else _update_chain_metrics(_reassign_parents_in_batches(updated))
    )
    return improved.select(chains.columns)


def _reassign_parents_in_batches(chains: DataFrame) -> DataFrame:
    """Reassign parents in time order within each component of accounts connected by newly reassigned transfers.

    Each task scans a component one Arrow batch at a time. Cross-batch improvements are left to the next iteration.
    """

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def find_parent_updates(group: pd.DataFrame) -> pd.DataFrame:
        senders, receivers = np.split(
            pd.factorize(pd.concat([group.account_id, group.counterparty_id]))[0], 2
        )
        seconds, cents, min_cents = (
            group[name].to_numpy()
            for name in ("second", "cents", "least_cents_passed_on")
        )
        # Encode a single score that orders chains by length, then by origin.
        hop_weight = len(group)
        scores = (
            group.reach.to_numpy(np.int64) * hop_weight
            - pd.factorize(group.reached_from, sort=True)[0]
        )
        windows = zip(
            seconds.searchsorted(seconds - MAX_GAP_SECONDS),
            seconds.searchsorted(seconds),
            strict=True,
        )
        ids, parents = group.transaction_id.to_numpy(), {}
        for row, (start, end) in enumerate(windows):
            amount_in_range = (min_cents[start:end] <= cents[row]) & (
                cents[row] <= cents[start:end]
            )
            predecessors = start + np.flatnonzero(
                amount_in_range & (receivers[start:end] == senders[row])
            )
            if (
                len(predecessors)
                and scores[predecessors].max() + hop_weight > scores[row]
            ):
                parents[row] = predecessors[scores[predecessors].argmax()]
                scores[row] = scores[parents[row]] + hop_weight
        return pd.DataFrame(
            {
                "transaction_id": ids[list(parents)],
                "better_parent": ids[list(parents.values())],
            }
        )

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            find_parent_updates(group)
            for batch in batches
            for _, group in batch.groupby("component")
        )

    edges = chains.where("has_changed").selectExpr(
        "account_id AS node", "counterparty_id AS other"
    )
    accounts = edges.selectExpr("explode(array(node, other)) AS account_id").distinct()
    with_components = skew_aware_join(
        chains, connected_components(accounts, "account_id", edges), ["account_id"]
    )
    partitioned = with_components.repartitionByRange(
        "component", "second", "transaction_id"
    )
    updates = partitioned.sortWithinPartitions("component", "second").mapInPandas(
        process_batches, _PARENT_UPDATE_SCHEMA
    )
    updated = chains.join(updates, "transaction_id", "left").withColumn(
        "parent", F.coalesce("better_parent", "parent")
    )
    return materialize(updated, "parents")


def _has_converged(chains: DataFrame) -> bool:
    return not chains.selectExpr(
        "bool_or(has_changed) AND bool_or(has_choice)"
    ).first()[0]
