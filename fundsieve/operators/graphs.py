"""Iterative graph algorithms. Iterations are checkpointed to scratch space, so executor loss costs one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.sources.scratch import iterate


def build_group_edges(members: DataFrame) -> DataFrame:
    """Build one edge from each `node` to the minimum node of its `group`, avoiding an edge for every pair."""
    hubs = members.groupBy("group").agg(
        F.expr("min(node) AS other"), F.expr("max(node) AS last")
    )
    return skew_aware_join(members, hubs.filter("other < last"), ["group"]).select(
        "node", "other"
    )


def connected_components(
    nodes: DataFrame, id_col: str, input_edges: DataFrame
) -> DataFrame:
    """Add `component`: the minimum `id_col` value reachable from each row via the (node, other) `input_edges`.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every component is a
    star centred on its minimum node. The iteration count is roughly logarithmic in the longest path length,
    the edge count never grows, and no step collects all of a node's neighbours in one task.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = iterate(
        edges.distinct(),
        lambda df: _small_star(_large_star(df)),
        _is_star_forest,
        "links",
    )
    labelled = nodes.join(edges.selectExpr(f"high AS {id_col}", "low"), id_col, "left")
    return labelled.selectExpr(*nodes.columns, f"coalesce(low, {id_col}) AS component")


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and the depth in `hops` of each `node` in a forest of (node, parent) rows.

    Uses pointer jumping: each iteration doubles the distance covered, so a path of n nodes takes log2(n) iterations.
    """

    def jump_pointers(ancestors: DataFrame) -> DataFrame:
        next_ancestors = ancestors.selectExpr(
            "node AS root", "root AS further_root", "hops AS further_hops"
        )
        return ancestors.join(next_ancestors, "root", "left").selectExpr(
            "node",
            "coalesce(further_root, root) AS root",
            "hops + coalesce(further_hops, 0) AS hops",
            "further_root IS NOT NULL AS has_moved",
        )

    initial_df = parents.selectExpr(
        "node", "parent AS root", "1 AS hops", "true AS has_moved"
    )
    return iterate(
        initial_df,
        jump_pointers,
        lambda df: df.filter("has_moved").isEmpty(),
        "ancestors",
    ).drop("has_moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.expr("high AS low")).agg(
        F.expr("min(low) AS least")
    )
    return (
        skew_aware_join(edges, min_neighbours, ["low"], "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS least"))
    return (
        skew_aware_join(edges, min_neighbours, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
