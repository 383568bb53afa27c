"""Aggregate over a range join on time and size without materializing the joined pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join


def aggregate_covering_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    max_span_seconds: int,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """For each point, aggregate the spans with the same key that cover it.

    A span has the columns `first_second`, `last_second` and `size`, and lasts at most `max_span_seconds`.
    It covers a point whose `second` is within that inclusive range and whose `size` is at least the span's.
    `aggregates` maps additional span columns to 'sum', 'min' or 'max'. Points must be distinct.
    The result has the point columns and the aggregates; points with no covering span are dropped.

    A direct join would produce spans x points rows for a hot key. Instead, each span is split into aligned blocks
    of 1, 2, 4, ... seconds, as in a segment tree, and each point is assigned to its enclosing block at every level.
    A point thus matches each span containing its time exactly once, and a running aggregate ordered by size applies
    the size condition. Rows grow by a factor of about log2(max_span_seconds), and hot keys are spread across blocks.
    """
    num_levels = max(max_span_seconds, 1).bit_length()
    levels_expr = f"explode(sequence(0, {num_levels - 1})) AS _scale"
    block_keys = [*keys, "_scale", "_block"]
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]

    # Before splitting, prune spans with no nearby point and pre-aggregate identical spans.
    period_expr = f"shiftright(second, {num_levels})"
    candidate_periods = points.selectExpr(
        *keys, f"explode(array({period_expr}, {period_expr} - 1)) AS _period"
    ).distinct()
    spans_with_period = spans.selectExpr(
        "*", f"shiftright(first_second, {num_levels}) AS _period"
    )
    candidate_spans = (
        skew_aware_join(spans_with_period, candidate_periods, candidate_periods.columns)
        .groupBy(*keys, "first_second", "last_second", "size")
        .agg(*agg_exprs)
    )

    # Of the blocks fully inside a span, keep only an unpaired one at either end; parent blocks cover the rest.
    span_blocks = (
        candidate_spans.selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "-shiftright(-first_second, _scale) AS _low",
            "shiftright(last_second + 1, _scale) AS _high",
        )
        .filter("_low < _high")
        .selectExpr("*", "stack(2, _low, _low, _high - 1, _high) AS (_block, _edge)")
        .filter("_edge & 1 = 1")
        .groupBy(*block_keys, "size")
        .agg(*agg_exprs)
    )
    point_blocks = points.selectExpr("*", levels_expr).selectExpr(
        "*", "shiftright(second, _scale) AS _block", "true AS _is_point"
    )

    window_spec = f"PARTITION BY {', '.join(block_keys)} ORDER BY size"
    running_aggs = [
        f"{function}({name}) OVER ({window_spec}) AS {name}"
        for name, function in aggregates.items()
    ]
    is_covered = " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    return (
        point_blocks.unionByName(span_blocks, allowMissingColumns=True)
        .selectExpr(*points.columns, "_is_point", *running_aggs)
        .filter(f"_is_point AND ({is_covered})")
        .groupBy(*points.columns)
        .agg(*agg_exprs)
    )
