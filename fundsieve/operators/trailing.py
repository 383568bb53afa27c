"""Aggregate over a trailing time window without shuffling a key's entire history into one task.

Time is a bigint column named `second`, bucketed by the window length. Each window then covers the start
of its own bucket and the end of the previous one, so it can be computed from two running aggregates. This
costs one shuffle on (key, bucket) and a sort, whereas a sliding RANGE frame shuffles on the key alone and
recomputes the whole frame for every row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_start_sql(time_expr: str, bucket_seconds: str | int) -> str:
    """Build SQL that rounds `time_expr` down to the start of its bucket of length `bucket_seconds`."""
    return f"({time_expr}) - pmod({time_expr}, {bucket_seconds})"


def add_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: str | int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over the inclusive range from `window_seconds` before each row to the row itself.

    `sum_cols` maps each output column to the column to sum; nulls count as 0. `window_seconds` may be an
    expression that is constant per key; a negative value gives an empty window. Pre-aggregate `df` to one row per
    key and second, so that each window partition holds at most two rows per second of the window.
    """
    window_length = f"greatest({window_seconds} + 1, 0)"
    # Emit an entry event at each row's time and an exit event one window later, in the next bucket.
    events = df.selectExpr(
        "*",
        f"inline(array((second AS _at, true AS _enters), (second + {window_length} AS _at, false AS _enters)))",
    ).selectExpr(
        "*", f"{bucket_start_sql('_at', f'greatest({window_length}, 1)')} AS _bucket"
    )

    window_spec_prefix = f"PARTITION BY {', '.join(keys)}, _bucket ORDER BY _at, _enters ROWS BETWEEN UNBOUNDED PRECEDING"
    sum_exprs = [f"""if({window_length} = 0, 0,
               coalesce(sum(if(_enters, NULL, {value_col})) OVER ({window_spec_prefix} AND UNBOUNDED FOLLOWING), 0)
               + coalesce(sum(if(_enters, {value_col}, -{value_col})) OVER ({window_spec_prefix} AND CURRENT ROW), 0)
            ) AS {output_col}""" for output_col, value_col in sum_cols.items()]
    return (
        events.selectExpr("*", *sum_exprs)
        .filter("_enters")
        .drop("_at", "_enters", "_bucket")
    )


def add_preceding_min(
    probes: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    window_seconds: str | int,
    value_col: str,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add the minimum `value_col` for each probe's key, from `window_seconds` to one second before the probe.

    The result is null if the window has no values. `window_seconds` must be positive; if it is an expression, it
    may reference only the keys. Long windows produce large buckets. Set `slice_seconds` to split them into slices
    of that length, which are sorted independently at the cost of one extra aggregation.
    """
    # Each value's validity interval has two parts: from its start time to the end of that bucket, and from the
    # start of the bucket containing its end time up to that end time.
    boundary_events = values_df.selectExpr(
        *keys,
        f"stack(2, second + 1, {value_col}, NULL, second + {window_seconds}, NULL, {value_col}) AS (second, _opens, _closes)",
    )
    events = (
        probes.selectExpr("*", "true AS _is_probe")
        .unionByName(boundary_events, allowMissingColumns=True)
        .selectExpr("*", f"{bucket_start_sql('second', window_seconds)} AS _bucket")
    )
    partition_keys = [*keys, "_bucket"]
    if slice_seconds:
        events = _split_into_slices(events, partition_keys, slice_seconds)
        partition_keys = [*partition_keys, "_slice"]
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY second"
    min_expr = f"least(min(_opens) OVER ({window_spec} ASC), min(_closes) OVER ({window_spec} DESC))"
    return (
        events.selectExpr("*", f"{min_expr} AS {value_col}")
        .filter("_is_probe")
        .selectExpr(*probes.columns, value_col)
    )


def _split_into_slices(
    events: DataFrame, bucket_keys: Sequence[str], slice_seconds: int
) -> DataFrame:
    """Add `_slice`, plus slice boundary events that carry the minimums from the bucket's earlier and later slices."""
    sliced = events.selectExpr(
        "*", f"{bucket_start_sql('second', slice_seconds)} AS _slice"
    )
    slice_mins = sliced.groupBy(*bucket_keys, "_slice").agg(
        F.min("_opens").alias("_opens"), F.min("_closes").alias("_closes")
    )
    window_spec = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY _slice"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_mins = slice_mins.selectExpr(
        "*",
        f"min(_opens) OVER ({window_spec} ASC {preceding_frame}) AS _before",
        f"min(_closes) OVER ({window_spec} DESC {preceding_frame}) AS _after",
    )
    boundaries_expr = f"stack(2, _slice, _before, NULL, _slice + {slice_seconds - 1}, NULL, _after) AS (second, _opens, _closes)"
    return sliced.unionByName(
        running_mins.selectExpr(*bucket_keys, "_slice", boundaries_expr),
        allowMissingColumns=True,
    )
