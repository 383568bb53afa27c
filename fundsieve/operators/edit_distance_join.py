"""Exact edit distance join using the partition-based Pass-Join method of Li, Deng, Wang and Feng (PVLDB 2011)."""

from pyspark.sql import DataFrame


def join_within_edit_distance(
    texts: DataFrame, text_col: str, targets: DataFrame, target_col: str, max_edits: int
) -> DataFrame:
    """Return all distinct row pairs where `text_col` and `target_col` are within edit distance `max_edits`.

    The result has the columns of both sides and `edit_distance`.

    Each target is split into `max_edits + 1` segments. By the pigeonhole principle, at least one segment is unedited
    and near its original position. Each text therefore probes the segment index with a fixed number of substrings
    (19 for two edits), and the full edit distance is computed only for candidate pairs that share a segment.
    """
    num_segments = max_edits + 1
    start, end = (
        f"_length * {boundary} div {num_segments}"
        for boundary in ("_segment", "(_segment + 1)")
    )
    segment_index = targets.selectExpr(
        "*",
        f"length({target_col}) AS _length",
        f"explode(sequence(0, {max_edits})) AS _segment",
    ).selectExpr("*", f"substr({target_col}, {start} + 1, {end} - {start}) AS _piece")

    # Limit the shifts to probe: some unedited segment has no more edits than segments on each side of it.
    lookups = ", ".join(
        f"({length_diff} AS _growth, {segment} AS _segment, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    probes = (
        texts.selectExpr("*", f"inline(array({lookups}))")
        .selectExpr("*", f"length({text_col}) - _growth AS _length")
        .selectExpr(
            "*", f"substr({text_col}, {start} + _shift + 1, {end} - {start}) AS _piece"
        )
    )
    return (
        probes.join(segment_index, ["_length", "_segment", "_piece"])
        .selectExpr(
            *texts.columns,
            *targets.columns,
            f"levenshtein({text_col}, {target_col}, {max_edits}) AS edit_distance",
        )
        .filter("edit_distance >= 0")
        .distinct()
    )
