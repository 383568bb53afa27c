"""Jaro-Winkler similarity, which has no Spark built-in."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Winkler prefix bonus: each character of the common prefix, up to four, adds 0.1 * (1 - jaro).
PREFIX_LENGTH = 4
PREFIX_WEIGHT = 0.1


def jaro_winkler(left_column: str, right_column: str) -> Column:
    """Compute the Jaro-Winkler similarity of two non-null string columns, from 0 to 1.

    This runs as a pandas UDF over Arrow batches, so filter the candidate pairs first.
    """

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def score_pair(left: str, right: str) -> float:
        match_window = max(max(len(left), len(right)) // 2 - 1, 0)
        search_start_by_char: dict[str, int] = {}
        matched_indices = []
        for position, char in enumerate(left):
            match_index = right.find(
                char,
                max(position - match_window, search_start_by_char.get(char, 0)),
                position + match_window + 1,
            )
            if match_index >= 0:
                search_start_by_char[char] = match_index + 1
                matched_indices.append(match_index)
        matches = len(matched_indices)
        if not matches:
            return 0.0
        transpositions = (
            sum(
                right[i] != right[j]
                for i, j in zip(matched_indices, sorted(matched_indices), strict=True)
            )
            // 2
        )
        jaro = (
            matches / len(left)
            + matches / len(right)
            + (matches - transpositions) / matches
        ) / 3
        max_prefix_len = min(PREFIX_LENGTH, len(left), len(right))
        prefix_len = next(
            (i for i in range(max_prefix_len) if left[i] != right[i]), max_prefix_len
        )
        return jaro + prefix_len * PREFIX_WEIGHT * (1 - jaro)

    @F.pandas_udf(DoubleType())
    def jaro_winkler_udf(left_values: pd.Series, right_values: pd.Series) -> pd.Series:
        return pd.Series(map(score_pair, left_values, right_values), dtype="float64")

    # Mark the UDF nondeterministic, or Spark evaluates it twice: once in the filter and once in the projection.
    return jaro_winkler_udf.asNondeterministic()(left_column, right_column)
