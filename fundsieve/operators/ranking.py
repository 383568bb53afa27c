"""Rank and deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import disable_broadcast
from fundsieve.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, ordered by the SQL expression `order_by`.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `limit` rows per key,
    regardless of skew.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS _rank")
        .filter(f"_rank <= {limit}")
        .drop("_rank")
    )


def get_duplicate_rows(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows that `first_per_key` drops, including exact duplicates of the first row.

    Ranking every row would sort a hot key in a single task, so this selects the first rows and anti-joins on them.
    """
    df_with_ids = with_row_ids(df)
    first_row_ids = first_per_key(df_with_ids, keys, f"{order_by}, row_id").select(
        "row_id"
    )
    return df_with_ids.join(
        disable_broadcast(first_row_ids), "row_id", "left_anti"
    ).drop("row_id")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a `row_id` that distinguishes exact duplicates and is deterministic across scans and retries.

    The ID is the row's position in its Parquet file, so rows must not have been fanned out since they were read.
    DataFrames without file metadata are materialized to scratch space first.
    """

    def add_row_id(file_backed_df: DataFrame) -> DataFrame:
        metadata = file_backed_df.metadataColumn("_metadata")
        return file_backed_df.withColumn(
            "row_id", F.struct(F.xxhash64(metadata["file_path"]), metadata["row_index"])
        )

    try:
        return add_row_id(df)
    except AnalysisException:
        return add_row_id(materialize(df, "numbered-rows"))
