"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.sources.scratch import scratch_folder, short_lived_scratch

INPUT_STRUCT = "given"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may hold megabytes of packed data, so the Parquet writer must check its buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def nest_input_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns under `INPUT_STRUCT` to avoid name collisions, and add `extra_columns`."""
    return df.select(
        F.struct("*").alias(INPUT_STRUCT),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def restore_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unnest the input columns and append `result_columns`, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema[INPUT_STRUCT].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col(INPUT_STRUCT)[name].alias(name) for name in input_columns),
        *result_columns
    )


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in shared scratch storage and clean up the resulting shuffle files."""
    return _write(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves one result DataFrame. All other data stored in the block is deleted on exit."""
    path = scratch_folder(spark, purpose)
    with short_lived_scratch(spark):
        yield lambda df: _write(df, path)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing `key`, so the sample is deterministic across runs and retries."""
    normalized_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / (1 << 53)
    fraction = 1.2 * max_rows / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )


def bucket_offsets(df: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """Sum `amount` per key and `bucket` as `bucket_total`, with the per-key exclusive prefix sum as `bucket_offset`."""
    totals_df = df.groupBy(*keys, "bucket").agg(F.sum(amount).alias("bucket_total"))
    running_total = F.sum("bucket_total").over(
        Window.partitionBy(*keys).orderBy("bucket")
    )
    return totals_df.withColumn("bucket_offset", running_total - F.col("bucket_total"))


def add_row_number_by_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per key, ordered by `bucket` and `order_by`. Tasks sort buckets, not whole keys."""
    local_index = (
        F.row_number().over(Window.partitionBy(*keys, "bucket").orderBy(*order_by)) - 1
    )
    joined = skew_aware_join(
        df.withColumn(name, local_index),
        bucket_offsets(df, keys, F.lit(1)),
        [*keys, "bucket"],
    )
    return joined.withColumn(name, F.col(name) + F.col("bucket_offset")).drop(
        "bucket", "bucket_total", "bucket_offset"
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
