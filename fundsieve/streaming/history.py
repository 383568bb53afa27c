"""Streaming event history, partitioned by event day so that each micro-batch reads only the partitions it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.times import SECONDS_PER_DAY
from fundsieve.operators.trailing import bucket_start_sql
from fundsieve.sources.warehouse import Label, Warehouse


def append_history(
    warehouse: Warehouse, table: str, events: DataFrame, write_id: Label
) -> None:
    """Append events, range-partitioning by `second` and `account_id` to balance the write across cores."""
    num_partitions = warehouse.spark.sparkContext.defaultParallelism
    repartitioned_df = events.repartitionByRange(num_partitions, "second", "account_id")
    warehouse.append_partitioned(
        table, repartitioned_df, _epoch_day_sql("second"), write_id
    )


def read_history(warehouse: Warehouse, table: str, time_ranges: DataFrame) -> DataFrame:
    """Read the day partitions that overlap any (first_second, last_second) range in `time_ranges`."""
    day_ranges = (
        time_ranges.groupBy(F.expr(_epoch_day_sql("first_second")))
        .agg(F.expr(f"max({_epoch_day_sql('last_second')})"))
        .collect()
    )
    partitions = warehouse.version(table).partitions
    return warehouse.get(
        table,
        [
            day
            for day in partitions
            if any(start <= int(day) <= end for start, end in day_ranges)
        ],
    )


def filter_to_batch_range(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the batch's min/max range of `column`, enabling data skipping via Parquet statistics."""
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    return existing_df.filter(F.col(column).between(min_value, max_value))


def _epoch_day_sql(epoch_second_sql: str) -> str:
    return (
        f"({bucket_start_sql(epoch_second_sql, SECONDS_PER_DAY)}) div {SECONDS_PER_DAY}"
    )
