"""Reporting dates and scratch warehouse helpers shared by the built-in queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.build import Build
from fundsieve.operators.merge import Scd2Policy
from fundsieve.plans.star.dimensions import RATING_HISTORY
from fundsieve.sources.scratch import scratch_folder
from fundsieve.sources.tables import SourceTables
from fundsieve.sources.warehouse import Warehouse

# The reporting date, plus the two preceding quarter ends used to replay earlier runs.
AS_OF = date(2026, 6, 30)
ONE_QUARTER_AGO = date(2026, 3, 31)
TWO_QUARTERS_AGO = date(2025, 12, 31)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def initial_build(spark: SparkSession, data_dir: str) -> Build:
    """Create a build that loads all source rows into an empty warehouse."""
    return Build(SourceTables(spark, data_dir), scratch_warehouse(spark), AS_OF)


def stored_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Write one table of an initial build and read it back."""
    return initial_build(spark, data_dir).store(table_name)[table_name]


def incremental_builds(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (ONE_QUARTER_AGO,),
    customer_history: Scd2Policy = RATING_HISTORY,
) -> list[Build]:
    """Create builds sharing a warehouse: one per cutoff date on the rows loaded by then, and a last on all rows."""
    warehouse = scratch_warehouse(spark)
    return [
        Build(
            SourceTables(spark, data_dir, cutoff),
            warehouse,
            cutoff or AS_OF,
            customer_history=customer_history,
        )
        for cutoff in (*cutoff_dates, None)
    ]
