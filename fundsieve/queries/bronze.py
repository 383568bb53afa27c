"""Queries that ingest the backlog of CSV extracts into bronze."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.queries.context import scratch_warehouse
from fundsieve.sources.backlog import deliver_backlog
from fundsieve.sources.scratch import scratch_folder
from fundsieve.sources.tables import SourceTables
from fundsieve.sources.warehouse import Warehouse
from fundsieve.streaming.ingest import load_bronze


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver and load all feeds twice, and return accepted and rejected counts per file. The load is idempotent."""
    return _load_warehouse(SourceTables(spark, data_dir)["landed_lines"], times=2)[
        "loaded_files"
    ]


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted raw records of the transaction feed, each with its source file."""
    lines = SourceTables(spark, data_dir)["landed_lines"]
    return _load_warehouse(lines.filter("startswith(file_path, 'raw_transactions/')"))[
        "raw_transactions"
    ]


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records, each with its source file and rejection reason."""
    return _load_warehouse(SourceTables(spark, data_dir)["landed_lines"])[
        "rejected_lines"
    ]


def _load_warehouse(landed_lines: DataFrame, times: int = 1) -> Warehouse:
    spark = landed_lines.sparkSession
    landing_dir = scratch_folder(spark, "landing")
    warehouse = scratch_warehouse(spark)
    for _ in range(times):
        deliver_backlog(landed_lines, landing_dir)
        load_bronze(warehouse, landing_dir)
    return warehouse
