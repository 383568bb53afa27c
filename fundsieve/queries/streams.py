"""Queries that replay historical data through the streaming jobs in batches, restarting the jobs between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.jobs.live import create_streaming_job
from fundsieve.queries.context import initial_build
from fundsieve.streaming import alerts, monitors
from fundsieve.streaming.ingest import ingest_transactions
from fundsieve.streaming.replay import replay_files, replay_loads

# No streaming job reads these columns, so a replay does not need to copy them.
_UNUSED_COLUMNS = (
    "counterparty_id",
    "counterparty_name",
    "currency",
    "channel",
    "source_system",
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they land, and aggregate the typed rows by file and channel."""
    build = initial_build(spark, data_dir)
    lines = build["landed_lines"].filter("startswith(file_path, 'raw_transactions/')")
    replay_files(
        lines, lambda landing_dir: ingest_transactions(build.warehouse, landing_dir)
    )
    return (
        build.warehouse["transactions_typed"]
        .groupBy("file_path", "channel")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(amount_usd) AS amount_total"),
            F.expr(
                "count_if(is_amount_unparseable OR is_txn_timestamp_unparseable) AS unparseable_rows"
            ),
        )
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reporting-threshold and high-risk-country alerts, with the owner's base risk score."""
    return _replay_and_read_table(spark, data_dir, alerts.THRESHOLD_ALERTS)


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incrementally updated structuring alerts, with the load time at which each became detectable."""
    return _replay_and_read_table(spark, data_dir, alerts.STRUCTURING_ALERTS)


def stream_rapid_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per rapid outflow, raised once both the debit and a matching credit have arrived."""
    return _replay_and_read_table(spark, data_dir, alerts.RAPID_MOVEMENT_ALERTS)


def stream_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest rolling seven-day sum and count, updated per micro-batch."""
    return _replay_and_read_table(spark, data_dir, monitors.ACCOUNT_VELOCITY)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each daily transaction load, updated per micro-batch."""
    return _replay_and_read_table(spark, data_dir, monitors.LOAD_QUALITY)


def _replay_and_read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    build = initial_build(spark, data_dir)
    replay_loads(
        build["raw_transactions"].drop(*_UNUSED_COLUMNS),
        create_streaming_job(table, build),
    )
    return build.warehouse[table]
