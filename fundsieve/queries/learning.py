"""Machine learning queries: alert scoring, peer group clustering and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.alert_ranking import train_outcome_model
from fundsieve.jobs.build import Build
from fundsieve.learning.anomalies import score_account_months
from fundsieve.learning.peer_groups import assign_peer_groups
from fundsieve.queries.context import AS_OF, initial_build, scratch_warehouse
from fundsieve.sources.tables import SourceTables
from fundsieve.sources.warehouse import Warehouse

# Alerts from the reporting year form the holdout set.
TRAINING_CUTOFF = date(AS_OF.year, 1, 1)


def alert_outcome_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on dispositions from before the reporting year, and predict each alert's confirmation probability.

    The model is saved to the warehouse at `warehouse_dir` (default: a scratch one) for `rank_open_alerts` to load.
    """
    warehouse = (
        Warehouse(spark, warehouse_dir) if warehouse_dir else scratch_warehouse(spark)
    )
    return train_outcome_model(
        Build(SourceTables(spark, data_dir), warehouse, AS_OF), TRAINING_CUTOFF
    )


def account_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four peer groups by their mix of channels and directions."""
    return assign_peer_groups(initial_build(spark, data_dir)["transactions_typed"])


def account_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account-month from its distance to the typical account-month."""
    return score_account_months(initial_build(spark, data_dir)["dated_transactions"])
