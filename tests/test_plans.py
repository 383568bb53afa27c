"""Test physical plan properties that only matter at scale, such as skew handling, pushdown and column pruning."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.plans.detection.rules import filter_in_scope
from fundsieve.plans.silver.velocity import add_velocity
from fundsieve.queries.catalog import QUERIES
from fundsieve.queries.context import initial_build
from fundsieve.sources.scratch import materialize
from tests.awkward_bank import write_tables
from tests.helpers import make_transaction, session_settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_skew_aware_join_with_aggregated_lookup_splits_hot_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id AS k")).count()
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(skew_aware_join(skewed_df, lookup_df, ["k"], "left"))
            < 0.15
        )


@pytest.mark.parametrize(
    "flood", ["spread over a year", "exact copies", "without a time"]
)
def test_velocity_splits_skewed_account_across_partitions(spark, tmp_path, flood):
    def make_timestamp(index: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(seconds=523 * index)

    make_skewed_row = {
        "spread over a year": lambda n: make_transaction(f"H{n}", make_timestamp(n), n),
        "exact copies": lambda n: make_transaction("H", make_timestamp(0), 1),
        "without a time": lambda n: make_transaction(f"H{n}", None, n),
    }[flood]
    rows = [
        *map(make_skewed_row, range(60_000)),
        *(
            make_transaction(f"T{n}", make_timestamp(n), n, account=f"A{n // 9}")
            for n in range(120_000)
        ),
    ]
    build = initial_build(spark, write_tables(tmp_path, {"raw_transactions": rows}))
    transactions_df = materialize(build["dated_transactions"].repartition(16), "test")

    with session_settings(spark, LARGE_DATA_CONF):
        assert largest_task_share(add_velocity(transactions_df)) < 0.15


def test_rule_thresholds_are_pushed_down_to_silver_scan(spark, sample_dir, capsys):
    build = initial_build(spark, sample_dir)
    silver_df = build.store("silver_transactions")["silver_transactions"]
    assert "GreaterThanOrEqual(amount_usd,2500.00)" in get_query_plan(
        filter_in_scope(silver_df, build.rules), capsys
    )


def test_rule_query_prunes_unused_columns(spark, sample_dir, capsys):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(QUERIES["ctr_threshold_hits"](spark, sample_dir), capsys),
    )
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == [
        "transaction_id",
        "account_id",
        "amount",
        "transaction_timestamp",
        "load_timestamp",
    ]


def test_alert_counts_skip_risk_scoring(spark, sample_dir, capsys):
    plan = get_query_plan(QUERIES["kpi_disposition_mix"](spark, sample_dir), capsys)
    assert "raw_transactions.parquet" not in plan and "raw_customer.parquet" not in plan
