"""Streaming results must match batch results regardless of micro-batch boundaries or mid-batch failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fundsieve.jobs.build import Build
from fundsieve.jobs.live import create_streaming_job
from fundsieve.queries.context import AS_OF
from fundsieve.schemas import FEEDS
from fundsieve.sources.tables import SourceTables
from fundsieve.streaming import alerts, monitors
from fundsieve.streaming.replay import read_transaction_stream
from tests.helpers import to_multiset, make_transaction

TABLES = {
    "stream_threshold_alerts": alerts.THRESHOLD_ALERTS,
    "stream_structuring_alerts": alerts.STRUCTURING_ALERTS,
    "stream_rapid_movement_alerts": alerts.RAPID_MOVEMENT_ALERTS,
    "stream_account_velocity": monitors.ACCOUNT_VELOCITY,
    "stream_load_quality": monitors.LOAD_QUALITY,
}


@pytest.mark.parametrize(
    "table",
    [
        alerts.STRUCTURING_ALERTS,
        alerts.RAPID_MOVEMENT_ALERTS,
        monitors.ACCOUNT_VELOCITY,
    ],
)
def test_micro_batch_skips_unaffected_days_and_accounts(
    spark, warehouse, awkward_dir, tmp_path, table
):
    job = create_streaming_job(
        table, Build(SourceTables(spark, awkward_dir), warehouse, AS_OF)
    )
    input_dir = str(tmp_path / "inbox")

    def process_batch(*rows: tuple) -> dict[Path, list[str]]:
        spark.createDataFrame(rows, FEEDS["raw_transactions"].schema).write.mode(
            "append"
        ).parquet(input_dir)
        existing_files = set((tmp_path / "warehouse").rglob("*.parquet"))
        job(read_transaction_stream(spark, input_dir))
        new_files = set((tmp_path / "warehouse").rglob("*.parquet")) - existing_files
        return {
            file: pq.ParquetFile(file).read()["account_id"].to_pylist()
            for file in new_files
        }

    def make_suspicious_transactions(account: str, month: int) -> list[tuple]:
        flows = enumerate(
            [(12_000, "credit"), (11_000, "debit"), *[(9000, "debit")] * 3]
        )
        return [
            make_transaction(
                f"{account}{hour}", datetime(2026, month, 5, hour), *flow, account
            )
            for hour, flow in flows
        ]

    initial_output = process_batch(
        *make_suspicious_transactions("A", 1), *make_suspicious_transactions("B", 4)
    )
    unrelated_files = [
        file
        for file, accounts in initial_output.items()
        if set(accounts) == {"A"} and table not in file.parts
    ]
    for file in unrelated_files:
        file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    amount = 9500 if table == alerts.STRUCTURING_ALERTS else 11_500
    incremental_output = process_batch(
        make_transaction("B9", datetime(2026, 4, 5, 9), amount, account="B")
    )

    assert unrelated_files and {
        account for accounts in incremental_output.values() for account in accounts
    } == {"B"}
    assert (
        sum(
            len(accounts)
            for file, accounts in incremental_output.items()
            if table in file.parts
        )
        == 1
    )
    assert set(to_multiset(warehouse[table], "account_id")) == {("A",), ("B",)}
