"""End-to-end nightly batch tests, with a SQL reference over the bronze tables plus accepted backlog records."""

from datetime import date
from pathlib import Path

import pytest

from fundsieve.cli import main
from fundsieve.plans.star import kpis
from fundsieve.schemas import FEEDS
from fundsieve.sources.warehouse import Warehouse
from tests.agreement import DuckDbTables
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def enlarged_sql(awkward_dir) -> DuckDbTables:
    tables = DuckDbTables(awkward_dir)
    tables.connection.register("records", tables.result("landed_records"))
    for feed, source in FEEDS.items():
        fields = ", ".join(
            f"fields[{index}]" for index, _ in enumerate(source.columns, 1)
        )
        tables.connection.execute(f"""
            CREATE TABLE all_{feed} AS FROM {feed};
            INSERT INTO all_{feed} SELECT {fields} FROM records WHERE feed = '{feed}' AND is_record AND reason IS NULL;
            CREATE OR REPLACE VIEW {feed} AS FROM all_{feed}""")
    return tables


def test_cli_builds_kpis_and_alert_priorities_from_csv_files(
    spark, tmp_path: Path, capsys
):
    # One synthetic record per feed.
    records = {
        "raw_customer": "C1,Kim Vale,1980-01-01,N/A,England,Baker,no,High,,,desk,2026-06-01 01:00:00",
        "raw_account": "A1,C1,checking,2020-01-01,active,core,2026-06-01 01:00:00",
        "raw_transactions": "T1,A1,P1,Shop,usa,12000,USD,wire,debit,2026-05-31 10:00:00,core,2026-06-01 01:00:00",
        "raw_rule": 'R1,Report limit,ctr_threshold,"{""min_amt"": 10000}",2026-01-01',
        "raw_watchlist": "W1,Oren Vail,individual,Iran,Arms,2020-01-01",
    }
    for feed, record in records.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "night.csv").write_text(
            f"{','.join(FEEDS[feed].columns)}\n{record}\n"
        )
    common_args = ["--warehouse", str(tmp_path / "out"), "--as-of", "2026-06-30"]

    main(
        [
            "nightly",
            "--landing",
            str(tmp_path / "in"),
            "--database",
            "monitoring",
            *common_args,
        ]
    )
    for command in ("kpis", "train", "rank"):
        main([command, *common_args])

    alerts_df = spark.newSession().table("monitoring.fact_alerts")
    assert to_multiset(
        Warehouse(spark, str(tmp_path / "out"))["alert_priorities"], "transaction_id"
    ) == {("T1",): 1}
    assert to_multiset(
        alerts_df, "transaction_id", "date_key", "risk_score", "disposition"
    ) == {("T1", 20260531, 23, None): 1}
    assert "Report limit" in capsys.readouterr().out
