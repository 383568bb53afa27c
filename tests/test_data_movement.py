"""Test what the jobs shuffle, write and broadcast, and that reducing data movement leaves results unchanged."""

import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from fundsieve.functions import standardize
from fundsieve.jobs.restatement import (
    merge_late_transactions,
    write_partitioned_by_month,
)
from fundsieve.operators.packing import with_packed_strings
from fundsieve.plans.silver.velocity import add_velocity
from fundsieve.plans.star import kpis
from fundsieve.plans.star.exclusions import orphan_transactions
from fundsieve.plans.star.facts import (
    build_transaction_facts_bulk,
    build_transaction_facts,
    find_merge_candidates,
)
from fundsieve.queries.context import initial_build
from fundsieve.sources.scratch import materialize
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset, make_transaction


def exchanges(df: DataFrame, column: str, capsys, node_type: str = "Exchange") -> int:
    """Count the `node_type` nodes (shuffles by default) in the physical plan whose input includes `column`."""
    df.explain("formatted")
    inputs = re.findall(rf"\) {node_type}\nInput.*", capsys.readouterr().out)
    return sum(f"{column}#" in columns for columns in inputs)


def test_month_partitioned_writes_do_not_shuffle_rows(spark, tmp_path, capsys):
    rows = [
        make_transaction(f"T{day}", datetime(2026, 2, day), 10)
        for day in (1, 10, 11, 25)
    ]
    build = initial_build(spark, write_tables(tmp_path, {"raw_transactions": rows}))
    initial_df = materialize(
        add_velocity(build["transactions"].filter("transaction_id != 'T10'")), "test"
    )

    with patch.object(
        build.warehouse, "_commit", wraps=build.warehouse._commit
    ) as commit_spy:
        write_partitioned_by_month(build.warehouse, initial_df)
        merge_late_transactions(
            build.warehouse, build["transactions"].filter("transaction_id = 'T10'")
        )

    assert [
        exchanges(call.args[2], "transaction_id", capsys)
        for call in commit_spy.call_args_list
    ] == [0, 0]
    assert to_multiset(build.warehouse["silver_transactions"]) == to_multiset(
        build["silver_transactions"], *initial_df.columns
    )


def test_velocity_does_not_shuffle_sort_keys(spark, awkward_dir, capsys):
    enriched = add_velocity(initial_build(spark, awkward_dir)["dated_transactions"])
    assert [
        exchanges(enriched, name, capsys)
        for name in ("account_id", "account_hash", "second")
    ] == [1, 0, 0]


def test_packed_strings_round_trip_losslessly(spark, capsys):
    # Synthetic values that include the packing format's control characters and deliberately invalid UTF-8.
    values = [
        None,
        b"",
        b"plain",
        "Zoë".encode(),
        b"\x1e",
        b"a\x1eb",
        b"\x1f",
        b"a\x1fb",
        b"\xff\xc3",
    ]
    binary_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a BINARY, b BINARY"
    )
    string_df = binary_df.selectExpr("string(a) AS a", "string(b) AS b")
    shuffled_df = with_packed_strings(
        string_df, ["a", "b"], lambda packed_df: packed_df.repartition(2)
    )
    assert exchanges(shuffled_df, "a", capsys) == 0
    assert to_multiset(shuffled_df.selectExpr("hex(a)", "hex(b)")) == to_multiset(
        binary_df.selectExpr("hex(a)", "hex(b)")
    )


def test_incremental_run_merges_only_new_ids_and_changed_flags(spark):
    def make_ids_df(*values: str) -> DataFrame:
        return spark.createDataFrame(
            [(value,) for value in values], "transaction_id STRING"
        )

    facts = [
        ("quiet", False, False),
        ("still", True, True),
        ("cleared", True, False),
        ("raised", False, False),
    ]
    existing_facts = spark.createDataFrame(
        facts, ["transaction_key", "structuring_flag", "rapid_movement_flag"]
    )
    transactions = make_ids_df("quiet", "still", "cleared", "raised", "new", "new")

    stale_facts, candidates = find_merge_candidates(
        existing_facts,
        transactions,
        make_ids_df("still"),
        make_ids_df("still", "raised", "raised"),
    )

    assert to_multiset(stale_facts) == {
        ("cleared", True, False): 1,
        ("raised", False, False): 1,
    }
    assert to_multiset(candidates) == {("cleared",): 1, ("raised",): 1, ("new",): 2}


def test_orphan_log_avoids_joining_full_rows_to_all_accounts(spark, awkward_dir):
    build = initial_build(spark, awkward_dir)
    transactions = build["transactions"]
    accounts = materialize(build["dim_account"], "test")
    orphans = orphan_transactions(transactions, accounts, build.run_time)
    assert not set(accounts.inputFiles()) & set(orphans.inputFiles())
    expected = to_multiset(
        transactions.join(accounts, "account_id", "left_anti"),
        "transaction_id",
        "account_id",
    )
    assert expected and to_multiset(orphans, "transaction_id", "account_id") == expected


def test_warehouse_and_scratch_tables_are_compressed_with_zstd(spark, warehouse):
    df = spark.range(10)
    tables = warehouse.replace("plain", df), warehouse.replace(
        "filed", df, partition_by="id % 2"
    )
    files = [
        file
        for table in (*tables, materialize(df, "test"))
        for file in table.inputFiles()
    ]
    assert {file.split(".")[-2] for file in files} == {"zstd"}


def test_bulk_fact_build_matches_standard_build(spark, awkward_dir):
    build = initial_build(spark, awkward_dir)
    transactions, *hits = build.store(
        "transactions", "structuring_hits", "rapid_movement_hits"
    ).values()
    assert not any(table.isEmpty() for table in (build["repeated_ids"], *hits))
    bulk_facts = build_transaction_facts_bulk(
        transactions, build["repeated_ids"], build, *hits
    )
    assert to_multiset(bulk_facts) == to_multiset(
        build_transaction_facts(transactions, build, *hits)
    )


def test_common_country_spellings_skip_regex(spark):
    df = spark.createDataFrame(
        [(" GERMANY ",), ("north korea",), ("Uae",)], "country STRING"
    )
    # Patch in an invalid regex so that any row that evaluates it raises an error.
    with patch.object(standardize, "_WORD_END", "("):
        countries = df.select(standardize.standard_country("country").alias("country"))
    assert to_multiset(countries) == {("Germany",): 1, ("North Korea",): 1, ("Uae",): 1}


def test_account_level_views_do_not_broadcast_accounts_or_customers(
    spark, awkward_dir, capsys
):
    gold = initial_build(spark, awkward_dir).store(
        "dim_account", "dim_customer", "fact_transactions", "fact_alerts"
    )
    for view in (
        kpis.segment_concentration,
        kpis.account_alert_rate,
        kpis.account_structuring_flag,
    ):
        assert exchanges(view(gold), "_key", capsys, "BroadcastExchange") == 0
