from datetime import date, datetime
from pathlib import Path

import pytest

from fundsieve.jobs.build import Build
from fundsieve.jobs.restatement import (
    merge_late_transactions,
    write_partitioned_by_month,
)
from fundsieve.plans.silver.transactions import flag_country_risk
from fundsieve.plans.silver.velocity import add_velocity
from fundsieve.queries.context import initial_build
from fundsieve.sources.tables import SourceTables, loaded_by_sql
from tests.agreement import assert_matches_sql
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset, make_transaction


@pytest.mark.parametrize(
    "limits",
    [{"busy_rows": 55}, {"busy_rows": 0}, {"busy_rows": 55, "max_broadcast": 1}],
    ids=["some busy", "all busy", "too many to broadcast"],
)
def test_skew_handling_preserves_velocity_metrics(
    spark, awkward_dir, awkward_sql, limits
):
    build = initial_build(spark, awkward_dir)
    enriched_df = flag_country_risk(
        add_velocity(build["dated_transactions"], **limits),
        build["high_risk_countries"],
    )
    assert_matches_sql("silver_transactions", enriched_df.toArrow(), awkward_sql)


def test_incremental_merges_match_full_rebuild(
    spark, warehouse, awkward_dir, awkward_sql
):
    first_cutoff = date(2026, 2, 20)
    second_cutoff = date(2026, 6, 25)
    Build(
        SourceTables(spark, awkward_dir, first_cutoff), warehouse, first_cutoff
    ).store("silver_transactions")
    transactions_df = initial_build(spark, awkward_dir)["transactions"]

    merge_late_transactions(
        warehouse,
        transactions_df.filter(
            f"NOT {loaded_by_sql(first_cutoff)} AND {loaded_by_sql(second_cutoff)}"
        ),
    )
    merge_late_transactions(
        warehouse, transactions_df.filter(f"NOT {loaded_by_sql(second_cutoff)}")
    )

    assert_matches_sql(
        "silver_transactions", warehouse["silver_transactions"].toArrow(), awkward_sql
    )


def test_late_arriving_rows_rewrite_only_affected_month_partitions(spark, tmp_path):
    existing_rows = [
        make_transaction(f"T{month}{day}", datetime(2026, month, day), 10)
        for month in (1, 2, 4, 5)
        for day in (10, 20)
    ]
    late_rows = [
        make_transaction("late", datetime(2026, 2, 25), 5),
        make_transaction("other", datetime(2026, 5, 9), 5, account="B"),
    ]
    build = initial_build(
        spark, write_tables(tmp_path, {"raw_transactions": existing_rows + late_rows})
    )
    is_late = "transaction_id IN ('late', 'other')"
    before_df = write_partitioned_by_month(
        build.warehouse, add_velocity(build["transactions"].filter(f"NOT {is_late}"))
    )

    recomputed_df = merge_late_transactions(
        build.warehouse, build["transactions"].filter(is_late)
    )

    after_df = build.warehouse["silver_transactions"]
    assert set(to_multiset(recomputed_df, "transaction_id")) == {
        ("late",),
        ("other",),
        ("T410",),
    }
    assert {
        Path(file).parent.name
        for file in set(before_df.inputFiles()) - set(after_df.inputFiles())
    } == {"part=202604"}
    assert to_multiset(after_df) == to_multiset(
        build["silver_transactions"], *after_df.columns
    )


def test_skew_handling_scans_source_only_once(spark, awkward_dir, capsys):
    add_velocity(
        initial_build(spark, awkward_dir)["dated_transactions"], busy_rows=55
    ).explain("formatted")
    assert capsys.readouterr().out.count("raw_transactions.parquet") == 1
