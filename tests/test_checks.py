from collections import Counter
from unittest.mock import patch

from fundsieve.jobs import recipes
from fundsieve.jobs.inventory import compare_versions
from fundsieve.plans.silver.velocity import add_velocity
from fundsieve.quality.checks import (
    expect_at_most,
    evaluate,
    rows,
    row_percentage,
    expect_zero,
)
from fundsieve.queries.quality import dq_silver_counts
from tests.helpers import to_multiset


def test_thresholds_are_inclusive_and_apply_to_rounded_percentage(spark):
    checks = [
        expect_at_most(f"first_{n}", row_percentage("t", f"id < {n}"), 1, 5)
        for n in (1004, 1005, 5004, 5005)
    ]
    results = evaluate(checks, {"t": spark.range(100_000)})
    assert to_multiset(results, "check_result", "actual_value") == Counter(
        [("PASS", 1.0), ("WARN", 1.01), ("WARN", 5.0), ("FAIL", 5.01)]
    )


def test_checks_on_same_table_use_single_scan(spark, capsys):
    evaluate(
        [expect_zero(f"check_{n}", rows("t", f"id = {n}")) for n in range(10)],
        {"t": spark.range(5)},
    ).explain()
    assert capsys.readouterr().out.count("Range (") == 1


def test_compare_versions_detects_updated_and_deleted_rows(spark, warehouse):
    def make_df(*values):
        return spark.createDataFrame(zip(values), "n int")

    baseline = {
        name: warehouse.replace(name, make_df(1, 1, 2, None))
        for name in ("grown", "edited")
    }
    warehouse.append("grown", make_df(3))
    warehouse.replace("edited", make_df(1, 5, None))
    assert to_multiset(compare_versions(baseline, warehouse)) == Counter(
        [("grown", 4, 5, 0), ("edited", 4, 3, 2)]
    )


def test_duplicate_silver_row_fails_row_count_check(spark, awkward_dir):
    def add_velocity_with_duplicate(transactions):
        enriched = add_velocity(transactions)
        return enriched.union(enriched.limit(1))

    with patch.object(recipes, "add_velocity", add_velocity_with_duplicate):
        failures = dq_silver_counts(spark, awkward_dir).filter("check_result != 'PASS'")
    assert to_multiset(failures, "check_name") == {("transaction_row_count_match",): 1}
