"""Test fact tables, views, rule analyses and detectors on a small bank dataset with manually calculated results.

All data is synthetic. C1 has a base risk score of 55 and owns accounts A1 and A3. C2 has a base risk score of 10
because its account, A2, is new. C3 has no account.
"""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_bank import write_tables
from tests.helpers import make_transaction, run_queries_in_parallel

LOAD_TIMESTAMP = datetime(2026, 6, 1)
THIRD = Decimal("33.33")
TWO_THIRDS = Decimal("66.67")


def make_branch_transaction(posting_id: int, *transaction_args: object) -> tuple:
    return posting_id, *(
        "CASH" if field == "WIRE" else field
        for field in make_transaction("", *transaction_args)[1:]
    )


SOURCE_TABLES = {
    "raw_customer": [
        (
            customer_id,
            name,
            None,
            None,
            "UK",
            "Baker",
            pep_flag,
            risk_rating,
            None,
            None,
            None,
            LOAD_TIMESTAMP,
        )
        for customer_id, name, pep_flag, risk_rating in (
            ("C1", "Kim Vale", "yes", "High"),
            ("C2", "Lou Park", "no", "Low"),
            ("C3", "Max Reed", "no", "Low"),
        )
    ],
    "raw_account": [
        (account_id, customer_id, "checking", open_date, "active", None, LOAD_TIMESTAMP)
        for account_id, customer_id, open_date in (
            ("A1", "C1", "2020-01-01"),
            ("A2", "C2", "2026-06-01"),
            ("A3", "C1", "2020-01-01"),
        )
    ],
    "raw_watchlist": [("W", "Oren Vail", None, "Iran", None, None)],
    "raw_rule": [
        (
            "S",
            "Split",
            "structuring",
            '{"min_amt": 8000, "max_amt": 9999, "window_hrs": 72, "min_count": 2}',
            None,
        ),
        ("T", "Limit", "ctr_threshold", '{"min_amt": 10000}', None),
        ("H", "Listed", "high_risk_country", '{"min_amt": 1000}', None),
        ("D", "Woken", "dormant_account", '{"idle_days": 454, "min_amt": 8500}', None),
    ],
    "raw_rule_revision": [
        ("T", "Limit", "ctr_threshold", '{"min_amt": 20000}', None),
        ("H", "Listed", "high_risk_country", '{"min_amt": 100}', None),
    ],
    "raw_transactions": [
        make_transaction("s1", "2026-03-30 10:00:00", 9000, "debit", "A1"),
        make_transaction("s2", "2026-03-31 12:00:00", 9000, "debit", "A1"),
        make_transaction(
            "big", "2026-04-20 09:00:00", 12_000, "credit", "A1", country="Iran"
        ),
        make_transaction(
            "big",
            "2026-04-20 09:00:00",
            13_000,
            "credit",
            "A1",
            country="Iran",
            loaded=datetime(2026, 6, 2),
        ),
        make_transaction("huge", "2026-06-10 09:00:00", 25_000, "credit", "A2"),
        make_transaction(
            "small", "2026-06-20 09:00:00", 500, "debit", "A2", country="Iran"
        ),
        make_transaction("lost", "2026-06-29 09:00:00", 50_000, "debit", "nobody"),
    ],
    "branch_postings": [
        make_branch_transaction(1, "2026-03-31 15:00:00", 8500, "debit", "A3"),
        *[make_branch_transaction(2, "2026-03-31 16:00:00", 1500, "debit", "A1")] * 2,
        make_branch_transaction(3, "2025-01-01 23:00:00", 10, "credit", "A3"),
    ],
    "case_reviews": [
        (1, "s2", "sar_filed", date(2026, 4, 10)),
        (2, "big", "sar_filed", date(2026, 5, 1)),
        (3, "big", "false_positive", date(2026, 5, 30)),
        (4, "small", "sar_filed", date(2026, 6, 25)),
    ],
}

# Expected rows per query, excluding surrogate keys and run timestamps. Months and parameter combinations with zero
# counts are omitted.
EXPECTED_RESULTS = {
    "fact_transactions": [
        ("s1", "A1", "US", 20260330, 9000, "WIRE", "debit", False, False),
        ("s2", "A1", "US", 20260331, 9000, "WIRE", "debit", True, False),
        ("big", "A1", "Iran", 20260420, 12_000, "WIRE", "credit", False, False),
        ("huge", "A2", "US", 20260610, 25_000, "WIRE", "credit", False, False),
        ("small", "A2", "Iran", 20260620, 500, "WIRE", "debit", False, False),
    ],
    "fact_alerts": [
        ("S", "A1", "s2", 20260331, 20260410, "US", 40 + 11 + 4, True, False, 10),
        ("T", "A1", "big", 20260420, 20260530, "Iran", 15 + 11 + 4, False, True, 40),
        ("H", "A1", "big", 20260420, 20260530, "Iran", 20 + 11 + 4, False, True, 40),
        ("T", "A2", "huge", 20260610, None, "US", 15 + 2 + 2, False, None, None),
    ],
    "fact_customer_risk_snapshot": [("C1", 20260331, 55, 1)],
    "excluded_repeated_transactions": [
        (
            "big",
            "A1",
            13_000,
            datetime(2026, 6, 2),
            12_000,
            LOAD_TIMESTAMP,
            1000,
            "amount_changed",
        )
    ],
    "kpi_alert_funnel": [
        (2026, 3, 2, 1, 1, 100, 2),
        (2026, 4, 1, 2, 0, 0, 1),
        (2026, 6, 2, 1, 0, 0, 2),
    ],
    "kpi_sla_compliance": [(2026, 4, 1, 0, 100, 10), (2026, 5, 2, 2, 0, 40)],
    "kpi_disposition_breakdown": [("Split", 1, 1), ("Limit", 2, 0), ("Listed", 1, 0)],
    "kpi_rule_performance": [
        ("S", "Split", "structuring", 1, 0, 100, 55, 10),
        ("T", "Limit", "ctr_threshold", 2, 100, 0, 24.5, 40),
        ("H", "Listed", "high_risk_country", 1, 100, 0, 35, 40),
    ],
    "kpi_structuring_hit_rate": [(2, 1)],
    "kpi_geo_risk_summary": [
        ("Iran", "Middle East", True, True, 2, 2, 100),
        ("US", "North America", False, False, 3, 2, TWO_THIRDS),
    ],
    "kpi_geo_region_summary": [
        ("Middle East", 1, 1, 2, 2, 100),
        ("North America", 1, 0, 3, 2, TWO_THIRDS),
    ],
    "kpi_segment_concentration": [
        ("High", True, 1, THIRD, 3, 75),
        ("Low", False, 2, TWO_THIRDS, 1, 25),
    ],
    "kpi_new_account_alert_rate": [(True, 1, 1, 100), (False, 2, 3, 150)],
    "kpi_account_alert_rate": [(True, 1, 1, 1), (False, 2, 1, 0.5)],
    "kpi_account_structuring_flag": [("A1", True), ("A2", False)],
    "kpi_alert_pep_flag": [
        *[("S", "A1", "s2", True), ("T", "A1", "big", True)],
        *[("H", "A1", "big", True), ("T", "A2", "huge", False)],
    ],
    "kpi_disposition_mix": [(5, 2, 2, 0, 1, TWO_THIRDS, 0, THIRD, TWO_THIRDS)],
    "kpi_alert_backlog": [
        (date(2026, 3, 31), 1, 0, 0),
        (date(2026, 4, 30), 2, 0, 10),
        (date(2026, 6, 30), 2, 0, 20),
    ],
    "rule_change_backtest": [
        *[("S", 1, 1, 0, 0, 0, 0), ("T", 3, 2, 0, 1, 0, 0)],
        *[("H", 1, 2, 1, 0, 1, 0), ("D", 0, 0, 0, 0, 0, 0)],
    ],
    "threshold_tuning_matrix": [
        *(("T", percent, percent * 100, 5, 3, 2, 1, 1) for percent in (50, 75)),
        *(("T", percent, percent * 100, 3, 3, 1, 1, 0) for percent in (100, 125)),
        *(("T", percent, percent * 100, 2, 2, 0, 0, 0) for percent in (150, 200)),
        ("H", 50, 500, 2, 2, 2, 1, 1),
        *(
            ("H", percent, percent * 10, 1, 1, 1, 1, 0)
            for percent in (75, 100, 125, 150, 200)
        ),
    ],
    "structuring_tuning_grid": [
        ("S", "debit", hours, 2, 1, 1) for hours in (48, 72, 120, 168)
    ],
    "rule_sar_coverage": [
        *[
            ("rule", "S", 1, 1, 1, 1, 1, 50),
            ("rule", "T", 3, 0, 2, 0, 2, 0),
            ("rule", "H", 1, 0, 0, 0, 2, 0),
        ],
        *[("rule", "D", 0, 0, 0, 0, 2, 0), ("all", None, 4, 1, 3, 1, 1, 50)],
    ],
    "alert_dossiers": [
        ("S", "A1", "s2", "C1", date(2026, 3, 31), 55, 2, 1, 0, 18_000, 0, 0, 0, 0),
        (
            "T",
            "A1",
            "big",
            "C1",
            date(2026, 4, 20),
            30,
            3,
            2,
            12_000,
            18_000,
            0,
            12_000,
            1,
            1,
        ),
        (
            "H",
            "A1",
            "big",
            "C1",
            date(2026, 4, 20),
            35,
            3,
            2,
            12_000,
            18_000,
            0,
            12_000,
            1,
            1,
        ),
        ("T", "A2", "huge", "C2", date(2026, 6, 10), 19, 1, 1, 25_000, 0, 0, 0, 0, 0),
    ],
    "dormant_account_hits": [
        ("D", "A3", "1", datetime(2026, 3, 31, 15), 8500, datetime(2025, 1, 1, 23), 454)
    ],
    "ctr_daily_cash_totals": [
        ("customer", "C1", date(2026, 3, 31), "debit", 10_000, 8500, 2, 2, True),
        ("customer", "C1", date(2025, 1, 1), "credit", 10, 10, 1, 1, False),
    ],
    "customer_structuring_hits": [
        ("S", "C1", "A3", "1", datetime(2026, 3, 31, 15), 3, 26_500, 2, 2)
    ],
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    yield from run_queries_in_parallel(
        request, spark, write_tables(tmp_path_factory.mktemp("worked"), SOURCE_TABLES)
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(worked_results, name):
    actual_rows = (
        tuple(
            value
            for column, value in row.items()
            if column not in ("alert_key", "account_key", "logged_at")
        )
        for row in worked_results[name].result().to_pylist()
        if row.get("transaction_count") != 0 and row.get("qualifying_rows") != 0
    )
    assert Counter(actual_rows) == Counter(EXPECTED_RESULTS[name])
