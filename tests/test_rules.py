"""Test the detection rules against manually calculated results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from fundsieve.plans.detection.alerts import find_hits
from fundsieve.plans.detection.rapid_movement import (
    select_candidate_movements,
    rapid_movement_hits,
    find_rapid_outflows,
)
from fundsieve.plans.detection.rules import Rule, parse_rules, collect_usable_rules
from fundsieve.plans.detection.structuring import structuring_hits
from fundsieve.plans.silver.transactions import parse_transactions
from fundsieve.queries.context import initial_build
from fundsieve.schemas import FEEDS
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset, make_transaction

START_TIME = datetime(2026, 3, 6, 9)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
STRUCTURING_RULE = Rule(
    "S", "structuring", min_amt=8000, max_amt=9999, window_hrs=72, min_count=3
)
RAPID_MOVEMENT_RULE = Rule(
    "M",
    "rapid_movement",
    min_amt=10_000,
    window_days=3,
    min_pct_outbound=Decimal("0.85"),
)


def make_typed_transactions_df(spark, *rows):
    return parse_transactions(
        spark.createDataFrame(rows, FEEDS["raw_transactions"].schema)
    )


def rule_table(spark, *rules):
    rows = [
        (str(index), None, rule_type, params_json, None)
        for index, (rule_type, params_json) in enumerate(rules)
    ]
    return spark.createDataFrame(rows, FEEDS["raw_rule"].schema)


def test_thresholds_are_parsed_strictly(spark):
    expected = {
        '{"min_amt": 2.5}': (3, "usable"),
        '{"min_amt": "-2.5"}': (-3, "usable"),
        ' {"min_amt": 1e3, "other": [1, {"a": null}]}\n': (1000, "usable"),
        '{"min_amt": 1, "min_amt": 2}': (2, "usable"),
        **dict.fromkeys(
            [
                '{"min_amt": "1e3"}',
                '{"min_amt": " 5"}',
                '{"min_amt": true}',
                '{"min_amt": [5]}',
                '{"min_amt": null}',
            ],
            (None, "missing_parameter"),
        ),
        **dict.fromkeys(
            ["{}", '{"Min_Amt": 5}', '{"a": {"min_amt": 5}}', '{"min_amt": 1e99}'],
            (None, "missing_parameter"),
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "5",
                '[{"min_amt": 5}]',
                "{'min_amt': 5}",
                '{"min_amt": 5',
                '{"min_amt": 5},{}',
            ],
            (None, "bad_json"),
        ),
        **dict.fromkeys(
            ['{"min_amt": 5}]', '{"min_amt": 5,}', '{"min_amt": 5, "a": NaN}'],
            (None, "bad_json"),
        ),
        '{"min_amt": 5}, {"seal": "true"}]': (None, "bad_json"),
    }
    parsed = parse_rules(
        rule_table(spark, *(("ctr_threshold", params_json) for params_json in expected))
    ).collect()
    assert {
        params_json: (row.min_amt, row.status)
        for params_json, row in zip(expected, parsed, strict=True)
    } == expected


def test_find_hits_handles_large_rule_sets(spark):
    rules = collect_usable_rules(
        rule_table(
            spark,
            *(
                ("ctr_threshold", f'{{"min_amt": {threshold}}}')
                for threshold in range(1500)
            ),
        )
    )
    hits_df = find_hits(
        make_typed_transactions_df(
            spark,
            make_transaction("large", START_TIME, 5000),
            make_transaction("small", START_TIME, 9),
        ),
        rules,
    )
    assert to_multiset(hits_df, "transaction_id") == {("large",): 1500, ("small",): 10}


def test_outbound_ratio_precision_is_unaffected_by_other_rules(spark):
    ratios = ["0.9", "1e18", "1e999", "1e-300", "0.9000000000000001"]
    rule_configs = [
        f'{{"min_amt": 1, "window_days": 1, "min_pct_outbound": {ratio}}}'
        for ratio in ratios
    ]
    rules = collect_usable_rules(
        rule_table(
            spark, *(("rapid_movement", params_json) for params_json in rule_configs)
        )
    )
    debits = enumerate(["0", "0.01", "899.99", "900", "900.01"], 1)
    debit_rows = (
        make_transaction(amount, START_TIME + hours * HOUR, amount)
        for hours, amount in debits
    )
    transactions_df = make_typed_transactions_df(
        spark, make_transaction("in", START_TIME, 1000, "credit"), *debit_rows
    )
    hits = to_multiset(find_hits(transactions_df, rules), "rule_id", "transaction_id")
    assert hits == Counter([("0", "900"), ("3", "0.01"), ("4", "900.01")])


def test_time_slicing_for_long_windows_preserves_hits(spark, sample_dir):
    transactions_df = parse_transactions(
        spark.read.parquet(f"{sample_dir}/raw_transactions.parquet")
    )
    long_window_rule = Rule(
        "Y",
        "rapid_movement",
        min_amt=10_000,
        window_days=365,
        min_pct_outbound=Decimal("0.85"),
    )
    unsliced_hits = to_multiset(
        rapid_movement_hits(transactions_df, [RAPID_MOVEMENT_RULE])
    )
    assert (
        unsliced_hits
        and to_multiset(
            rapid_movement_hits(
                transactions_df, [RAPID_MOVEMENT_RULE, long_window_rule]
            ).filter("rule_id = 'M'")
        )
        == unsliced_hits
    )


def test_extreme_thresholds_are_applied_as_configured(spark):
    rule_configs = [
        (
            "structuring",
            {"min_amt": -1e30, "max_amt": 1e30, "window_hrs": 1e30, "min_count": 2},
        ),
        (
            "structuring",
            {"min_amt": 0, "max_amt": 10, "window_hrs": -1, "min_count": 1},
        ),
        (
            "rapid_movement",
            {"min_amt": 1, "window_days": 1e30, "min_pct_outbound": -1e30},
        ),
        ("ctr_threshold", {"min_amt": 1e30}),
    ]
    rules = collect_usable_rules(
        rule_table(
            spark,
            *((rule_type, json.dumps(params)) for rule_type, params in rule_configs),
        )
    )
    transactions_df = make_typed_transactions_df(
        spark,
        make_transaction("in", "0001-01-01 00:00:00", 5, "credit"),
        make_transaction("early", "0001-01-01 00:00:00", 5),
        make_transaction("late", "9999-12-31 00:00:00", -5),
    )
    assert to_multiset(
        find_hits(transactions_df, rules), "rule_id", "transaction_id"
    ) == Counter([("0", "late"), ("2", "late")])
    assert rules[-1].min_amt == 10**30


def test_structuring_window_and_amount_bounds_are_inclusive(spark):
    def make_three_debits(account, last_amount, duration):
        debits = (
            (8000, START_TIME),
            (9000, START_TIME + HOUR),
            (last_amount, START_TIME + duration),
        )
        return [
            make_transaction(f"{account}{n}", ts, amount, account=account)
            for n, (amount, ts) in enumerate(debits)
        ]

    transactions_df = make_typed_transactions_df(
        spark,
        *make_three_debits("on_the_edge", "9999.00", 72 * HOUR),
        *make_three_debits("too_slow", "9999.00", 72 * HOUR + SECOND),
        *make_three_debits("too_large", "9999.01", 72 * HOUR),
        *[
            make_transaction(transaction_id, START_TIME, 9000, account="all_at_once")
            for transaction_id in ("b", "a", "a", "c")
        ],
    )
    hits = to_multiset(
        structuring_hits(transactions_df, [STRUCTURING_RULE]),
        "account_id",
        "transaction_id",
        "cluster_count",
    )
    assert hits == Counter(
        [("on_the_edge", "on_the_edge2", 3), ("all_at_once", "a", 4)]
    )


def test_rapid_outflows_apply_exact_bounds_and_deduplicate_credits(spark):
    transactions_df = make_typed_transactions_df(
        spark,
        make_transaction("c1", START_TIME, "10000.10", "credit"),
        make_transaction(
            "c1", START_TIME + HOUR, 20_000, "credit", loaded=datetime(2026, 6, 2)
        ),
        make_transaction("c2", START_TIME + 2 * HOUR, 30_000, "credit"),
        make_transaction("same_second", START_TIME, 50_000),
        make_transaction("a_cent_short", START_TIME + SECOND, "8500.08"),
        make_transaction("just_enough", START_TIME + 72 * HOUR, "8500.09"),
        make_transaction("just_too_late", START_TIME + 72 * HOUR + SECOND, "8500.09"),
        make_transaction("drains_all", START_TIME + 3 * HOUR, 25_500),
    )
    outflows_df = find_rapid_outflows(
        select_candidate_movements(transactions_df, [RAPID_MOVEMENT_RULE]),
        [RAPID_MOVEMENT_RULE],
    )
    assert to_multiset(
        outflows_df,
        "transaction_id",
        "credit_count",
        "inbound_transaction_id",
        "inbound_amount",
    ) == Counter(
        [("just_enough", 1, "c1", Decimal("10000.10")), ("drains_all", 2, "c2", 30_000)]
    )


def test_alert_score_combines_severity_customer_risk_and_velocity(spark, tmp_path):
    load_timestamp = datetime(2026, 1, 1)
    # Synthetic customer with the maximum base risk score of 100.
    customer = (
        "C",
        "Kim Vale",
        None,
        None,
        "iran",
        "Cashier",
        "Y",
        "High",
        None,
        None,
        None,
        load_timestamp,
    )
    tables = {
        "raw_customer": [customer],
        "raw_account": [
            ("A", "C", "checking", "2026-04-02", "active", None, load_timestamp)
        ],
        "raw_watchlist": [("W", None, None, "IRAN", None, None)],
        "raw_rule": [
            ("T", None, "ctr_threshold", '{"min_amt": 100}', None),
            ("X", None, "dormant", "{}", None),
        ],
        "raw_transactions": [
            make_transaction("outside", START_TIME - 168 * HOUR - SECOND, 1),
            make_transaction("inside", START_TIME - 168 * HOUR, "n/a"),
            make_transaction("hit", START_TIME, 100),
            *[make_transaction("flood", None, 100, account="unknown")] * 50,
        ],
    }
    stored_tables = initial_build(spark, write_tables(tmp_path, tables)).store(
        "alert_candidates", "unusable_rules"
    )

    scores = to_multiset(
        stored_tables["alert_candidates"], "transaction_id", "alert_date", "risk_score"
    )
    assert scores == Counter(
        [("hit", date(2026, 3, 6), 15 + 20 + 4), ("flood", None, 100)]
    )
    assert to_multiset(stored_tables["unusable_rules"]) == Counter(
        [("X", "dormant", "unknown_type")]
    )
