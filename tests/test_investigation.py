import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

from fundsieve.plans.investigation import layering
from fundsieve.queries.investigation import (
    layering_chains,
    round_trip_transfers,
    transfer_leg_matching,
    watchlist_fuzzy_screening,
)
from tests.agreement import DuckDbTables, assert_matches_sql
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset, edit_distance, make_transaction


def test_fuzzy_screening_matches_brute_force(spark, awkward_dir, awkward_sql):
    def get_normalized_names(table: str, column: str) -> set[str]:
        values = awkward_sql.query(f"SELECT {column} FROM {table}")[0].to_pylist()
        return {value.strip(" ").upper() for value in values if value} - {""}

    names_by_party_type = {
        "customer": get_normalized_names("raw_customer", "full_name"),
        "counterparty": get_normalized_names("raw_transactions", "counterparty_name"),
    }
    watchlist_names = get_normalized_names("raw_watchlist", "entity_name")
    expected = Counter(
        (party_type, name, watchlist_name, distance)
        for party_type in names_by_party_type
        for name in names_by_party_type[party_type]
        for watchlist_name in watchlist_names
        if (distance := edit_distance(name, watchlist_name)) <= 2
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert to_multiset(watchlist_fuzzy_screening(spark, awkward_dir)) == expected


def test_long_chains_that_merge_and_revisit_accounts(spark, tmp_path):
    start = datetime(2026, 1, 1)

    def make_transfer(txn_id, hours, source, target, amount=50_000):
        return make_transaction(
            txn_id,
            start + timedelta(hours=hours),
            amount,
            account=source,
            counterparty=target,
        )

    transfers = [
        *(
            make_transfer(
                f"main{hop:03d}", 72 * hop, f"A{hop % 5}", f"A{(hop + 1) % 5}"
            )
            for hop in range(100)
        ),
        make_transfer("a_short_feeder", 72 * 50 - 1, "A9", "A0"),
        make_transfer("an_equal_start", 1, "A9", "A1", "55555.55"),
        make_transfer("a_cent_too_large", 2, "A9", "A1", "55555.56"),
    ]
    accounts = [(f"A{n}", None, None, None, None, None, start) for n in range(10)]
    data_dir = write_tables(
        tmp_path, {"raw_transactions": transfers, "raw_account": accounts}
    )

    chains = layering_chains(spark, data_dir).toArrow()

    assert_matches_sql("layering_chains", chains, DuckDbTables(data_dir))
    longest_chain = max(chains.to_pylist(), key=lambda row: row["chain_length"])
    assert (longest_chain["chain_length"], longest_chain["origin_transaction_id"]) == (
        100,
        "an_equal_start",
    )


def test_chain_alternating_between_two_accounts_converges_in_one_iteration(
    spark, tmp_path
):
    start, num_hops = datetime(2026, 1, 1), 500
    transfers = [
        make_transaction(
            f"T{n:03d}",
            start + timedelta(hours=n),
            50_000 - n,
            account="AB"[n % 2],
            counterparty="BA"[n % 2],
        )
        for n in range(num_hops)
    ]
    accounts = [
        (account_id, None, None, None, None, None, start) for account_id in "AB"
    ]
    data_dir = write_tables(
        tmp_path, {"raw_transactions": transfers, "raw_account": accounts}
    )

    with patch.object(
        layering, "follow_to_roots", wraps=layering.follow_to_roots
    ) as follow_to_roots_spy:
        chains = to_multiset(
            layering_chains(spark, data_dir),
            "transaction_id",
            "chain_length",
            "origin_transaction_id",
        )

    assert chains == Counter((f"T{n:03d}", n + 1, "T000") for n in range(1, num_hops))
    assert follow_to_roots_spy.call_count == 1


def test_dense_random_graph_converges_in_few_iterations(spark, tmp_path):
    start = datetime(2026, 1, 1)
    rng = random.Random(1)

    def make_transfer(index: int) -> tuple:
        timestamp = start + timedelta(minutes=rng.randrange(60 * 24 * 60))
        amount = rng.randrange(47_000, 54_000, 1000)
        return make_transaction(
            f"T{index}", timestamp, amount, "debit", *rng.sample("ABC", 2)
        )

    accounts = [
        (account_id, None, None, None, None, None, start) for account_id in "ABC"
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "raw_transactions": list(map(make_transfer, range(1500))),
            "raw_account": accounts,
        },
    )

    with patch.object(
        layering, "follow_to_roots", wraps=layering.follow_to_roots
    ) as follow_to_roots_spy:
        assert_matches_sql(
            "layering_chains",
            layering_chains(spark, data_dir).toArrow(),
            DuckDbTables(data_dir),
        )
    assert follow_to_roots_spy.call_count <= 3


def test_round_trips_use_earliest_return_and_shortest_path(spark, tmp_path):
    start = datetime(2026, 1, 1)
    edges = [
        *[
            ("out", 0, "AB"),
            ("detour1", 1, "BC"),
            ("detour2", 2, "CD"),
            ("direct", 3, "BD"),
        ],
        *[("back", 4, "DA"), ("back_later", 5, "BA"), ("too_late", 78, "AB")],
        *(
            (f"ring{hop:02d}", 100 + hop, f"{chr(97 + hop)}{chr(97 + (hop + 1) % 22)}")
            for hop in range(22)
        ),
    ]
    transfers = [
        make_transaction(
            txn_id, start + timedelta(hours=hours), 50_000, "debit", *parties
        )
        for txn_id, hours, parties in edges
    ]
    accounts = [
        (parties[0], None, None, None, None, None, start) for *_, parties in edges
    ]
    data_dir = write_tables(
        tmp_path, {"raw_transactions": transfers, "raw_account": accounts}
    )
    round_trips = round_trip_transfers(spark, data_dir)
    assert to_multiset(
        round_trips, "transaction_id", "return_transaction_id", "hop_count"
    ) == Counter([("out", "back", 3), ("ring00", "ring21", 22)])


def test_leg_matching_prefers_equal_amounts_and_is_one_to_one(spark, tmp_path):
    noon = datetime(2026, 1, 1, 12)
    debits = [
        ("d1", noon, 7),
        ("d2", noon, 5),
        ("d2", noon, 5),
        ("d3", noon, 5),
        ("d4", None, 5),
    ]
    credits = [("c1", noon, "n/a"), ("c2", noon, 5), ("c4", None, 5)]
    rows = [
        *(make_transaction(*leg, "debit", "A", "B") for leg in debits),
        *(make_transaction(*leg, "credit", "B", "A") for leg in credits),
        make_transaction("to_another_bank", noon, 5, counterparty="shop"),
    ]
    legs = transfer_leg_matching(
        spark, write_tables(tmp_path, {"raw_transactions": rows})
    )
    assert to_multiset(
        legs, "transaction_id", "match_status", "partner_transaction_id"
    ) == Counter(
        [
            *[("d2", "matched", "c2"), ("c2", "matched", "d2")],
            *[("d1", "amount_mismatch", "c1"), ("c1", "amount_mismatch", "d1")],
            *((txn_id, "unmatched", None) for txn_id in ("d3", "d4", "c4")),
        ]
    )
