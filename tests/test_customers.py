"""Entity resolution and account ownership tests with hand-computed expected results. All customers are fictional."""

from collections import Counter
from datetime import date, datetime

import pytest

from fundsieve.jobs.build import Build
from fundsieve.queries.context import initial_build
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset

LOAD_TIMESTAMP = datetime(2026, 1, 1)


def make_customer(customer_id, name, dob, risk_rating=None, pep_flag=None, number=None):
    return (
        customer_id,
        name,
        dob,
        number,
        None,
        None,
        pep_flag,
        risk_rating,
        None,
        None,
        None,
        LOAD_TIMESTAMP,
    )


def make_account(account_id, customer_id, open_date):
    return (
        account_id,
        customer_id,
        "checking",
        open_date,
        "active",
        None,
        LOAD_TIMESTAMP,
    )


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory) -> Build:
    tables = {
        "raw_customer": [
            make_customer("C1", "Ida Marsh", "1998-07-19", "Low", "no", "900-00-0001"),
            make_customer("C2", " IDA-MARSH ", "07/19/1998", "High", "yes"),
            make_customer("C2", "Ida Okoro", "07/19/1998"),
            make_customer("C3", None, None),
            make_customer("C4", None, "someday"),
            make_customer("C5", "Жанна", None, number="900-00-000X"),
        ],
        "raw_account": [
            make_account("contested", "C1", "2020-01-01"),
            make_account("contested", "C5", "2026-04-02"),
            make_account("contested", "C3", None),
            make_account("ninety_days_old", "C2", "2026-04-01"),
            make_account("ownerless", "C9", "2020-01-01"),
        ],
    }
    return initial_build(
        spark, write_tables(tmp_path_factory.mktemp("customers"), tables)
    )


def test_records_merge_only_on_name_key_and_birth_date(build):
    columns = (
        "customer_id_resolved",
        "customer_id_raw_list",
        "dob",
        "age_years",
        "risk_rating",
        "pep_flag",
    )
    assert to_multiset(
        build["silver_customer"], *columns, "is_dob_unparseable", "is_id_format_valid"
    ) == Counter(
        [
            ("C1", "C1;C2", date(1998, 7, 19), 28, "High", True, False, True),
            ("C2", "C2", date(1998, 7, 19), 28, "High", True, False, False),
            ("C3", "C3;C4", None, None, None, None, True, False),
            ("C5", "C5", None, None, None, None, False, False),
        ]
    )


def test_latest_open_date_determines_account_owner(build):
    assert to_multiset(
        build["settled_accounts"], "account_id", "customer_id", "is_new_account_flag"
    ) == Counter([("contested", "C5", True), ("ninety_days_old", "C1", False)])


def test_excluded_duplicate_and_orphan_accounts_are_logged(build):
    assert to_multiset(
        build["excluded_duplicate_accounts"], "customer_id_resolved"
    ) == Counter([("C1",), ("C3",)])
    assert to_multiset(build["excluded_orphan_accounts"], "account_id") == Counter(
        [("ownerless",)]
    )
