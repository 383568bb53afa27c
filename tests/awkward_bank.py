"""Generate a small banking dataset with frequent edge cases. All names and numbers are synthetic.

Timestamps fall on 12-hour intervals, plus or minus a second, and amounts come from a short list, so rows often hit
window, amount range and ratio boundaries exactly. The data is skewed: one account has a third of the transactions.
"""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundsieve.schemas import FEEDS, SOURCES

CUSTOMER_IDS = [f"C{number:02d}" for number in range(60)]
ACCOUNT_IDS = [f"A{number:02d}" for number in range(30)]
LOAD_TIMESTAMPS = [
    datetime(2025, 6, 1),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
    datetime(2026, 4, 1),
]

NAMES = [
    *(
        "Mara Quill",
        "mara  quill.",
        " MARA-QUILL ",
        "Mara Quil",
        "Nara Quill",
        "Maar Quill",
        "Oren Vale",
    ),
    *(
        "Oren Vail",
        "Tobiah Wrenfield",
        "Tobias Wrenfield",
        "Zoë Ångström",
        "Жанна",
        "Ж",
        "Al",
        "",
        " ",
        None,
    ),
    *(
        f"{first} {last}"
        for first in ("Ida", "Bram", "Cleo", "Dov")
        for last in ("Marsh", "Okoro", "Lindqvist")
    ),
]
COUNTRIES = [
    *(
        "US",
        " usa ",
        "U.S.A.",
        "united states",
        "United States of America",
        "england",
        "Great Britain",
        "UAE",
    ),
    *(
        "RUSSIA",
        "russia ",
        "GUINEA-BISSAU",
        "côte d'ivoire",
        "st. lucia",
        "a\tb",
        "Iran",
        "",
        None,
    ),
]
DATES = [
    *(
        "1980-02-29",
        "02/29/1980",
        " 1980-02-29 ",
        "1900-01-01",
        "2026-04-01",
        "04/02/2026",
        "2026-03-31",
    ),
    *(
        "2026-01-15",
        "2027-01-01",
        "1981-02-29",
        "2/9/1980",
        "1980",
        "0000-01-01",
        "1980-02-29\n",
        "",
        None,
        None,
    ),
]
VALID_AMOUNTS = [
    *(
        "12.50",
        "8499.99",
        "8500",
        "+9000.",
        " 9999.004 ",
        "9999.005",
        "10000.00",
        "10199.99",
        "10200",
        "10800",
    ),
    *(
        "11111.11",
        "11111.12",
        "12000",
        "12000",
        "13333.33",
        "17000",
        "20000",
        "4000",
        "2500",
        "-12000",
        ".5",
        "0",
    ),
]
EDGE_CASE_AMOUNTS = [
    "1e4",
    "NaN",
    "9,000",
    "",
    " ",
    "12\n",
    "９",
    "9999999999999999.995",
    "123456789012345.67",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2026-02-30 10:00:00",
        "2026-03-01",
        "2026-03-01 10:00:00Z",
        "2026-03-01 25:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "2024-10-15 00:00:00",
        "2026-08-31 12:00:00",
        "2027-01-01 00:00:00",
        "",
        None,
    ),
    "2026-03-08 02:30:00",
]

RULES = [
    (
        "S1",
        "Band",
        "structuring",
        '{"min_amt": 8500, "max_amt": 9999, "window_hrs": 72, "min_count": 3}',
    ),
    (
        "S2",
        "Band",
        "structuring",
        '{"min_amt": "2499.5", "max_amt": 1e4, "window_hrs": 0, "min_count": 2}',
    ),
    (
        "S3",
        None,
        "structuring",
        '{"min_amt": 8000, "max_amt": 13000, "window_hrs": 240, "min_count": 9}',
    ),
    (
        "M1",
        "Drain",
        "rapid_movement",
        '{"window_days": 3, "min_pct_outbound": 0.85, "min_amt": 12000}',
    ),
    (
        "M2",
        "Drain ",
        "rapid_movement",
        '{"window_days": 1, "min_pct_outbound": "1.02", "min_amt": 10000}',
    ),
    (
        "M3",
        "Never",
        "rapid_movement",
        '{"window_days": 0, "min_pct_outbound": 0.5, "min_amt": 1}',
    ),
    (
        "H'1",
        "Listed",
        "high_risk_country",
        '{"min_amt": 4000, "extra": {"min_amt": 1}}',
    ),
    ("T1", "Limit", "ctr_threshold", '{"min_amt": 11999.5}'),
    ("T2", "Unset", "ctr_threshold", '{"min_amt": true, "MIN_AMT": 5}'),
    ("T3", "Broken", "ctr_threshold", '{"min_amt": 5} x'),
    ("X1", "Other", " ctr_threshold", '{"min_amt": 5}'),
    ("X2", "Blank", None, None),
    ("D1", "Woken", "dormant_account", '{"idle_days": "3.5", "min_amt": 9000}'),
    ("D2", "Awake", "dormant_account", '{"idle_days": 0, "min_amt": 20000}'),
    ("D3", "Unset", "dormant_account", '{"min_amt": 1}'),
]
REVISED_RULES = [
    (
        "S1",
        "Wider",
        "ctr_threshold",
        '{"min_amt": 8000, "max_amt": 9999, "window_hrs": 96, "min_count": 4}',
    ),
    ("M1", None, "rapid_movement", None),
    ("T1", "Limit", "ctr_threshold", '{"min_amt": 12000}'),
    ("T2", "Set", "ctr_threshold", '{"min_amt": "17000"}'),
    ("T4", "List", "ctr_threshold", '[{"min_amt": 5}]'),
    (
        "M4",
        "New",
        "rapid_movement",
        '{"window_days": 10, "min_pct_outbound": 0, "min_amt": 20000}',
    ),
]

# Deliberately malformed CSV records for the account feed, plus a few valid ones that look malformed.
EDGE_CASE_ACCOUNT_LINES = [
    'L1,C01,"checking,2020-01-01,active,core,2026-01-01 00:00:00',
    'L2,C01,"check"ing,2020-01-01,active,core,2026-01-01 00:00:00',
    'L3,C01,check"ing, "2020-01-01","a ""b"", c","",2026-01-01 00:00:00',
    '"N/A",C01,checking,2020-01-01,active,core,2026-01-01 00:00:00',
    'L4,"NULL", NULL,n/a,"""",core,"2026-01-01 00:00:00"',
    "L5,C01,checking,2020-01-01,active,core,2026-01-01T00:00:00",
    "L6,C01,checking,2020-01-01,active,core,2026-02-30 00:00:00",
    "L7,C01,checking,2020-01-01,active,core,2026-01-01 00:00:00\r",
    "L8,C01,checking,2020-01-01,active,core,2026-01-01 00:00:00,",
    "L9,C01,che\rcking,2020-01-01,act\\ive,core,2026-01-01 00:00:00",
    ",".join(FEEDS["raw_account"].columns),
    *("", " ", ",,,,,,", "END OF FILE", "END OF FILE"),
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each source table as Parquet; tables missing from `tables` are written empty."""
    for name, source in SOURCES.items():
        records = [
            dict(zip(source.columns, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(source.schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng, "T", 2500)
    return {
        "raw_transactions": transactions,
        "raw_customer": _generate_customers(rng),
        "raw_account": _generate_accounts(rng),
        "raw_watchlist": _generate_watchlist(rng),
        "raw_rule": [(*rule, None) for rule in RULES],
        "raw_rule_revision": [(*rule, None) for rule in REVISED_RULES],
        "case_reviews": _generate_reviews(rng, [row[0] for row in transactions]),
        "landed_lines": _generate_landed_lines(rng),
        "branch_postings": _generate_branch_transactions(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_transactions(rng: random.Random, prefix: str, count: int) -> list[tuple]:
    def sample_account_id() -> str:
        return (
            ACCOUNT_IDS[0]
            if rng.random() < 1 / 3
            else rng.choice([*ACCOUNT_IDS, "a01", "nobody"])
        )

    rows = {}
    for _ in range(count):
        event_ts = datetime(2026, 1, 20) + timedelta(hours=12 * rng.randrange(200))
        event_ts += timedelta(seconds=rng.choice([0, 0, 0, 1, -1]))
        load_ts = event_ts.replace(hour=0, minute=0, second=0) + timedelta(
            days=rng.choice([1, 1, 1, 2, 30, 70])
        )
        transaction_id = f"{prefix}{rng.randrange(count * 2)}"
        rows[transaction_id, load_ts] = (
            transaction_id,
            sample_account_id(),
            rng.choice([sample_account_id(), sample_account_id(), "shop", "", None]),
            rng.choice(NAMES),
            rng.choice(COUNTRIES),
            rng.choice(VALID_AMOUNTS if rng.random() < 0.93 else EDGE_CASE_AMOUNTS),
            "USD",
            rng.choice(["ACH", "card", " Cash", "WIRE", "wire", "ATM", None]),
            rng.choice(["debit", "debit", " DEBIT ", "credit", "Credit", "dr", None]),
            (
                event_ts.isoformat(rng.choice(" T"))
                if rng.random() < 0.93
                else rng.choice(EDGE_CASE_TIMESTAMPS)
            ),
            "core",
            load_ts,
        )
    return _add_duplicates(rng, list(rows.values()))


def _generate_branch_transactions(rng: random.Random) -> list[tuple]:
    """Generate regular postings, plus large transfers among eight accounts with fan-out, fan-in and cycles."""

    def make_transfer(posting_id: int) -> tuple:
        event_ts = datetime(2026, 5, 20) + timedelta(
            hours=12 * rng.randrange(60), seconds=rng.choice([0, 0, 1])
        )
        amount = rng.choice(["13333.33", "13333.34", "12000", "12000", "10800"])
        parties = rng.sample(ACCOUNT_IDS[:8], 2)
        return (
            posting_id,
            *parties,
            None,
            "US",
            amount,
            "USD",
            "WIRE",
            "debit",
            str(event_ts),
            "branch",
            LOAD_TIMESTAMPS[-1],
        )

    regular_postings = [
        (int(posting_id), *rest)
        for posting_id, *rest in _generate_transactions(rng, "", 500)
    ]
    return regular_postings + _add_duplicates(
        rng, [make_transfer(posting_id) for posting_id in range(5000, 5200)]
    )


def _generate_customers(rng: random.Random) -> list[tuple]:
    ssns = [
        *(f"900-00-{number:04d}" for number in range(150)),
        *["000-00-0000", "900-00-000X", "", None] * 10,
    ]
    rows = []
    for customer_id in CUSTOMER_IDS:
        name, birth_date = rng.choice(NAMES), rng.choice(
            DATES[: rng.choice([4, len(DATES)])]
        )
        rows += [
            (
                customer_id,
                name if rng.random() < 0.85 else rng.choice(NAMES),
                birth_date,
                rng.choice(ssns),
                rng.choice(COUNTRIES),
                rng.choice(
                    [
                        "Cashier",
                        " retail",
                        "Nurse",
                        "RESTAURANT owner",
                        "Actor",
                        "",
                        None,
                    ]
                ),
                rng.choice(["Y", " on ", "0", "off", "FALSE", "maybe", "", None, None]),
                rng.choice(["Low", "Medium", "Medium ", "High", "high", None]),
                rng.choice(DATES),
                rng.choice(DATES),
                "desk",
                rng.choice(LOAD_TIMESTAMPS),
            )
            for _ in range(rng.randint(1, 4))
        ]
    return _add_duplicates(rng, rows)


def _generate_accounts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            account_id,
            rng.choice([*CUSTOMER_IDS[:20], "c01", "stranger", None]),
            rng.choice(["checking", " SAVINGS", "wire", None]),
            rng.choice(DATES),
            rng.choice(["active", "Closed ", None]),
            "core",
            rng.choice(LOAD_TIMESTAMPS),
        )
        for account_id in (*ACCOUNT_IDS, ACCOUNT_IDS[0], "idle")
        for _ in range(rng.randint(1, 3))
    ]
    return _add_duplicates(rng, rows)


def _generate_watchlist(rng: random.Random) -> list[tuple]:
    countries = ["Russia", " guinea-bissau", "Britain", "Atlantis", None]
    rows = [
        (
            f"W{number // 2}",
            rng.choice(NAMES[:17]),
            " Entity",
            rng.choice(countries),
            " Arms ",
            rng.choice(DATES),
        )
        for number in range(24)
    ]
    return _add_duplicates(rng, rows)


def _generate_reviews(rng: random.Random, transaction_ids: list[str]) -> list[tuple]:
    outcomes = ["false_positive"] * 4 + [
        "true_positive",
        "sar_filed",
        "sar_filed",
        "SAR_FILED",
    ]
    dates = [date(2026, 1, 1) + timedelta(days=15 * step) for step in range(21)]
    rows = [
        (
            review_id,
            rng.choice(transaction_ids),
            rng.choice(outcomes),
            rng.choice(dates),
        )
        for review_id in range(3000)
    ]
    return _add_duplicates(rng, rows)


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    def to_csv_lines(rows: Sequence[tuple]) -> list[str]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            row for row in rows if "\n" not in "".join(map(str, row))
        )
        return buffer.getvalue().split("\n")

    files = {
        "raw_transactions/january.csv": to_csv_lines(
            _generate_transactions(rng, "U", 60)
        ),
        "raw_transactions/_late + 50% (é)*.csv": to_csv_lines(
            _generate_transactions(rng, "V", 40)
        ),
        "raw_transactions/../north/file=1.csv": [
            *to_csv_lines(_generate_transactions(rng, "W", 20)),
            "W1,A01,cut off",
        ],
        "raw_customer/new.csv": to_csv_lines(_generate_customers(rng)[:10]),
        "raw_account/odd.csv": EDGE_CASE_ACCOUNT_LINES,
        "raw_account/holiday.csv": [],
        "raw_rule/more.csv": to_csv_lines(
            [("T9", 'The "big", ones', "ctr_threshold", '{"min_amt": 20000}', None)]
        ),
        "raw_watchlist/more.csv": ["W90,Oren Vale,individual,IRAN,Arms,2026-02-01"],
        "receipts/done.txt": ["ok"],
        "raw_rule": ["Z,Z,ctr_threshold,{},"],
    }
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(["a,b", *lines], 1)
    ]
    return _add_duplicates(rng, rows)
