import random
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from fundsieve.functions.parsing import (
    parse_amount,
    parse_date,
    parse_timestamp,
    parse_yes_no,
)
from fundsieve.functions.ratios import percent, ratio
from fundsieve.functions.similarity import jaro_winkler
from fundsieve.functions.standardize import name_key, region_of, standard_country
from fundsieve.functions.times import add_months, epoch_second, month_ends

CASES = {
    parse_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "12/31/0001": date(1, 12, 31),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "13/01/2024",
                "0000-01-01",
                "2024-02-29\n",
                "",
                None,
            ]
        ),
    },
    parse_timestamp: {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        " 9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2026-03-08",
                "2026-03-08 24:00:00",
                "2026-03-08 10:00:60",
                "2026-03-08 10:00:00Z",
                None,
            ]
        ),
    },
    parse_amount: {
        " +12 ": Decimal("12.00"),
        ".005": Decimal("0.01"),
        "-2.345": Decimal("-2.35"),
        "7.": Decimal("7.00"),
        "0" * 50 + "1.004" + "9" * 50: Decimal("1.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(["9999999999999999.995", "1" * 50]),
        **dict.fromkeys(["1e3", "1,000", "$1", "NaN", ".", "-", "\t1", "１", "", None]),
    },
    parse_yes_no: {
        " ON ": True,
        "t": True,
        "1": True,
        "No": False,
        "off": False,
        "2": None,
        "": None,
        None: None,
    },
    standard_country: {
        " u.s.a. ": "US",
        "England": "UK",
        "GUINEA-BISSAU": "Guinea-Bissau",
        "UAE": "Uae",
        "CÔTE D'IVOIRE": "Côte D'ivoire",
        "korea,  (south)_x\ty": "Korea,  (South)_X\tY",
        "éire 2nd": "Éire 2nd",
        "": "",
        None: None,
    },
    region_of: {"Uae": "Middle East", "UAE": "Unmapped", None: "Unmapped"},
    name_key: {" o'Neil, jr. ": "ONEILJR", "Zoë": "ZO", "Жанна": "", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsing_and_standardization_functions(spark, function):
    df = spark.createDataFrame([(text,) for text in CASES[function]], "text string")
    assert dict(df.select("text", function("text")).collect()) == CASES[function]


def test_ratios_round_half_away_from_zero_and_handle_zero_denominator(spark):
    df = spark.range(1).selectExpr(
        percent("1", "800"),
        ratio("-5", "2", 0),
        percent("1", "0"),
        percent("999999999999", "3000000000000"),
    )
    assert tuple(df.first()) == (Decimal("0.13"), Decimal(-3), None, Decimal("33.33"))


def test_epoch_seconds_ignore_daylight_saving(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 8, hour),) for hour in (1, 2, 3)], "at timestamp_ntz"
    )
    first, second, third = (row[0] for row in df.select(epoch_second("at")).collect())
    assert (second - first, third - second) == (3600, 3600)


def test_month_arithmetic():
    assert add_months(date(2026, 6, 30), -18) == date(2024, 12, 30)
    assert add_months(date(2026, 3, 31), -18) == date(2024, 9, 30)
    assert month_ends(date(2024, 3, 30), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_jaro_winkler_matches_duckdb(spark):
    rng = random.Random(1)
    pairs = [
        tuple("".join(rng.choices("ABC", k=rng.randint(1, 12))) for _ in range(2))
        for _ in range(400)
    ]
    scored = spark.createDataFrame(pairs, "a string, b string").withColumn(
        "score", jaro_winkler("a", "b")
    )
    # DuckDB does not apply the prefix bonus to low scores, so only high scores are comparable.
    similar_pairs = scored.filter(F.col("score") > 0.83).collect()
    assert len(similar_pairs) > 10
    for a, b, score in similar_pairs:
        assert score == pytest.approx(
            duckdb.execute("SELECT jaro_winkler_similarity(?, ?)", [a, b]).fetchall()[
                0
            ][0]
        )
