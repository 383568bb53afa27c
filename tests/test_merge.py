from collections import Counter
from datetime import date

from fundsieve.operators.merge import Scd2Policy, merge_scd2, upsert
from fundsieve.plans.star.dimensions import upsert_geography, new_calendar_days
from tests.helpers import to_multiset

MARCH, JUNE = date(2026, 3, 31), date(2026, 6, 30)


def test_upsert_preserves_keys_and_insert_only_columns_and_is_idempotent(
    spark, warehouse
):
    def run_upsert(rows, as_of):
        incoming_df = spark.createDataFrame(rows, "id string, frozen int, fresh int")
        return warehouse.replace(
            "t",
            upsert(
                warehouse.get("t"), incoming_df, ["id"], ["fresh"], as_of, key="key"
            ),
        )

    initial_df = run_upsert([("kept", 1, 1), ("changed", 1, 1), (None, 1, 1)], MARCH)
    updates = [("changed", 2, None), (None, 2, 1), ("added", 2, 2)]
    updated_df = run_upsert(updates, JUNE)

    assert to_multiset(updated_df.drop("key")) == Counter(
        [
            ("kept", 1, 1, MARCH, None),
            ("changed", 1, None, MARCH, JUNE),
            (None, 1, 1, MARCH, None),
            ("added", 2, 2, JUNE, None),
        ]
    )
    assert to_multiset(initial_df, "key", "id") < to_multiset(updated_df, "key", "id")
    assert len(to_multiset(updated_df, "key")) == 4
    assert to_multiset(run_upsert(updates, JUNE)) == to_multiset(updated_df)


def test_merge_scd2_preserves_surrogate_keys_and_applies_policy(spark, warehouse):
    policy = Scd2Policy(
        tracked=("rating",), null_is_a_value=False, overwritten=("note",)
    )

    def run_merge(rows, as_of):
        incoming_df = spark.createDataFrame(rows, "id string, rating string, note int")
        return warehouse.replace(
            "t",
            merge_scd2(warehouse.get("t"), incoming_df, ["id"], policy, as_of, "key"),
        )

    initial_df = run_merge(
        [("rerated", "Low", 1), ("unrated", "Low", 1), ("gone", "Low", 1)], MARCH
    )
    updated_df = run_merge(
        [("rerated", "High", 2), ("unrated", None, 2), ("new", None, 2)], JUNE
    )

    assert to_multiset(updated_df.drop("key")) == Counter(
        [
            ("rerated", "Low", 1, MARCH, JUNE, False),
            ("rerated", "High", 2, JUNE, None, True),
            ("unrated", "Low", 2, MARCH, None, True),
            ("gone", "Low", 1, MARCH, None, True),
            ("new", None, 2, JUNE, None, True),
        ]
    )
    assert to_multiset(initial_df, "key", "id", "effective_date") < to_multiset(
        updated_df, "key", "id", "effective_date"
    )
    assert len(to_multiset(updated_df, "key")) == 5


def test_delisted_country_loses_high_risk_flag_but_stays_sanctioned(spark, warehouse):
    transactions_df = spark.createDataFrame(
        [("Iran",), ("Syria",), (None,)], "counterparty_country_standardized string"
    )
    for listed_country, as_of in (("Iran", MARCH), ("Syria", JUNE)):
        high_risk_df = spark.createDataFrame(
            [(listed_country,), (None,)], "country string"
        )
        warehouse.replace(
            "dim_geography",
            upsert_geography(
                warehouse.get("dim_geography"), transactions_df, high_risk_df, as_of
            ),
        )

    flags = to_multiset(
        warehouse["dim_geography"],
        "country",
        "is_high_risk_country",
        "is_sanctioned_country",
    )
    assert flags == Counter(
        [("Iran", False, True), ("Syria", True, True), (None, False, False)]
    )


def test_new_calendar_days_returns_only_missing_dates(spark, warehouse):
    existing_df = warehouse.append("dim_date", new_calendar_days(None, spark, MARCH))
    new_days_summary_df = new_calendar_days(existing_df, spark, JUNE).selectExpr(
        "min(date_key)", "max(date_key)", "count(*)"
    )
    assert tuple(new_days_summary_df.first()) == (20260705, 20261003, 91)
