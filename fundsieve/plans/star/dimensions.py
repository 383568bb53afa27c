"""Build the six dimension tables. Each builder takes the existing dimension first, or None on the initial load.

The date and watchlist dimensions are append-only, so their builders return only the new rows. The others
return the full dimension.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.functions.standardize import region_of
from fundsieve.functions.times import add_months, date_key
from fundsieve.operators.joins import flag_members, disable_broadcast
from fundsieve.operators.merge import Scd2Policy, merge_scd2, get_new_rows, upsert

# The date dimension covers the monitored history and extends past the latest expected disposition date.
HISTORY_MONTHS = 18
FORWARD_DAYS = 95

# Customer SCD2 policies: track the rating only, track the rating and overwrite the details, or track both.
_DETAIL_COLUMNS = ("pep_flag", "country_standardized", "business_type")
RATING_HISTORY = Scd2Policy(tracked=("risk_rating",), null_is_a_value=False)
RATING_HISTORY_CURRENT_DETAILS = Scd2Policy(
    tracked=("risk_rating",),
    null_is_a_value=False,
    overwritten=(*_DETAIL_COLUMNS, "customer_base_risk_score"),
)
FULL_HISTORY = Scd2Policy(
    tracked=("risk_rating", *_DETAIL_COLUMNS), null_is_a_value=True
)


def calendar_range(as_of: date) -> tuple[date, date]:
    """Return the inclusive start and end dates that the date dimension must cover for a run."""
    return add_months(as_of, -HISTORY_MONTHS), as_of + timedelta(days=FORWARD_DAYS)


def new_calendar_days(
    existing: DataFrame | None, spark: SparkSession, as_of: date
) -> DataFrame:
    """Return rows for the dates in `calendar_range` that are missing from the date dimension."""
    start_date, end_date = calendar_range(as_of)
    days = (
        spark.range((end_date - start_date).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{start_date}', CAST(id AS INT)) AS full_date")
        .withColumn("date_key", date_key("full_date"))
        .selectExpr(
            "date_key",
            "full_date",
            "month(full_date) AS month",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "month(full_date) != month(full_date + 1) AS is_month_end",
            "quarter(full_date) != quarter(full_date + 1) AS is_quarter_end",
        )
    )
    return get_new_rows(existing, days, ["date_key"], as_of)


def upsert_geography(
    existing: DataFrame | None,
    transactions: DataFrame,
    high_risk_countries: DataFrame,
    as_of: date,
) -> DataFrame:
    """Upsert the geography dimension, with one row per counterparty country seen to date, including null.

    The high-risk flag reflects the current watchlist. The sanctioned flag stays set once a country has been listed.
    """
    seen = transactions.selectExpr(
        "counterparty_country_standardized AS country", "false AS was_sanctioned"
    )
    if existing is not None:
        seen = seen.unionByName(
            existing.selectExpr("country", "is_sanctioned_country AS was_sanctioned")
        )
    countries = seen.groupBy("country").agg(
        F.expr("bool_or(was_sanctioned) AS was_sanctioned")
    )
    incoming = flag_members(
        countries, "country", high_risk_countries, "is_high_risk_country"
    ).select(
        "country",
        region_of("country").alias("region"),
        "is_high_risk_country",
        F.expr("is_high_risk_country OR was_sanctioned AS is_sanctioned_country"),
    )
    update_columns = ["region", "is_high_risk_country", "is_sanctioned_country"]
    return upsert(existing, incoming, ["country"], update_columns, as_of, key="geo_key")


def upsert_rules(
    existing: DataFrame | None, raw_rule: DataFrame, as_of: date
) -> DataFrame:
    """Upsert one row per rule. For existing rules, update the name and thresholds but not the type."""
    incoming = raw_rule.selectExpr(
        "rule_id", "rule_name", "rule_type", "threshold_params"
    )
    return upsert(
        existing,
        incoming,
        ["rule_id"],
        ["rule_name", "threshold_params"],
        as_of,
        key="rule_key",
    )


def new_watchlist_entries(
    existing: DataFrame | None,
    watchlist: DataFrame,
    dim_geography: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return watchlist entries whose country is in the geography dimension and whose name is not yet loaded."""
    matched = watchlist.join(dim_geography, F.expr("country_standardized = country"))
    incoming = matched.selectExpr("entity_name_standardized", "geo_key", "program")
    return get_new_rows(
        existing, incoming, ["entity_name_standardized"], as_of, key="watchlist_key"
    )


def merge_customers_scd2(
    existing: DataFrame | None,
    scored_customers: DataFrame,
    as_of: date,
    policy: Scd2Policy = RATING_HISTORY,
) -> DataFrame:
    """Merge resolved customers into the SCD2 dimension, adding a version when a column tracked by `policy` changes."""
    incoming = scored_customers.selectExpr(
        "customer_id_resolved AS customer_id",
        "risk_rating",
        "pep_flag",
        "country_standardized",
        "occupation_business_type AS business_type",
        "CAST(customer_base_risk_score AS DECIMAL(5, 2)) AS customer_base_risk_score",
    )
    return merge_scd2(
        existing, incoming, ["customer_id"], policy, as_of, key="customer_key"
    )


def upsert_accounts(
    existing: DataFrame | None,
    deduplicated_accounts: DataFrame,
    dim_customer: DataFrame,
    as_of: date,
) -> DataFrame:
    """Upsert one row per account, referencing the current customer version. The account type is never updated."""
    current_customers = dim_customer.filter("is_current").selectExpr(
        "customer_id", "customer_key"
    )
    incoming = deduplicated_accounts.join(
        disable_broadcast(current_customers), "customer_id"
    ).selectExpr(
        "account_id", "customer_key", "account_type", "is_new_account_flag", "status"
    )
    update_columns = ["customer_key", "is_new_account_flag", "status"]
    return upsert(
        existing, incoming, ["account_id"], update_columns, as_of, key="account_key"
    )
