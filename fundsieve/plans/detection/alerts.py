"""Build scored alerts from rule hits and join investigator dispositions to them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.literals import sql_list
from fundsieve.operators.joins import flag_members, skew_aware_join, disable_broadcast
from fundsieve.plans.detection.rapid_movement import rapid_movement_hits
from fundsieve.plans.detection.rules import (
    CTR_THRESHOLD,
    HIGH_RISK_COUNTRY,
    RAPID_MOVEMENT,
    SEVERITY,
    STRUCTURING,
    Rule,
    evidence_columns,
)
from fundsieve.plans.detection.structuring import structuring_hits
from fundsieve.plans.detection.thresholds import (
    ctr_threshold_hits,
    high_risk_country_hits,
)

DETECTORS = {
    STRUCTURING: structuring_hits,
    RAPID_MOVEMENT: rapid_movement_hits,
    HIGH_RISK_COUNTRY: high_risk_country_hits,
    CTR_THRESHOLD: ctr_threshold_hits,
}

# Composite key of a hit and of the alert it raises.
ALERT_KEY = ["rule_id", "account_id", "transaction_id"]

# Components of the customer base risk score, which add up to at most 100.
RATING_POINTS = {"Medium": 15, "High": 30}
POLITICAL_EXPOSURE_POINTS = 25
HIGH_RISK_COUNTRY_POINTS = 20
CASH_BUSINESS_POINTS = 15
NEW_ACCOUNT_POINTS = 10

# Keywords that classify an occupation as a cash-intensive business.
CASH_BUSINESS_WORDS = ("restaurant", "cash", "retail")

# Alert score weights for the owner's base risk and the seven-day transaction count.
BASE_RISK_WEIGHT = 0.2
VELOCITY_WEIGHT = 2
MAX_RISK_SCORE = 100


def add_base_risk(
    customers: DataFrame, accounts: DataFrame, high_risk_countries: DataFrame
) -> DataFrame:
    """Add `customer_base_risk_score` (0 to 100) to golden customer records, as a sum of points for auditability."""
    holders = accounts.groupBy("customer_id_resolved").agg(
        F.expr("bool_or(is_new_account_flag) AS has_new_account")
    )
    with_accounts = customers.join(
        disable_broadcast(holders.filter("has_new_account")),
        "customer_id_resolved",
        "left",
    )
    flagged = flag_members(
        with_accounts,
        "country_standardized",
        high_risk_countries,
        "in_high_risk_country",
    )
    cash_patterns = sql_list(f"%{word}%" for word in CASH_BUSINESS_WORDS)
    points = {
        **{
            f"risk_rating = '{rating}'": value
            for rating, value in RATING_POINTS.items()
        },
        "pep_flag": POLITICAL_EXPOSURE_POINTS,
        "in_high_risk_country": HIGH_RISK_COUNTRY_POINTS,
        f"lower(occupation_business_type) LIKE ANY {cash_patterns}": CASH_BUSINESS_POINTS,
        "has_new_account": NEW_ACCOUNT_POINTS,
    }
    score_sql = " + ".join(
        f"if({condition}, {value}, 0)" for condition, value in points.items()
    )
    return flagged.selectExpr("*", f"{score_sql} AS customer_base_risk_score")


def owner_risk(settled_accounts: DataFrame, customer_risk: DataFrame) -> DataFrame:
    """Return the owner and the owner's base risk score for each known account."""
    scores = customer_risk.withColumnRenamed("customer_id_resolved", "customer_id")
    scored_accounts = skew_aware_join(
        settled_accounts, disable_broadcast(scores), ["customer_id"]
    )
    # Aggregating tells the optimizer that account_id is unique, so it can eliminate a join whose columns are unused.
    return scored_accounts.groupBy("account_id").agg(
        F.expr("min(customer_id) AS customer_id"),
        F.expr("min(customer_base_risk_score) AS customer_base_risk_score"),
    )


def find_hits(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run every detector and return the combined hits."""
    return combine_hits(
        {
            rule_type: detect(transactions, rules)
            for rule_type, detect in DETECTORS.items()
        }
    )


def combine_hits(hits_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union the hits of all rule types and add their severity. A transaction may match multiple rules."""
    hit_dfs = (
        hits.selectExpr(
            *ALERT_KEY,
            "alert_date",
            *evidence_columns(hits),
            f"{SEVERITY[rule_type]} AS severity",
        )
        for rule_type, hits in hits_by_type.items()
    )
    return reduce(DataFrame.unionByName, hit_dfs)


def score_alerts(hits: DataFrame, owner_risk: DataFrame) -> DataFrame:
    """Return one scored alert per hit.

    `owner_risk` is the output of `owner_risk`; unknown accounts get a base risk of 0. The alert ID is a hash of
    the rule, account and transaction IDs, so it is stable across runs.
    """
    score_sql = f"""severity
        + {BASE_RISK_WEIGHT} * coalesce(customer_base_risk_score, 0)
        + {VELOCITY_WEIGHT} * txn_count_velocity_7day"""
    key_sql = "concat_ws(':', length(rule_id), length(account_id), rule_id, account_id, transaction_id)"
    return skew_aware_join(hits, owner_risk, ["account_id"], "left").selectExpr(
        f"sha2({key_sql}, 256) AS alert_id",
        *ALERT_KEY,
        "CAST(alert_date AS DATE) AS alert_date",
        f"CAST(least({score_sql}, {MAX_RISK_SCORE}) AS DECIMAL(12, 1)) AS risk_score",
        "counterparty_country_standardized AS country",
    )


def get_latest_dispositions(case_reviews: DataFrame) -> DataFrame:
    """Return the latest `disposition` and its `disposition_date` for each reviewed transaction."""
    return (
        case_reviews.groupBy("transaction_id")
        .agg(F.expr("max(struct(disposition_date, review_id, disposition)) AS latest"))
        .selectExpr("transaction_id", "latest.disposition", "latest.disposition_date")
    )


def add_dispositions(df: DataFrame, case_reviews: DataFrame) -> DataFrame:
    """Add the latest disposition of each row's transaction, or null if the case is still open."""
    return skew_aware_join(
        df, get_latest_dispositions(case_reviews), ["transaction_id"], "left"
    )
