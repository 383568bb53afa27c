"""Build the three fact tables: transactions, alerts, and month-end customer risk snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join, disable_broadcast
from fundsieve.operators.merge import get_new_rows, upsert
from fundsieve.operators.ranking import first_per_key
from fundsieve.operators.sieve import sift, with_keys
from fundsieve.sources.scratch import materialize
from fundsieve.sources.tables import Tables

# An alert breaches the SLA if its disposition takes more than this many days.
SERVICE_LEVEL_DAYS = 30

# Maps each surrogate key to its dimension table and business key.
_DIMENSION_BY_KEY = {
    "account_key": ("dim_account", "account_id"),
    "customer_key": ("dim_customer", "customer_id"),
    "geo_key": ("dim_geography", "country"),
    "rule_key": ("dim_rule", "rule_id"),
}

_TRANSACTION_DETAIL_COLUMNS = (
    "account_key",
    "geo_key",
    "date_key",
    "amount_usd",
    "channel",
    "direction",
)


def build_transaction_facts(
    transactions: DataFrame,
    dimensions: Tables,
    structuring_hits: DataFrame,
    rapid_movement_hits: DataFrame,
) -> DataFrame:
    """Build one fact row per transaction ID from its earliest loaded row with a known account, country and date."""
    facts = first_per_key(
        _join_dimensions(transactions, dimensions), ["transaction_id"], "load_timestamp"
    )
    facts = facts.selectExpr(
        "transaction_id AS transaction_key", *_TRANSACTION_DETAIL_COLUMNS
    )
    # The facts are already partitioned by transaction ID, so regular joins shuffle only the hits.
    for flag, hits in (
        ("structuring_flag", structuring_hits),
        ("rapid_movement_flag", rapid_movement_hits),
    ):
        flagged = (
            hits.selectExpr("transaction_id AS transaction_key")
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        facts = facts.join(flagged, "transaction_key", "left").fillna({flag: False})
    return facts


def build_transaction_facts_bulk(
    transactions: DataFrame,
    duplicate_ids: DataFrame,
    dimensions: Tables,
    structuring_hits: DataFrame,
    rapid_movement_hits: DataFrame,
) -> DataFrame:
    """Build the same rows as `build_transaction_facts`, optimized for a table that is cheap to scan twice.

    Rows with a unique ID and no rule hit need no deduplication or flag lookup, so they skip the shuffle by ID.
    """
    hit_ids = structuring_hits.select("transaction_id").union(
        rapid_movement_hits.select("transaction_id")
    )
    candidates, passthrough = sift(transactions, duplicate_ids.union(hit_ids))
    default_flags = "false AS structuring_flag", "false AS rapid_movement_flag"
    return build_transaction_facts(
        candidates, dimensions, structuring_hits, rapid_movement_hits
    ).unionByName(
        _join_dimensions(passthrough, dimensions).selectExpr(
            "transaction_id AS transaction_key",
            *_TRANSACTION_DETAIL_COLUMNS,
            *default_flags,
        )
    )


def find_merge_candidates(
    existing: DataFrame,
    transactions: DataFrame,
    structuring_hits: DataFrame,
    rapid_movement_hits: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return existing fact rows whose flags differ from the hits, and the transactions with those IDs or new ones.

    Only these rows can change the fact table. Looking them up by ID avoids shuffling either table in full.
    """
    flags = (
        structuring_hits.selectExpr(
            "transaction_id AS transaction_key", "true AS is_structuring"
        )
        .union(rapid_movement_hits.selectExpr("transaction_id", "false"))
        .groupBy("transaction_key")
        .agg(
            F.expr("bool_or(is_structuring) AS structures"),
            F.expr("bool_or(NOT is_structuring) AS moves"),
        )
    )
    is_flagged = F.expr("structuring_flag OR rapid_movement_flag")
    new_hits, _ = sift(existing.filter(~is_flagged), flags.select("transaction_key"))
    outdated = (
        existing.filter(is_flagged)
        .union(new_hits)
        .join(flags, "transaction_key", "left")
        .filter(
            "structuring_flag != (structures IS TRUE) OR rapid_movement_flag != (moves IS TRUE)"
        )
    )
    outdated = materialize(outdated.select(existing.columns), "outdated-facts")
    existing_ids = existing.selectExpr("transaction_key AS transaction_id")
    new_ids = transactions.select("transaction_id").join(
        disable_broadcast(existing_ids), "transaction_id", "left_anti"
    )
    return outdated, with_keys(
        transactions,
        materialize(new_ids.union(outdated.select("transaction_key")), "open-ids"),
    )


def find_transaction_changes(
    existing: DataFrame | None, incoming: DataFrame, as_of: date
) -> DataFrame:
    """Return the transaction facts to upsert: new rows, and existing rows whose detection flags changed.

    Other columns of an existing row are never updated, even if the source sends a corrected amount.
    """
    update_columns = ["structuring_flag", "rapid_movement_flag"]
    return upsert(
        existing,
        incoming,
        ["transaction_key"],
        update_columns,
        as_of,
        changes_only=True,
    )


def build_alert_facts(alerts: DataFrame, dimensions: Tables) -> DataFrame:
    """Build one fact row per alert with a known account and dates in the date dimension, including open alerts."""
    dim_date = dimensions["dim_date"]
    disposition_dates = dim_date.selectExpr(
        "full_date AS disposition_date", "date_key AS disposition_date_key"
    )
    days_to_disposition = "datediff(disposition_date, alert_date)"
    enriched = (
        alerts.join(dimensions["dim_rule"].selectExpr("rule_id", "rule_key"), "rule_id")
        .join(dim_date.selectExpr("full_date AS alert_date", "date_key"), "alert_date")
        .join(disposition_dates, "disposition_date", "left")
        .filter("disposition_date IS NULL OR disposition_date_key IS NOT NULL")
        .join(
            dimensions["dim_geography"].selectExpr("country", "geo_key"),
            "country",
            "left",
        )
    )
    return skew_aware_join(
        enriched,
        dimensions["dim_account"].selectExpr("account_id", "account_key"),
        ["account_id"],
    ).selectExpr(
        "alert_id AS alert_key",
        "rule_key",
        "account_key",
        "transaction_id",
        "date_key",
        "disposition_date_key",
        "geo_key",
        "risk_score",
        "disposition <=> 'sar_filed' AS alert_to_sar_flag",
        f"{days_to_disposition} > {SERVICE_LEVEL_DAYS} AS is_sla_overdue_flag",
        f"{days_to_disposition} AS time_to_disposition_days",
        "disposition",
    )


def new_risk_snapshots(
    existing: DataFrame | None, fact_alerts: DataFrame, dimensions: Tables, as_of: date
) -> DataFrame:
    """Return new risk snapshots, one per customer and month end with an alert on that exact date.

    A snapshot is skipped if it already exists for any SCD2 version of the customer.
    """
    month_ends = dimensions["dim_date"].filter("is_month_end")
    versions = disable_broadcast(
        dimensions["dim_customer"].select(
            "customer_key", "customer_id", "customer_base_risk_score"
        )
    )
    snapshots = (
        fact_alerts.join(month_ends, "date_key", "left_semi")
        .join(disable_broadcast(dimensions["dim_account"]), "account_key")
        .groupBy("customer_key", "date_key")
        .agg(F.expr("count_if(alert_to_sar_flag) AS sars"))
        .join(versions, "customer_key")
        .selectExpr(
            "customer_key",
            "customer_id",
            "date_key",
            "customer_base_risk_score AS customer_risk_score",
            "sum(sars) OVER (PARTITION BY customer_key ORDER BY date_key) AS cumulative_sar_count",
        )
    )
    existing_snapshots = (
        None if existing is None else existing.join(versions, "customer_key")
    )
    return get_new_rows(
        existing_snapshots, snapshots, ["customer_id", "date_key"], as_of
    ).drop("customer_id")


def with_business_keys(df: DataFrame, dimensions: Tables, *keys: str) -> DataFrame:
    """Replace the surrogate `keys` with their business keys, preserving column order."""
    resolved = df
    for key in keys:
        dimension, business_key = _DIMENSION_BY_KEY[key]
        resolved = resolved.join(
            dimensions[dimension].selectExpr(key, business_key), key, "left"
        )
    return resolved.selectExpr(
        *(_DIMENSION_BY_KEY[name][1] if name in keys else name for name in df.columns)
    )


def _join_dimensions(transactions: DataFrame, dimensions: Tables) -> DataFrame:
    # Use null-safe equality: with `=`, Spark adds null filters that parse each row's country and timestamp again.
    countries = dimensions["dim_geography"].filter("country IS NOT NULL")
    return (
        transactions.join(
            countries, F.expr("counterparty_country_standardized <=> country")
        )
        .join(dimensions["dim_date"], F.expr("transaction_date <=> full_date"))
        .join(dimensions["dim_account"], "account_id")
    )
