"""Account parsing, deduplication and linking to resolved customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.parsing import is_unparseable, parse_date
from fundsieve.operators.joins import skew_aware_join, disable_broadcast
from fundsieve.operators.ranking import get_duplicate_rows, first_per_key

NEW_ACCOUNT_DAYS = 90

# Sort order for an account's conflicting records. The first record is kept.
_DEDUP_ORDER = (
    "open_date DESC NULLS LAST, customer_id_resolved, load_timestamp DESC, "
    "account_type NULLS LAST, status NULLS LAST"
)


def parse_accounts(
    raw_account: DataFrame, entity_map: DataFrame, as_of: date
) -> DataFrame:
    """Return one typed row per account record with a known customer, including the account's age on `as_of`."""
    owners = entity_map.groupBy("customer_id").agg(
        F.expr("min(customer_id_resolved) AS customer_id_resolved")
    )
    age_sql = f"datediff(DATE '{as_of}', parsed_open_date)"
    return (
        skew_aware_join(raw_account, disable_broadcast(owners), ["customer_id"])
        .withColumn("parsed_open_date", parse_date("open_date"))
        .selectExpr(
            "account_id",
            "customer_id_resolved",
            "lower(trim(account_type)) AS account_type",
            "parsed_open_date AS open_date",
            f"{is_unparseable('open_date', 'parsed_open_date')} AS is_open_date_unparseable",
            f"{age_sql} AS account_age_days",
            f"{age_sql} < {NEW_ACCOUNT_DAYS} AS is_new_account_flag",
            "lower(trim(status)) AS status",
            "load_timestamp",
        )
    )


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep one record per account id. The surviving record's customer is the account owner."""
    return first_per_key(accounts, ["account_id"], _DEDUP_ORDER).selectExpr(
        "account_id",
        "customer_id_resolved AS customer_id",
        "account_type",
        "is_new_account_flag",
        "status",
    )


def superseded_accounts(accounts: DataFrame) -> DataFrame:
    """Return the duplicate records that `deduplicate_accounts` drops."""
    return get_duplicate_rows(accounts, ["account_id"], _DEDUP_ORDER)
