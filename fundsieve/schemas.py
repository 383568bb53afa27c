"""Source table schemas and the mapping of tables to warehouse layers."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_TIMESTAMP = "load_timestamp"

# Rules have no load timestamp, so ingestion tags each row with the arrival order of its source file.
LANDING_ORDER = ("load_number", "landed_at", "file_path")

# Source columns are strings so that invalid values can be loaded and flagged. These are the exceptions.
_TYPED_COLUMNS = {
    LOAD_TIMESTAMP: TimestampNTZType(),
    "review_id": LongType(),
    "disposition_date": DateType(),
    "line_no": LongType(),
    "posting_id": LongType(),
}


@dataclass(frozen=True)
class Source:
    """A source table definition: its columns in file order and its required columns."""

    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _TYPED_COLUMNS.get(name, StringType()))
                for name in self.columns
            ]
        )


# CSV feeds, keyed by target bronze table.
FEEDS = {
    "raw_customer": Source(
        columns=(
            "customer_id",
            "full_name",
            "dob",
            "ssn_id_number",
            "country",
            "occupation_business_type",
            "pep_flag",
            "risk_rating",
            "onboarding_date",
            "kyc_review_date",
            "source_system",
            LOAD_TIMESTAMP,
        ),
        required=("customer_id", LOAD_TIMESTAMP),
    ),
    "raw_account": Source(
        columns=(
            "account_id",
            "customer_id",
            "account_type",
            "open_date",
            "status",
            "source_system",
            LOAD_TIMESTAMP,
        ),
        required=("account_id", LOAD_TIMESTAMP),
    ),
    "raw_transactions": Source(
        columns=(
            "transaction_id",
            "account_id",
            "counterparty_id",
            "counterparty_name",
            "counterparty_country",
            "amount",
            "currency",
            "channel",
            "direction",
            "transaction_timestamp",
            "source_system",
            LOAD_TIMESTAMP,
        ),
        required=("transaction_id", "account_id", LOAD_TIMESTAMP),
    ),
    "raw_rule": Source(
        columns=(
            "rule_id",
            "rule_name",
            "rule_type",
            "threshold_params",
            "effective_date",
        ),
        required=("rule_id",),
    ),
    "raw_watchlist": Source(
        columns=(
            "watchlist_id",
            "entity_name",
            "entity_type",
            "country",
            "program",
            "list_date",
        ),
        required=("watchlist_id",),
    ),
}

# All source tables: the feeds, the next revision of the rule file, branch postings,
# case review dispositions, and raw extract lines awaiting ingestion.
SOURCES = {
    **FEEDS,
    "raw_rule_revision": FEEDS["raw_rule"],
    "branch_postings": Source(
        columns=("posting_id", *FEEDS["raw_transactions"].columns[1:]),
        required=("posting_id", "account_id", LOAD_TIMESTAMP),
    ),
    "case_reviews": Source(
        columns=("review_id", "transaction_id", "disposition", "disposition_date"),
        required=("review_id", "transaction_id", "disposition", "disposition_date"),
    ),
    "landed_lines": Source(
        columns=("file_path", "line_no", "line_text"),
        required=("file_path", "line_no", "line_text"),
    ),
}

# Table name prefixes for each layer. All other tables are gold.
_LAYERS = {
    "bronze": ("raw_", "case_reviews"),
    "silver": ("silver_", "customer_entity_map", "high_risk_countries", "transactions"),
    "audit": ("dq_", "excluded_", "loaded_", "rejected_lines", "unusable_rules"),
    "reports": ("kpi_",),
}


def get_layer(table: str) -> str:
    """Return the warehouse layer of `table`, which is also its parent folder name."""
    return next(
        (layer for layer, prefixes in _LAYERS.items() if table.startswith(prefixes)),
        "gold",
    )
