"""Customer parsing, entity resolution and golden records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.parsing import (
    is_tax_number,
    is_unparseable,
    parse_date,
    parse_yes_no,
)
from fundsieve.functions.standardize import name_key, standard_country
from fundsieve.operators.joins import null_safe_equal, disable_broadcast

# Survivorship rules: the aggregate applied independently to each column when merging a customer's records.
_SURVIVORSHIP = {
    "full_name": "min",
    "dob": "min",
    "is_dob_unparseable": "bool_or",
    "ssn_id_number": "min",
    "country_raw": "min",
    "occupation_business_type": "min",
    "pep_flag": "bool_or",
    "is_pep_flag_unparseable": "bool_or",
    "risk_rating": "min",
    "onboarding_date": "min",
    "kyc_review_date": "min",
}


def parse_customers(raw_customer: DataFrame) -> DataFrame:
    """Return one typed row per raw record, flagging unparseable `dob` and `pep_flag` values."""
    parsed = raw_customer.withColumns(
        {
            "parsed_dob": parse_date("dob"),
            "parsed_pep_flag": parse_yes_no("pep_flag"),
            "onboarding_date": parse_date("onboarding_date"),
            "kyc_review_date": parse_date("kyc_review_date"),
        }
    )
    return parsed.selectExpr(
        "customer_id",
        "trim(full_name) AS full_name",
        "parsed_dob AS dob",
        f"{is_unparseable('dob', 'parsed_dob')} AS is_dob_unparseable",
        "trim(ssn_id_number) AS ssn_id_number",
        "trim(country) AS country_raw",
        "trim(occupation_business_type) AS occupation_business_type",
        "parsed_pep_flag AS pep_flag",
        f"{is_unparseable('pep_flag', 'parsed_pep_flag')} AS is_pep_flag_unparseable",
        "trim(risk_rating) AS risk_rating",
        "onboarding_date",
        "kyc_review_date",
    )


def extract_match_keys(customers: DataFrame) -> DataFrame:
    """Return each parsed record's customer id and match keys: name key and birth date."""
    return customers.select(
        "customer_id", name_key("full_name").alias("name_key"), "dob"
    )


def resolve_entities(customers: DataFrame) -> DataFrame:
    """Map each parsed record to the lowest customer id with the same name key and birth date.

    Matching is null-safe, so records without a name form one large group. An aggregate and a join handle this
    skew, whereas a window would sort the whole group in a single task.
    """
    records = extract_match_keys(customers)
    canonical_ids = (
        records.groupBy("name_key", "dob")
        .agg(
            F.expr("min(customer_id) AS leader_id"),
            F.expr("max(customer_id) AS last_id"),
        )
        .filter("leader_id < last_id")
    )
    return (
        records.alias("record")
        .join(
            disable_broadcast(canonical_ids).alias("leader"),
            null_safe_equal("record", "leader", ["name_key", "dob"]),
            "left",
        )
        .selectExpr(
            "customer_id", "coalesce(leader_id, customer_id) AS customer_id_resolved"
        )
    )


def build_golden_customers(
    customers: DataFrame, entity_map: DataFrame, as_of: date
) -> DataFrame:
    """Build one golden record per resolved customer by merging the records of every id that maps to it."""
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in _SURVIVORSHIP.items()
    ]
    # Pre-aggregate by id to avoid join fan-out on heavily duplicated ids.
    merged = (
        entity_map.distinct()
        .join(
            disable_broadcast(customers.groupBy("customer_id").agg(*agg_exprs)),
            "customer_id",
        )
        .groupBy("customer_id_resolved")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(customer_id)), ';') AS customer_id_raw_list"
            ),
            *agg_exprs,
        )
    )
    return merged.withColumn(
        "country_standardized", standard_country("country_raw")
    ).selectExpr(
        "customer_id_resolved",
        "customer_id_raw_list",
        "full_name AS full_name_standardized",
        "dob",
        "is_dob_unparseable",
        f"{as_of.year} - year(dob) AS age_years",
        "ssn_id_number",
        f"{is_tax_number('ssn_id_number')} AS is_id_format_valid",
        "country_standardized",
        "occupation_business_type",
        "occupation_business_type IS NULL AS is_business_type_missing",
        "pep_flag",
        "is_pep_flag_unparseable",
        "risk_rating",
        "onboarding_date",
        "kyc_review_date",
    )
