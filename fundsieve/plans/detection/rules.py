"""Parse and validate the rule table's JSON thresholds, and apply them to transactions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.parsing import PLAIN_NUMBER, matches_pattern
from fundsieve.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from fundsieve.schemas import LANDING_ORDER
from fundsieve.sources.scratch import materialize

STRUCTURING = "structuring"
RAPID_MOVEMENT = "rapid_movement"
HIGH_RISK_COUNTRY = "high_risk_country"
CTR_THRESHOLD = "ctr_threshold"

# Points that each rule type contributes to an alert's risk score.
SEVERITY = {
    STRUCTURING: 40,
    RAPID_MOVEMENT: 35,
    HIGH_RISK_COUNTRY: 20,
    CTR_THRESHOLD: 15,
}
DEFAULT_SEVERITY = 10

REQUIRED_PARAMETERS = {
    STRUCTURING: ("min_amt", "max_amt", "window_hrs", "min_count"),
    RAPID_MOVEMENT: ("window_days", "min_pct_outbound", "min_amt"),
    HIGH_RISK_COUNTRY: ("min_amt",),
    CTR_THRESHOLD: ("min_amt",),
}

PARAMETERS = (
    "min_amt",
    "max_amt",
    "window_hrs",
    "min_count",
    "window_days",
    "min_pct_outbound",
)

# Clamping bounds, far above any amount, share, count or duration in the data.
_THRESHOLD_BOUNDS = {
    "amount": 10**20,
    "share": 10**19,
    "count": 10**18,
    "seconds": 10**12,
}

_RULE_INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount_usd",
    "direction",
    "transaction_timestamp",
    "load_timestamp",
    "is_high_risk_counterparty_country",
)

# Transaction columns passed through to hits when present in the input.
_EVIDENCE_COLUMNS = ("counterparty_country_standardized", "txn_count_velocity_7day")


def clamp_threshold(value: int | Decimal, unit: str) -> int | Decimal:
    """Clamp `value` to fit Spark's types without changing how it compares with any value in the data."""
    return max(-_THRESHOLD_BOUNDS[unit], min(value, _THRESHOLD_BOUNDS[unit]))


@dataclass(frozen=True)
class Rule:
    """A validated rule with unclamped thresholds. Parameters that its type does not use are None."""

    rule_id: str
    rule_type: str
    min_amt: int
    max_amt: int | None = None
    window_hrs: int | None = None
    min_count: int | None = None
    window_days: int | None = None
    min_pct_outbound: Decimal | None = None

    @property
    def window_seconds(self) -> int:
        seconds = (
            self.window_hrs * SECONDS_PER_HOUR
            if self.rule_type == STRUCTURING
            else self.window_days * SECONDS_PER_DAY
        )
        return clamp_threshold(seconds, "seconds")

    @property
    def outbound_share(self) -> Fraction:
        return Fraction(clamp_threshold(self.min_pct_outbound, "share"))

    @property
    def smallest_amount(self) -> int:
        """Lower bound on the transaction amounts in scope for this rule."""
        if self.rule_type != RAPID_MOVEMENT:
            return clamp_threshold(self.min_amt, "amount")
        if self.min_pct_outbound < 0 or self.min_amt < 0:
            return -_THRESHOLD_BOUNDS["amount"]
        return clamp_threshold(
            min(self.min_amt, floor(self.min_amt * self.outbound_share)), "amount"
        )


def deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule, with the name and thresholds of its latest landed row and the type of its first."""
    landing_order = [name for name in LANDING_ORDER if name in rules_df.columns]
    version_fields = ", ".join(
        [*landing_order, "threshold_params", "rule_type", "rule_name"]
    )
    return (
        rules_df.groupBy("rule_id")
        .agg(
            F.expr(f"min(struct({version_fields})) AS first"),
            F.expr(f"max(struct({version_fields})) AS latest"),
        )
        .select(
            "rule_id", "latest.rule_name", "first.rule_type", "latest.threshold_params"
        )
    )


def read_parameters(rules_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a numeric column for each of `names`, plus `params`, which is null unless the JSON is a single object."""
    fields = ", ".join(f"{name}: VARIANT" for name in names)
    # Spark ignores anything after the first JSON value. Wrapping the input in an array that ends with a sentinel
    # forces a full parse. The sentinel is a hash of the input, so the input itself cannot contain it.
    sentinel = "sha2(threshold_params, 256)"
    parsed = F.from_json(
        F.expr(
            f"""concat('[', threshold_params, ', {{"seal": "', {sentinel}, '"}}]')"""
        ),
        f"ARRAY<STRUCT<{fields}, seal: STRING>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    params = f"if(size(listed) = 2 AND get(listed, 1).seal = {sentinel}, get(listed, 0), NULL) AS params"
    return (
        rules_df.withColumn("listed", parsed)
        .selectExpr("*", params)
        .selectExpr("*", *map(_numeric_parameter_sql, names))
    )


def parse_rules(rules_df: DataFrame) -> DataFrame:
    """Return each rule's severity, parameters and status: unknown_type, bad_json, missing_parameter or usable.

    A parameter is a top-level JSON number or a plain numeric string. All except
    `min_pct_outbound` are rounded half away from zero to integers.
    """
    severity_cases = " ".join(
        f"WHEN '{rule_type}' THEN {points}" for rule_type, points in SEVERITY.items()
    )
    completeness_cases = " ".join(
        f"WHEN '{rule_type}' THEN {' AND '.join(f'{name} IS NOT NULL' for name in names)}"
        for rule_type, names in REQUIRED_PARAMETERS.items()
    )
    return (
        read_parameters(rules_df, PARAMETERS)
        .selectExpr("*", f"CASE rule_type {completeness_cases} END AS is_complete")
        .selectExpr(
            "rule_id",
            "rule_type",
            f"CASE rule_type {severity_cases} ELSE {DEFAULT_SEVERITY} END AS severity",
            *PARAMETERS,
            """CASE WHEN is_complete IS NULL THEN 'unknown_type'
                    WHEN params IS NULL THEN 'bad_json'
                    WHEN NOT is_complete THEN 'missing_parameter'
                    ELSE 'usable'
               END AS status""",
        )
    )


def collect_usable_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the usable rules to the driver. `rules_df` must have one row per rule.

    Rules are hand-written configuration and do not grow with the data. They are inlined in the query plan, since
    joining them to the transactions would require a cross join.
    """
    rows = (row for row in parse_rules(rules_df).collect() if row.status == "usable")
    return [
        Rule(row.rule_id, row.rule_type, **_required_parameters(row.asDict()))
        for row in sorted(rows)
    ]


def filter_rules_by_type(rules: Iterable[Rule], *rule_types: str) -> list[Rule]:
    return [rule for rule in rules if rule.rule_type in rule_types]


def filter_in_scope(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the transactions in scope for any of the rules, typically a few percent of the total."""
    if not rules:
        return transactions.filter("false")
    # The overall lower bound is pushed down to the Parquet scan, so most rows never reach the OR predicates.
    min_amount = min(rule.smallest_amount for rule in rules)
    types = sorted({rule.rule_type for rule in rules})
    scope_sql = " OR ".join(
        _scope_filter_sql(rule_type, filter_rules_by_type(rules, rule_type))
        for rule_type in types
    )
    return transactions.filter(f"amount_usd >= {min_amount} AND ({scope_sql})")


def materialize_in_scope(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Materialize the required columns of the in-scope transactions, so that all rules share one full scan."""
    columns = [*_RULE_INPUT_COLUMNS, *evidence_columns(transactions)]
    return materialize(
        filter_in_scope(transactions, rules).selectExpr(*columns),
        "screened-transactions",
    )


def cross_join_settings(
    df: DataFrame, settings: Sequence[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Repeat each row once per rule setting, adding the setting's values as the columns in `schema` (name to type)."""
    settings_json = json.dumps(
        [dict(zip(schema, setting, strict=True)) for setting in settings], default=str
    )
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return df.select(
        "*", F.inline(F.from_json(F.lit(settings_json), f"ARRAY<STRUCT<{fields}>>"))
    )


def evidence_columns(transactions: DataFrame) -> list[str]:
    """Return the columns to pass through to hits, so that alerts avoid a join back to all transactions."""
    return [name for name in _EVIDENCE_COLUMNS if name in transactions.columns]


def _scope_filter_sql(rule_type: str, rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that matches every transaction in scope for the given rules of one type."""
    min_amount_filter = f"amount_usd >= {min(rule.smallest_amount for rule in rules)}"
    if rule_type == STRUCTURING:
        return f"{min_amount_filter} AND amount_usd <= {clamp_threshold(max(rule.max_amt for rule in rules), 'amount')}"
    if rule_type == HIGH_RISK_COUNTRY:
        return f"{min_amount_filter} AND is_high_risk_counterparty_country"
    return min_amount_filter


def _numeric_parameter_sql(name: str) -> str:
    """Build a SQL expression that casts a parameter to a number, or to null if its JSON value is not numeric."""
    value = f"params.{name}"
    data_type = "DOUBLE" if name == "min_pct_outbound" else "DECIMAL(38, 0)"
    is_numeric_string = matches_pattern(f"CAST({value} AS STRING)", PLAIN_NUMBER)
    is_number = f"if(schema_of_variant({value}) = 'STRING', {is_numeric_string}, to_json({value}) RLIKE '^-?[0-9]')"
    return f"if({is_number}, try_cast({value} AS {data_type}), NULL) AS {name}"


def _required_parameters(rule: Mapping[str, object]) -> dict[str, int | Decimal]:
    names = REQUIRED_PARAMETERS[rule["rule_type"]]
    return {
        name: (
            Decimal(str(rule[name])) if name == "min_pct_outbound" else int(rule[name])
        )
        for name in names
    }
