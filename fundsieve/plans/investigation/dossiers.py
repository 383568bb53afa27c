"""Investigation context for each alert: the customer's recent activity, prior alerts and prior SARs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import skew_aware_join
from fundsieve.sources.scratch import materialize
from fundsieve.sources.tables import Tables

LOOK_BACK_DAYS = 90

# Maps each total column to the filter for the transactions it sums.
_TOTALS = {
    "credit_total": "direction = 'credit'",
    "debit_total": "direction = 'debit'",
    "cash_total": "channel = 'CASH'",
    "high_risk_total": "is_high_risk_country",
}
_METRIC_COLUMNS = [
    "transaction_count",
    "country_count",
    *_TOTALS,
    "prior_alerts",
    "prior_sars",
]

# Transactions are pre-filtered against look-back windows using periods of 2 ** _PERIOD_BITS days.
_PERIOD_BITS = 4


def compile_dossiers(gold: Tables) -> DataFrame:
    """Return each alert with its customer's metrics for the `LOOK_BACK_DAYS` days ending on the alert date.

    To avoid a range join between alerts and transactions, each event becomes one delta on the day it enters the
    window and another on the day it leaves. A running sum of the deltas per customer then yields the metrics.
    """
    dates = gold["dim_date"].selectExpr("date_key", "full_date AS day")
    accounts = gold["dim_account"].select("account_key", "account_id", "customer_key")
    customers = gold["dim_customer"].select("customer_key", "customer_id")
    owners = materialize(
        skew_aware_join(accounts, customers, ["customer_key"]), "owners"
    )
    alerts = (
        skew_aware_join(gold["fact_alerts"], owners, ["account_key"])
        .join(gold["dim_rule"].select("rule_key", "rule_id"), "rule_key")
        .join(dates, "date_key")
    )
    alerts = materialize(alerts, "owned-alerts")
    events = _daily_activity(gold, owners, dates, alerts).unionByName(
        _daily_alerts(alerts), allowMissingColumns=True
    )
    window_spec = "PARTITION BY customer_id ORDER BY day"
    running_totals = (
        f"coalesce(sum({name}) OVER ({window_spec}), 0) AS {name}"
        for name in _METRIC_COLUMNS
    )
    # Each customer has at most one row per day and country here. The remaining steps reuse this shuffle.
    metrics = (
        _to_window_deltas(events.repartition("customer_id"))
        .groupBy("customer_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("alerts", *_METRIC_COLUMNS)))
        .selectExpr("customer_id", "day", "alerts", *running_totals)
        .filter("alerts > 0")
    )
    return skew_aware_join(alerts, metrics, ["customer_id", "day"]).selectExpr(
        "rule_id",
        "account_id",
        "transaction_id",
        "customer_id",
        "day AS alert_date",
        "risk_score",
        *(
            f"CAST({name} AS DECIMAL(28, 2)) AS {name}" if name in _TOTALS else name
            for name in _METRIC_COLUMNS
        ),
    )


def _daily_activity(
    gold: Tables, owners: DataFrame, dates: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate transactions by customer, day and country, for periods overlapping the customer's look-back windows."""

    def period_bit_sql(days_before: int) -> str:
        """Return SQL for a period's bit in the mask. Periods 64 apart collide, which only loosens the pre-filter."""
        return f"shiftleft(1L, shiftright(unix_date(day) - {days_before}, {_PERIOD_BITS}) & 63)"

    mask_sql = " | ".join(
        map(
            period_bit_sql,
            (*range(0, LOOK_BACK_DAYS, 1 << _PERIOD_BITS), LOOK_BACK_DAYS - 1),
        )
    )
    masks = alerts.groupBy("customer_id").agg(F.expr(f"bit_or({mask_sql}) AS periods"))
    return (
        skew_aware_join(
            gold["fact_transactions"],
            skew_aware_join(owners, masks, ["customer_id"]),
            ["account_key"],
        )
        .join(dates, "date_key")
        .filter(f"(periods & {period_bit_sql(0)}) != 0")
        .join(
            gold["dim_geography"].select("geo_key", "is_high_risk_country"), "geo_key"
        )
        .groupBy("customer_id", "day", "geo_key")
        .agg(
            F.expr("count(*) AS transaction_count"),
            *(
                F.expr(f"sum(amount_usd) FILTER (WHERE {condition}) AS {name}")
                for name, condition in _TOTALS.items()
            ),
        )
    )


def _daily_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts and increments to the prior alert and SAR counts, per customer and day.

    An alert counts as prior from the next day, and a SAR from the day after both the alert and its disposition.
    """
    sar_start_sql = (
        "if(alert_to_sar_flag, day + greatest(time_to_disposition_days, 0) + 1, NULL)"
    )
    count_columns = "alerts", "prior_alerts", "prior_sars"
    stack_sql = f"stack(3, day, 1, 0, 0, day + 1, 0, 1, 0, {sar_start_sql}, 0, 0, 1) AS (day, {', '.join(count_columns)})"
    daily = (
        alerts.selectExpr("customer_id", stack_sql)
        .filter("day IS NOT NULL")
        .groupBy("customer_id", "day")
    )
    return daily.agg(*(F.sum(name).alias(name) for name in count_columns))


def _to_window_deltas(events: DataFrame) -> DataFrame:
    """Convert events to signed deltas on the days they enter and leave the look-back window.

    Alert rows, which have a null `geo_key`, never expire.
    """
    # Each occurrence of a country counts until the next one or until it expires, so the country is counted once.
    expiry_day = f"day + {LOOK_BACK_DAYS}"
    next_occurrence = "lead(day) OVER (PARTITION BY customer_id, geo_key ORDER BY day)"
    stack_sql = f"stack(3, day, 1, nvl2(geo_key, 1, 0), {expiry_day}, -1, 0, country_end, 0, -1)"
    delta_exprs = (
        f"sign * {name} AS {name}"
        for name in ("alerts", *_METRIC_COLUMNS)
        if name != "country_count"
    )
    return (
        events.selectExpr("*", f"least({next_occurrence}, {expiry_day}) AS country_end")
        .selectExpr("*", f"{stack_sql} AS (changed_on, sign, country_count)")
        .filter("sign = 1 OR geo_key IS NOT NULL")
        .selectExpr("customer_id", "changed_on AS day", "country_count", *delta_exprs)
    )
