"""Profiling and comparison reports for the tables persisted by a build."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.jobs.recipes import DIMENSIONS, EXCLUSION_LOGS, FACTS
from fundsieve.operators.sieve import sift
from fundsieve.sources.tables import Tables

_SILVER_KEYS = {
    "customer_entity_map": "customer_id",
    "silver_customer": "customer_id_resolved",
    "silver_account": "account_id",
    "silver_watchlist": "watchlist_id",
    "high_risk_countries": "country",
    "silver_transactions": "transaction_id",
}

# The dimension table and column referenced by each foreign key in the star schema.
_FOREIGN_KEYS = {
    "account_key": ("dim_account", "account_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "geo_key": ("dim_geography", "geo_key"),
    "rule_key": ("dim_rule", "rule_key"),
    "date_key": ("dim_date", "date_key"),
    "disposition_date_key": ("dim_date", "date_key"),
}

_MEASURES = (
    "amount_usd",
    "risk_score",
    "customer_base_risk_score",
    "cumulative_sar_count",
)


def silver_inventory(tables: Tables) -> DataFrame:
    """Count the rows, distinct keys, and rows with unparseable values in each silver table."""

    def profile_table(name: str, key: str) -> DataFrame:
        flag_columns = [
            column for column in tables[name].columns if column.endswith("_unparseable")
        ]
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS key_count",
            f"count_if({' OR '.join(flag_columns) or 'false'}) AS flagged_rows",
        )

    return _union_all(profile_table(name, key) for name, key in _SILVER_KEYS.items())


def star_inventory(tables: Tables) -> DataFrame:
    """Return the row count, USD total and orphaned row count for each dimension, fact and exclusion log."""

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        amount_expr = "sum(amount_usd)" if "amount_usd" in df.columns else "NULL"
        foreign_keys = [
            key
            for key, (dimension, _) in _FOREIGN_KEYS.items()
            if key in df.columns and dimension != name
        ]
        for key in foreign_keys:
            dimension, column = _FOREIGN_KEYS[key]
            df = df.join(
                tables[dimension].selectExpr(
                    f"{column} AS {key}", f"true AS has_{key}"
                ),
                key,
                "left",
            )
        orphan_condition = (
            " OR ".join(
                f"({key} IS NOT NULL AND has_{key} IS NULL)" for key in foreign_keys
            )
            or "false"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({amount_expr} AS DECIMAL(28, 2)) AS amount_total",
            f"count_if({orphan_condition}) AS dangling_rows",
        )

    return _union_all(map(profile_table, (*DIMENSIONS, *FACTS, *EXCLUSION_LOGS)))


def row_counts(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return each table's name and row count."""
    return _union_all(
        df.selectExpr(f"'{name}' AS {name_column}", "count(*) AS row_count")
        for name, df in tables.items()
    )


def sizes_and_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name, row count, and the sum of its primary measure, if any."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        total_expr = next(
            (f"sum({measure})" for measure in _MEASURES if measure in df.columns),
            "NULL",
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({total_expr} AS DECIMAL(38, 2)) AS measure_total",
        )

    return _union_all(starmap(profile_table, tables.items()))


def compare_snapshots(
    before: Mapping[str, DataFrame], after: Tables, views: Collection[str]
) -> DataFrame:
    """Compare row counts across two snapshots. For views, also count the rows found only in the second."""

    def compare_table(name: str) -> DataFrame:
        before_df = before[name].drop("alert_key")
        after_df = after[name].drop("alert_key")
        combined_df = before_df.selectExpr("*", "true AS is_first").unionByName(
            after_df.selectExpr("*", "false AS is_first")
        )
        counts_df = combined_df.groupBy(before_df.columns if name in views else []).agg(
            F.expr("count_if(is_first) AS in_first"),
            F.expr("count_if(NOT is_first) AS in_second"),
        )
        return counts_df.selectExpr(
            f"'{name}' AS object_name",
            f"if({name in views}, 'view', 'table') AS object_kind",
            "coalesce(sum(in_first), 0) AS first_rows",
            "coalesce(sum(in_second), 0) AS second_rows",
            f"if({name in views}, coalesce(sum(in_second) FILTER (WHERE in_first = 0), 0), NULL) AS changed_rows",
        )

    return _union_all(map(compare_table, before))


def compare_alerts(before_df: DataFrame, gold: Tables) -> DataFrame:
    """Label alerts 'dropped', 'added' or 'kept' relative to an earlier `fact_alerts`, and join the current flags."""
    alerts_df = before_df.selectExpr("*", "1 AS run").unionByName(
        gold["fact_alerts"].selectExpr("*", "2 AS run")
    )
    transactions_df = gold["fact_transactions"].withColumnRenamed(
        "transaction_key", "transaction_id"
    )
    flags_df, _ = sift(transactions_df, alerts_df.select("transaction_id"))
    return (
        alerts_df.groupBy("rule_key", "account_key", "transaction_id")
        .agg(
            F.expr("min(run) AS first_run"),
            F.expr("max(struct(run, date_key, risk_score, alert_to_sar_flag)) last"),
        )
        .join(gold["dim_rule"], "rule_key")
        .join(gold["dim_account"], "account_key")
        .join(flags_df, "transaction_id", "left")
        .selectExpr(
            "rule_id",
            "account_id",
            "transaction_id",
            "CASE WHEN last.run = 1 THEN 'dropped' WHEN first_run = 2 THEN 'added' ELSE 'kept' END AS alert_change",
            "rule_name",
            "last.date_key",
            "last.risk_score",
            "last.alert_to_sar_flag",
            "structuring_flag",
            "rapid_movement_flag",
        )
    )


def compare_versions(before: Mapping[str, DataFrame], after: Tables) -> DataFrame:
    """Compare row counts across two versions of each persisted table, and count the deleted or updated rows."""

    def compare_table(name: str) -> DataFrame:
        before_df, after_df = before[name], after[name]
        combined_df = before_df.selectExpr(
            "*", "1 AS in_first", "0 AS in_second"
        ).unionByName(after_df.selectExpr("*", "0 AS in_first", "1 AS in_second"))
        # Data files are immutable, so row counts are enough if the new version still references all the old files.
        is_append_only = set(before_df.inputFiles()) <= set(after_df.inputFiles())
        counts_df = combined_df.groupBy(
            [] if is_append_only else before_df.columns
        ).agg(
            F.expr("sum(in_first) AS in_first"), F.expr("sum(in_second) AS in_second")
        )
        return counts_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(in_first), 0) AS first_rows",
            "coalesce(sum(in_second), 0) AS second_rows",
            "coalesce(sum(greatest(in_first - in_second, 0)), 0) AS changed_rows",
        )

    return _union_all(map(compare_table, before))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
