"""Data profiling with mergeable sketches. Each profile aggregates in one pass and shuffles only the sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import null_safe_equal
from fundsieve.sources.scratch import materialize

QUANTILES_PERMILLE = (500, 900, 950, 990, 999)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# Quantile sketches store doubles, which preserve cent precision for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 10**13


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, max length and approximate distinct count of each string column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct(
                '{column}' AS column_name,
                count(*) AS row_count,
                count_if({column} IS NULL) AS null_count,
                max(length({column})) AS max_length,
                hll_sketch_estimate({_hll_sketch_sql(column)}) AS approx_distinct)"""
            for column, data_type in df.dtypes
            if data_type == "string"
        )
        return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
            f"'{table_name}' AS table_name", "inline(columns)"
        )

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def amount_quantiles(
    transactions: DataFrame, permilles: Sequence[int] = QUANTILES_PERMILLE
) -> DataFrame:
    """Estimate amount percentiles per channel and direction. Each estimate is an actual amount from its group."""
    group_cols = ["channel", "direction"]
    fractions_sql = ", ".join(f"{permille / 1000}D" for permille in permilles)
    percentiles_sql = f"percentile_approx(CAST(amount_usd AS DOUBLE), array({fractions_sql}), {QUANTILE_ACCURACY})"
    quantile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, permilles))}), estimates)"
    )
    estimates = (
        transactions.groupBy(*group_cols)
        .agg(
            F.expr("count(amount_usd) AS row_count"),
            F.expr(f"{percentiles_sql} AS estimates"),
        )
        .selectExpr(
            *group_cols,
            "row_count",
            f"explode({quantile_map_sql}) AS (quantile_permille, estimate)",
        )
    )
    estimates = materialize(estimates, "quantiles")
    key_cols = [*group_cols, "quantile_permille", "row_count"]
    exceeds_precision = F.expr(f"abs(estimate) >= {_DOUBLE_PRECISION_LIMIT}")
    cast_amounts = estimates.filter(~exceeds_precision).selectExpr(
        *key_cols, "CAST(estimate AS DECIMAL(18, 2)) AS amount_usd"
    )
    if estimates.filter(exceeds_precision).isEmpty():
        return cast_amounts

    join_condition = null_safe_equal("cell", "row", group_cols) & F.expr(
        "estimate = CAST(amount_usd AS DOUBLE)"
    )
    recovered_amounts = (
        estimates.filter(exceeds_precision)
        .alias("cell")
        .join(transactions.alias("row"), join_condition)
        .groupBy(*(f"cell.{name}" for name in key_cols))
        .agg(F.expr("min(amount_usd) AS amount_usd"))
    )
    return cast_amounts.unionByName(recovered_amounts)


def estimate_active_parties(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct accounts and counterparties per country, by month and overall ('all')."""
    monthly_sketches = (
        transactions.groupBy(
            F.expr("counterparty_country_standardized AS country"),
            F.expr("trunc(transaction_date, 'month') AS month"),
        )
        .agg(
            F.expr(
                "count(counterparty_country_standardized, transaction_date) AS row_count"
            ),
            F.expr(f"{_hll_sketch_sql('account_id')} AS accounts"),
            F.expr(f"{_hll_sketch_sql('counterparty_id')} AS counterparties"),
        )
        .filter("row_count > 0")
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(CAST(month AS STRING), 7), 'all')) AS period_label"
        )
        .groupBy("country", "period_label")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(accounts)) AS approx_accounts"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(counterparties)) AS approx_counterparties"
            ),
        )
    )


def _hll_sketch_sql(column: str) -> str:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
