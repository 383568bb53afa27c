"""Detect anomalies in monthly account activity, independently of rule thresholds."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.sources.scratch import materialize

# Monthly aggregates, used as features after a log1p transform.
FEATURES = {
    "activity": "count(*)",
    "money_in": "sum(if(direction = 'credit', amount_usd, 0))",
    "money_out": "sum(if(direction = 'debit', amount_usd, 0))",
    "largest": "max(amount_usd)",
}

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

# A covariance matrix is numerically singular if its smallest-to-largest eigenvalue ratio is at most this value.
_SINGULAR_RATIO = 1e-12


def score_account_months(transactions_df: DataFrame) -> DataFrame:
    """Score each account-month by its squared Mahalanobis distance from the mean, or null if it is undefined."""
    monthly_df = (
        transactions_df.filter("amount_usd > 0")
        .groupBy(
            "account_id", F.expr("trunc(transaction_date, 'month') AS month_start")
        )
        .agg(
            F.expr("count(transaction_date) AS row_count"),
            *(F.expr(f"log1p({sql}) AS {name}") for name, sql in FEATURES.items()),
        )
        .filter("row_count > 0")
    )
    monthly_df = materialize(monthly_df, "account-months")
    return monthly_df.selectExpr(
        "account_id",
        "month_start",
        "row_count",
        f"{_squared_distance(*_mean_and_covariance(monthly_df))} AS anomaly_score",
    ).selectExpr("*", f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomalous")


def _mean_and_covariance(monthly_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and population covariance matrix. Both are NaN for empty input."""
    mean_exprs = [f"avg({name})" for name in FEATURES]
    covariance_exprs = [
        f"covar_pop({col_a}, {col_b})" for col_a in FEATURES for col_b in FEATURES
    ]
    stats = np.array(
        monthly_df.selectExpr(*mean_exprs, *covariance_exprs).first(), dtype=float
    )
    return stats[: len(mean_exprs)], stats[len(mean_exprs) :].reshape(
        len(mean_exprs), len(mean_exprs)
    )


def _squared_distance(mean: np.ndarray, covariance: np.ndarray) -> str:
    """Build a SQL expression that sums the squared standardized distances along the covariance's principal axes."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(covariance))
    if eigenvalues[0] <= _SINGULAR_RATIO * eigenvalues[-1]:
        return "CAST(NULL AS DOUBLE)"
    deviations = [
        f"({name} - {feature_mean:.17e})"
        for name, feature_mean in zip(FEATURES, mean, strict=True)
    ]
    distances = (
        " + ".join(
            f"{deviation} * {weight:.17e}"
            for deviation, weight in zip(deviations, axis, strict=True)
        )
        for axis in (eigenvectors / np.sqrt(eigenvalues)).T
    )
    return " + ".join(f"pow({distance}, 2)" for distance in distances)
