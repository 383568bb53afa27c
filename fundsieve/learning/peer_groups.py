"""Cluster accounts into peer groups by channel mix so that thresholds can be tuned per group."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.concurrency import run_in_parallel
from fundsieve.sources.scratch import materialize

NUM_PEER_GROUPS = 4

# Each feature is the fraction of an account's transactions that match the predicate.
SHARE_FEATURES = {
    "ach_share": "channel = 'ACH'",
    "card_share": "channel = 'CARD'",
    "cash_share": "channel = 'CASH'",
    "wire_share": "channel = 'WIRE'",
    "credit_share": "direction = 'credit'",
}

# k-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
SEEDS = (1, 2, 3)


def assign_peer_groups(
    transactions_df: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Compute each account's share features and assign its `peer_group` by k-means, weighting accounts equally."""
    shares_df = transactions_df.groupBy("account_id").agg(
        *(
            F.expr(f"count_if({condition}) / count(*) AS {name}")
            for name, condition in SHARE_FEATURES.items()
        )
    )
    shares_df = materialize(shares_df, "account-shares")
    if shares_df.isEmpty():
        return shares_df.selectExpr("*", "0 AS peer_group")
    features_df = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(shares_df)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_groups, seed=seed, maxIter=50, tol=1e-3, predictionCol="peer_group"
        ).fit(features_df)

    best_model = min(
        run_in_parallel(shares_df.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
