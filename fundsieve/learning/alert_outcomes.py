"""Rank alerts by their probability of being confirmed, using a model trained on past investigator dispositions.

The model is a logistic regression on a small set of named features, which keeps each score explainable.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from fundsieve.operators.joins import skew_aware_join
from fundsieve.operators.ranking import first_per_key
from fundsieve.plans.detection.alerts import ALERT_KEY
from fundsieve.plans.detection.rules import (
    HIGH_RISK_COUNTRY,
    RAPID_MOVEMENT,
    STRUCTURING,
)
from fundsieve.sources.scratch import materialize

# SQL expression for each model feature. All are available before the alert is investigated.
FEATURES = {
    "log_amount": "ln(1 + abs(amount_usd))",
    "is_whole_thousands": "amount_usd = floor(amount_usd, -3)",
    "is_cash": "channel = 'CASH'",
    "is_wire": "channel = 'WIRE'",
    "is_debit": "direction = 'debit'",
    "is_at_night": "hour(transaction_timestamp) < 6",
    "is_abroad": "counterparty_country_standardized != 'US'",
    "is_high_risk_country": "is_high_risk_counterparty_country",
    "owner_base_risk": "customer_base_risk_score / 50",
    "is_structuring_rule": f"rule_type = '{STRUCTURING}'",
    "is_rapid_movement_rule": f"rule_type = '{RAPID_MOVEMENT}'",
    "is_country_rule": f"rule_type = '{HIGH_RISK_COUNTRY}'",
}

# Total L2 (ridge) penalty. It is divided by the row count, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 1.0


def alert_features(
    alerts: DataFrame, transactions: DataFrame, owner_risk: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add the `FEATURES` columns to each alert, using the earliest loaded row of its transaction."""
    join_keys = ["account_id", "transaction_id"]
    deduped_df = first_per_key(transactions, join_keys, "load_timestamp")
    joined_df = alerts.join(deduped_df, join_keys, "left").join(
        rules.select("rule_id", "rule_type"), "rule_id", "left"
    )
    return skew_aware_join(joined_df, owner_risk, ["account_id"], "left").selectExpr(
        *alerts.columns,
        *(
            f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
            for name, sql in FEATURES.items()
        ),
    )


def label_and_split(alerts: DataFrame, cutoff: date) -> DataFrame:
    """Return the `is_confirmed` label and `data_split` for each dated alert, based on its disposition and dates.

    Alerts on or after `cutoff` form the test set. To prevent data leakage, earlier alerts are used for training
    only if their disposition also predates `cutoff`.
    """
    return alerts.filter("alert_date IS NOT NULL").selectExpr(
        *ALERT_KEY,
        f"""CASE WHEN alert_date >= DATE '{cutoff}' THEN 'test'
                 WHEN disposition_date < DATE '{cutoff}' THEN 'train'
                 ELSE 'unused'
            END AS data_split""",
        "disposition IN ('sar_filed', 'true_positive') AS is_confirmed",
    )


def train(labeled_df: DataFrame) -> PipelineModel:
    """Fit the model on the 'train' split of the labeled alert features."""
    spark = labeled_df.sparkSession
    train_df = labeled_df.filter("data_split = 'train'").selectExpr(
        *FEATURES, "CAST(is_confirmed AS DOUBLE) AS label", "1D AS weight"
    )
    # One low-weight synthetic row per class keeps the fit well-defined on small or single-class training sets.
    prior_df = spark.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        "CAST(id AS DOUBLE) AS label",
        "0.001D AS weight",
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # With so few features, IRLS converges in a few iterations, whereas gradient-based solvers need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=REGULARIZATION_STRENGTH / max(train_df.count(), 1),
        tol=1e-3,
        predictionCol="probability",
    )
    return PipelineModel(
        [assembler, regression.fit(assembler.transform(train_df.unionByName(prior_df)))]
    )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add each alert's predicted `probability` of being confirmed and drop the feature columns."""
    return model.transform(features_df).drop("features", *FEATURES)


def train_and_score(labeled_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the 'train' split, save the model to the new directory `model_dir`, and score all rows."""
    labeled_df = materialize(labeled_df, "alert-examples")
    model = train(labeled_df)
    model.save(model_dir)
    return score(model, labeled_df)
