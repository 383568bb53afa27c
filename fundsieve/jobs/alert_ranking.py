"""Train the alert outcome model on one run and use it to rank open alerts in later runs."""

from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from fundsieve.jobs.build import Build
from fundsieve.learning.alert_outcomes import (
    alert_features,
    label_and_split,
    score,
    train_and_score,
)
from fundsieve.plans.detection.alerts import ALERT_KEY
from fundsieve.plans.detection.rules import filter_in_scope
from fundsieve.sources.files import Folder

ALERT_PRIORITIES = "alert_priorities"

_MODELS_DIR = "models/alert_outcomes"


def train_outcome_model(build: Build, cutoff: date) -> DataFrame:
    """Train on decisions made before `cutoff`, save the model to the warehouse, and score all alerts with a date."""
    model_id = uuid4().hex
    releases = _releases_folder(build)
    features_df = _with_features(build, label_and_split(build["alerts"], cutoff))
    scored_df = train_and_score(
        features_df, f"{build.warehouse.root}/{_MODELS_DIR}/{model_id}"
    )
    releases.publish(f"{len(releases.names()) + 1:06d}", model_id)
    return scored_df


def rank_open_alerts(build: Build) -> DataFrame:
    """Predict and persist each open alert's confirmation probability using the latest saved model."""
    releases = _releases_folder(build)
    if not releases.names():
        raise FileNotFoundError(f"{build.warehouse.root} holds no trained model")
    model = PipelineModel.load(
        f"{build.warehouse.root}/{_MODELS_DIR}/{releases.read(releases.names()[-1])}"
    )
    open_alerts_df = (
        build["alerts"]
        .filter("disposition IS NULL")
        .select("alert_id", *ALERT_KEY, "risk_score")
    )
    return build.warehouse.replace(
        ALERT_PRIORITIES, score(model, _with_features(build, open_alerts_df))
    )


def _with_features(build: Build, alerts_df: DataFrame) -> DataFrame:
    transactions_df = filter_in_scope(build["transactions"], build.rules)
    return alert_features(
        alerts_df, transactions_df, build["owner_risk"], build["rule_table"]
    )


def _releases_folder(build: Build) -> Folder:
    """Return the folder of release markers: one small file per model, written after the model is fully saved."""
    return Folder(build.spark, f"{build.warehouse.root}/{_MODELS_DIR}/releases")
