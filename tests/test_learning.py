from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fundsieve.jobs.alert_ranking import rank_open_alerts, train_outcome_model
from fundsieve.learning.alert_outcomes import FEATURES, score, train_and_score
from fundsieve.learning.peer_groups import SHARE_FEATURES
from fundsieve.plans.detection.alerts import ALERT_KEY
from fundsieve.queries.context import incremental_builds
from fundsieve.queries.learning import (
    account_month_anomalies,
    account_peer_groups,
    alert_outcome_model,
)
from fundsieve.queries.statements import build_statement
from tests.awkward_bank import write_tables
from tests.helpers import to_multiset, make_transaction


def make_labelled_alerts(spark, split_expr: str, label_expr: str):
    """Create 60 synthetic alerts whose only varying feature is `log_amount`."""
    features = (
        f"{'id * 1D' if name == 'log_amount' else '0D'} AS {name}" for name in FEATURES
    )
    return spark.range(60).selectExpr(
        "id", f"{split_expr} AS data_split", f"{label_expr} AS is_confirmed", *features
    )


def test_outcome_model_ranks_held_out_alerts_and_is_calibrated(spark, large_sample_dir):
    scored = alert_outcome_model(spark, large_sample_dir).toArrow().to_pandas()
    train = scored[scored.data_split == "train"]
    test = scored[(scored.data_split == "test") & scored.is_confirmed.notna()]

    confirmed = test.is_confirmed.astype(bool)
    mean_rank = test.probability.rank()[confirmed].mean()
    roc_auc = (mean_rank - (confirmed.sum() + 1) / 2) / (~confirmed).sum()

    assert scored.probability.between(0, 1).all()
    assert roc_auc >= 0.70
    assert train.probability.mean() == pytest.approx(
        train.is_confirmed.mean(), abs=0.01
    )


def test_outcome_model_scores_every_dated_alert(spark, awkward_dir, awkward_sql):
    expected = awkward_sql.query(f"""
        SELECT rule_id, account_id, transaction_id,
               if(year(alert_date) >= 2026, 'test', if(year(disposition_date) < 2026, 'train', 'unused')),
               disposition IN ('sar_filed', 'true_positive')
        FROM ({build_statement("alert_dispositions")}) WHERE alert_date IS NOT NULL""")
    scored = alert_outcome_model(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(scored.drop("probability")) == {
        tuple(row.values()): 1 for row in expected.to_pylist()
    }


def test_held_out_labels_do_not_leak_and_saved_model_reproduces_scores(spark, tmp_path):
    split_expr = "if(id % 3 = 0, 'test', 'train')"
    original_df = make_labelled_alerts(spark, split_expr, "id > 40")
    flipped_df = make_labelled_alerts(spark, split_expr, "(id > 40) != (id % 3 = 0)")

    def collect_probabilities(scored):
        return dict(scored.select("id", "probability").collect())

    baseline = collect_probabilities(
        train_and_score(original_df, str(tmp_path / "first"))
    )
    assert baseline[0] < 0.5 < baseline[59]
    assert collect_probabilities(
        train_and_score(flipped_df, str(tmp_path / "second"))
    ) == pytest.approx(baseline)
    assert (
        collect_probabilities(
            score(PipelineModel.load(str(tmp_path / "first")), original_df)
        )
        == baseline
    )


def test_incremental_run_ranks_open_alerts_with_saved_model(spark, awkward_dir):
    previous_build, current_build = incremental_builds(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        rank_open_alerts(current_build)
    previous_alert_keys = set(
        to_multiset(
            train_outcome_model(previous_build, previous_build.as_of), *ALERT_KEY
        )
    )

    ranked = rank_open_alerts(current_build)
    assert to_multiset(ranked, *ALERT_KEY) == to_multiset(
        current_build["alerts"].where("disposition IS NULL"), *ALERT_KEY
    )
    assert set(to_multiset(ranked, *ALERT_KEY)) - previous_alert_keys
    assert (
        len(to_multiset(ranked.where("probability BETWEEN 0 AND 1"), "probability"))
        > 50
    )


def test_peer_groups_have_low_within_cluster_variance(spark, sample_dir):
    accounts = account_peer_groups(spark, sample_dir).toArrow().to_pandas()
    features = accounts[list(SHARE_FEATURES)].to_numpy()
    centroids = accounts.groupby("peer_group")[list(SHARE_FEATURES)].mean()
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), accounts.peer_group]

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


def test_anomaly_scores_match_numpy(spark, awkward_dir, awkward_sql):
    account_months = awkward_sql.query(f"""
        SELECT account_id, CAST(date_trunc('month', transaction_timestamp) AS DATE), count(*),
               sum(if(direction = 'credit', amount_usd, 0)), sum(if(direction = 'debit', amount_usd, 0)),
               max(amount_usd)
        FROM ({build_statement("transactions_typed")}) WHERE amount_usd > 0 AND transaction_timestamp IS NOT NULL
        GROUP BY ALL""")
    rows = [tuple(record.values()) for record in account_months.to_pylist()]
    features = np.log1p(np.array([row[2:] for row in rows], dtype=float))
    centred = features - features.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred).sum(
        axis=1
    )

    actual = {
        row[:3]: row[3:]
        for row in account_month_anomalies(spark, awkward_dir).collect()
    }
    assert actual == {
        row[:3]: (pytest.approx(value), value > 18.47)
        for row, value in zip(rows, scores, strict=True)
    }


def test_homogeneous_accounts_have_one_peer_group_and_null_anomaly_scores(
    spark, tmp_path
):
    debits = [
        make_transaction(f"T{n}", datetime(2026, 1, 5), 10 * n, account=f"A{n}")
        for n in range(1, 20)
    ]
    data_dir = write_tables(tmp_path, {"raw_transactions": debits})
    assert to_multiset(
        account_month_anomalies(spark, data_dir), "anomaly_score", "is_anomalous"
    ) == {(None, None): 19}
    assert to_multiset(account_peer_groups(spark, data_dir), "peer_group") == {(0,): 19}
