"""A document quality classifier trained with co-training (Blum and Mitchell, COLT 1998).

One logistic regression uses only content features, and another only page metadata. In each round, both score all
unlabelled documents, and each model's most confident predictions become pseudo-labels for the other. Both are
calibrated on held-out labels, and their log-odds are then summed, counting the prior once.

Null and blank texts score 0. Nulls in other columns are treated as ordinary values, and texts are never truncated.
Null labels are ignored, and conflicting labels are resolved by majority vote, with ties counting as good. If either
class has fewer than two labels, all non-blank texts score the smoothed fraction of good labels (0.5 with no labels).
Duplicate rows are each scored. Other columns pass through unless their names collide with an output column. Empty
input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.batches import (
    Batches,
    make_arrow_udf,
    map_batches,
    pack_numbers,
    unpack_numbers,
)
from fundsieve.llm.frames import (
    INPUT_STRUCT,
    bounded_sample,
    restore_input_columns,
    store,
)
from fundsieve.llm.quality_views import CONTENT_WIDTH, METADATA_WIDTH, extract_features
from fundsieve.operators.ranking import first_per_key
from fundsieve.sources.scratch import short_lived_scratch

_WIDTH = CONTENT_WIDTH + METADATA_WIDTH
_VIEW_SLICES = (slice(0, CONTENT_WIDTH), slice(CONTENT_WIDTH, _WIDTH))
_PROBABILITY_COLUMNS = ["content", "metadata", "score"]
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class ViewModel:
    """A linear model over one view's features that outputs the calibrated log-odds that a document is good."""

    columns: slice
    weights: np.ndarray
    bias: float
    pseudo_labels: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.vecdot(features[:, self.columns] / 255, self.weights) + self.bias


@dataclass(frozen=True)
class QualityModel:
    content: ViewModel
    metadata: ViewModel
    prior_log_odds: float
    text_column: str
    metadata_columns: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `quality` struct of probabilities that a document is good: `content`, `metadata` and combined `score`."""

        def predict_proba(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            features = extract_features(texts, metadata_hashes)
            content = self.content.log_odds(features)
            metadata = self.metadata.log_odds(features)
            has_text = pc.match_substring_regex(texts, r"\S").to_numpy(
                zero_copy_only=False
            )
            log_odds = content, metadata, content + metadata - self.prior_log_odds
            return pa.StructArray.from_arrays(
                [has_text * _sigmoid(logits) for logits in log_odds],
                _PROBABILITY_COLUMNS,
            )

        score_udf = make_arrow_udf(
            predict_proba,
            f"struct<{', '.join(f'{name} double' for name in _PROBABILITY_COLUMNS)}>",
        )
        return docs.withColumn(
            "quality",
            score_udf(*_input_columns(self.text_column, self.metadata_columns)),
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents that score at least `min_score`."""
        scored_df = self.score(
            docs.select(
                F.struct("*").alias(INPUT_STRUCT),
                self.text_column,
                *self.metadata_columns,
            )
        )
        return restore_input_columns(
            scored_df.filter(F.col("quality.score") >= min_score)
        )


@dataclass(frozen=True)
class CoTraining:
    """An estimator that fits a `QualityModel` by co-training.

    The models are fitted on at most `max_labelled` labelled documents. In each of `exchanges` rounds, a view
    pseudo-labels at most `picks` documents per class, each with a calibrated probability of at least `confidence`.
    """

    exchanges: int = 3
    picks: int = 500
    confidence: float = 0.95
    max_labelled: int = 20_000
    id_column: str = "doc_id"
    text_column: str = "text"
    metadata_columns: Sequence[str] = ("lang", "source")
    seed: int = 0

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_column: str = "quality"
    ) -> QualityModel:
        """Fit on labelled and unlabelled documents. `labels` marks a subset of ids as good (1) or bad (0)."""
        with short_lived_scratch(docs.sparkSession):
            features_df = store(
                self._described(docs, labels, label_column), "quality-views"
            )
            sample_df = bounded_sample(
                features_df.filter("label IS NOT NULL"),
                "id",
                self.max_labelled,
                self.seed,
            )
            labelled = _to_examples(sample_df.toArrow())
            pseudo_labelled = [features_df.limit(0).toArrow() for _ in _VIEW_SLICES]
            models = [
                _fit_view(view, labelled, _to_examples(table))
                for view, table in zip(_VIEW_SLICES, pseudo_labelled, strict=True)
            ]
            for _ in range(self.exchanges):
                new_examples = self._confident(
                    features_df.filter("label IS NULL AND id IS NOT NULL"),
                    models[::-1],
                    pseudo_labelled,
                )
                if not any(map(len, new_examples)):
                    break
                pseudo_labelled = list(
                    map(
                        pa.concat_tables,
                        zip(pseudo_labelled, new_examples, strict=True),
                    )
                )
                models = [
                    _fit_view(view, labelled, _to_examples(table))
                    for view, table in zip(_VIEW_SLICES, pseudo_labelled, strict=True)
                ]
        return QualityModel(
            *models,
            _prior_log_odds(labelled.labels),
            self.text_column,
            self.metadata_columns,
        )

    def _described(
        self, docs: DataFrame, labels: DataFrame, label_column: str
    ) -> DataFrame:
        def encode_features(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return pack_numbers(
                extract_features(texts, metadata_hashes),
                np.arange(len(texts) + 1) * _WIDTH,
            )

        features = make_arrow_udf(encode_features, "binary")(
            *_input_columns(self.text_column, self.metadata_columns)
        )
        doc_id = F.col(self.id_column).cast("long").alias("id")
        label = F.col(label_column).cast("int")
        majority_labels_df = labels.groupBy(doc_id).agg(
            (F.avg(label) >= 0.5).alias("label")
        )
        return docs.select(doc_id, features.alias("features")).join(
            majority_labels_df, "id", "left"
        )

    def _confident(
        self,
        unlabelled_df: DataFrame,
        teachers: list[ViewModel],
        pseudo_labelled: list[pa.Table],
    ) -> list[pa.Table]:
        """Select each view's new pseudo-labels: its teacher's most confident predictions not already used."""
        seen_ids = [table["id"].to_numpy() for table in pseudo_labelled]
        min_log_odds = -np.log(1 / self.confidence - 1)

        def generate_candidates(batches: Batches) -> Batches:
            for batch in batches:
                features = _to_feature_matrix(batch["features"])
                ids = batch["id"].to_numpy()
                for student_idx, teacher in enumerate(teachers):
                    log_odds = teacher.log_odds(features)
                    predictions = {
                        "label": log_odds > 0,
                        "pupil": np.full(len(ids), student_idx),
                        "sureness": np.abs(log_odds),
                    }
                    is_candidate = (np.abs(log_odds) >= min_log_odds) & ~np.isin(
                        ids, seen_ids[student_idx]
                    )
                    yield pa.record_batch(
                        {"id": ids, "features": batch["features"], **predictions}
                    ).filter(is_candidate)

        candidates_df = map_batches(
            unlabelled_df,
            generate_candidates,
            f"{unlabelled_df.schema.toDDL()}, pupil long, sureness double",
        )
        selected = (
            first_per_key(
                candidates_df, ["pupil", "label"], "sureness DESC, id", self.picks
            )
            .toArrow()
            .sort_by("id")
        )
        student_indices = selected["pupil"].to_numpy()
        return [
            selected.filter(student_indices == idx).select(["id", "features", "label"])
            for idx in range(len(teachers))
        ]


def _input_columns(
    text_column: str, metadata_columns: Sequence[str]
) -> tuple[Column, Column]:
    metadata_hashes = F.array(
        *(F.hash(F.lit(name), F.col(name).cast("string")) for name in metadata_columns)
    )
    return F.coalesce(text_column, F.lit("")), metadata_hashes.cast("array<int>")


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return unpack_numbers(features, np.uint8).reshape(-1, _WIDTH)


def _to_examples(table: pa.Table) -> _Examples:
    return _Examples(
        _to_feature_matrix(table["features"].combine_chunks()),
        table["label"].to_numpy().astype(bool),
    )


def _fit_view(
    columns: slice, labelled: _Examples, pseudo_labelled: _Examples
) -> ViewModel:
    """Fit one view on true and pseudo-labels, and calibrate it on true labels by cross-validation (Platt, 1999)."""
    inputs = (
        np.vstack([labelled.features[:, columns], pseudo_labelled.features[:, columns]])
        / 255
    )
    targets = np.concatenate([labelled.labels, pseudo_labelled.labels])
    n_pos = np.count_nonzero(labelled.labels)
    n_neg = np.count_nonzero(~labelled.labels)
    if min(n_pos, n_neg) < 2:
        return ViewModel(
            columns, np.zeros(inputs.shape[1]), _prior_log_odds(labelled.labels), 0
        )

    folds = np.full(len(targets), -1)
    folds[np.argsort(labelled.labels, kind="stable")] = (
        np.arange(len(labelled.labels)) % _NUM_FOLDS
    )
    fold_coefs = np.array(
        [
            _fit_logistic_regression(inputs[folds != fold], targets[folds != fold])
            for fold in range(_NUM_FOLDS)
        ]
    )
    held_out_coefs = fold_coefs[folds[: n_pos + n_neg]]
    held_out_log_odds = (
        np.vecdot(inputs[: n_pos + n_neg], held_out_coefs[:, :-1])
        + held_out_coefs[:, -1]
    )
    smoothed_targets = np.where(
        labelled.labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
    )
    slope, intercept = _fit_logistic_regression(
        held_out_log_odds[:, None], smoothed_targets
    )
    *weights, bias = fold_coefs.mean(axis=0) * slope
    return ViewModel(
        columns, np.array(weights), bias + intercept, len(pseudo_labelled.labels)
    )


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method with step halving. Return the weights followed by the bias."""
    design = np.hstack([inputs, np.ones((len(inputs), 1))])
    ridge = np.append(np.full(inputs.shape[1], _RIDGE_PENALTY), 1e-6)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (probabilities - targets) + ridge * weights
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(
        np.log((np.count_nonzero(labels) + 1) / (np.count_nonzero(~labels) + 1))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
