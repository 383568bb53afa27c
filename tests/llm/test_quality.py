"""Tests for the co-trained quality classifier. The low-quality texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fundsieve.llm.quality import CoTraining
from fundsieve.llm.queries import read_corpus_table
from tests.helpers import to_multiset
from tests.llm.corpus import generate_text, add_conflicting_columns, words

SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_calibration(spark, large_sample_dir):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    model = CoTraining(max_labelled=1000).fit(docs, labels.filter("doc_id % 2 = 0"))
    held_out = model.score(docs).join(
        labels.filter("doc_id % 2 = 1").selectExpr("doc_id", "quality AS label"),
        "doc_id",
    )
    accuracy = F.avg(F.expr("int(quality.score >= 0.5 = (label = 1))"))

    assert model.content.pseudo_labels > 0 and model.metadata.pseudo_labels > 0
    assert (
        min(
            class_accuracy
            for _, class_accuracy in held_out.groupBy("label").agg(accuracy).collect()
        )
        >= 0.97
    )
    for view in ("content", "metadata", "score"):
        assert held_out.selectExpr(f"avg(quality.{view} - label)").first()[
            0
        ] == pytest.approx(0, abs=0.02)


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    rng = random.Random(10)
    source_generators = [
        ("journal", lambda: generate_text(rng, 200)),
        ("spam", lambda: " ".join(f"{word}$$" for word in words(rng, 200))),
        ("spam", lambda: " ".join(f"{word}ow" for word in words(rng, 200)).upper()),
    ]
    docs = spark.createDataFrame(
        [
            (n, source_generators[n % 3][1](), "en", source_generators[n % 3][0])
            for n in range(600)
        ],
        SCHEMA,
    )
    labels = spark.createDataFrame(
        [(n, 1 - n % 3) for n in range(300) if n % 3 < 2], LABEL_SCHEMA
    )

    def score_uppercase_spam(exchanges: int) -> float:
        model = CoTraining(exchanges=exchanges, confidence=0.9).fit(docs, labels)
        return (
            model.score(docs.filter("doc_id % 3 = 2"))
            .agg(F.avg("quality.content"))
            .first()[0]
        )

    assert score_uppercase_spam(3) < min(0.1, score_uppercase_spam(0) / 3)


def test_handles_edge_case_rows(spark):
    rng = random.Random(11)
    high_quality = [generate_text(rng, 100) for _ in range(30)]
    low_quality = [f"{word}!! " * 100 for word in words(rng, 30)]
    edge_cases = [
        (100, None),
        (101, " \n"),
        (None, high_quality[0]),
        *[(102, generate_text(rng, 100_000))] * 2,
        (103, low_quality[0]),
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in (*enumerate(high_quality + low_quality), *edge_cases)
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "quality", "features", "label"
    )
    labels = spark.createDataFrame(
        [*((n, int(n < 30)) for n in range(60)), (0, 0), (103, None), (None, 0)],
        LABEL_SCHEMA,
    )

    filtered = CoTraining().fit(docs, labels).keep_good(docs)
    assert filtered.columns == docs.columns
    assert sorted(to_multiset(filtered.fillna(-1, "doc_id"), "doc_id").elements()) == [
        (n,) for n in (*range(-1, 30), 102, 102)
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs = spark.createDataFrame(
        [(n, "some words", "en", "a") for n in range(4)], SCHEMA
    )
    model = CoTraining().fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.quality.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 4
    )


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        CoTraining()
        .fit(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        .score(docs)
        .isEmpty()
    )
