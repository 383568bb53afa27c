import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fundsieve.llm.mixing import Mixture, leaf_budgets, mix
from tests.helpers import to_multiset
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string"


def compute_budgets(
    spark, token_counts: dict[tuple[str, str], int], **mixture_kwargs
) -> list[int]:
    rows = [
        (doc_id, "w " * count, *leaf)
        for doc_id, (leaf, count) in enumerate(token_counts.items())
    ]
    budgets_df = leaf_budgets(
        spark.createDataFrame(rows, SCHEMA),
        Mixture(domains={"novels": "books"}, **mixture_kwargs),
    )
    budget_by_leaf = {
        (row.lang, row.source): row.budget for row in budgets_df.collect()
    }
    return [budget_by_leaf[leaf] for leaf in token_counts]


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    token_counts = {
        ("en", "blogs"): 10,
        ("en", "forums"): 900,
        ("de", "blogs"): 900,
        ("en", "novels"): 900,
    }
    assert compute_budgets(spark, token_counts, tokens=400) == [10, 90, 100, 200]


def test_unused_budget_propagates_to_nearest_ancestor_with_capacity(spark):
    token_counts = {
        ("en", "blogs"): 10,
        ("en", "forums"): 20,
        ("de", "blogs"): 900,
        ("en", "novels"): 900,
    }
    assert compute_budgets(spark, token_counts, tokens=400) == [10, 20, 170, 200]
    assert compute_budgets(
        spark, token_counts | {("de", "blogs"): 15}, tokens=400, max_epochs=2
    ) == [20, 40, 30, 310]


def test_budgets_respect_weights_exclusions_and_max_epochs(spark):
    token_counts = {("en", "blogs"): 500, ("de", "blogs"): 500, ("en", "novels"): 500}
    weights = {"domain": {"web": 3}, "lang": {"de": 0}}
    assert compute_budgets(spark, token_counts, weights=weights, corpus_share=0.4) == [
        450,
        0,
        150,
    ]
    assert compute_budgets(
        spark, token_counts, weights=weights, tokens=10**6, max_epochs=3
    ) == [1500, 0, 1500]


def test_each_leaf_samples_full_epochs_then_prefix_of_seeded_order(spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randint(1, 40), "en", "large" if n % 5 else "small")
        for n in range(1000)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixture = Mixture(tokens=19_000, max_epochs=4, seed=9)

    expected = Counter()
    for source in ("large", "small"):
        source_docs, candidates = docs.filter(F.col("source") == source), []
        for epoch in range(mixture.max_epochs):
            ordered_docs = source_docs.orderBy(
                F.shiftrightunsigned(F.xxhash64(F.lit(9), F.lit(epoch), "doc_id"), 1)
            )
            candidates += [
                (row.doc_id, epoch, len(row.text) // 2)
                for row in ordered_docs.collect()
            ]
        offsets = accumulate((tokens for *_, tokens in candidates), initial=0)
        expected.update(
            candidate
            for candidate, offset in zip(candidates, offsets, strict=False)
            if offset < 9_500
        )

    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert (
        to_multiset(mix(docs.repartition(5), mixture), "doc_id", "epoch", "n_tokens")
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (None, "w", None, None),
        *[(3, "w " * 10**5, "en", "b")] * 2,
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "epoch", "budget"
    )
    mixed = mix(docs, Mixture())
    assert to_multiset(mixed, "doc_id", "lang", "epoch", "budget") == {
        (None, None, 0, "own"): 1,
        (3, "en", 0, "own"): 2,
    }
    assert mix(docs.limit(0), Mixture()).isEmpty()


def test_rows_with_same_id_are_selected_together(spark):
    docs = spark.createDataFrame(
        [(n % 10, "w", "en", "a") for n in range(1000)], SCHEMA
    )
    assert (
        list(to_multiset(mix(docs, Mixture(tokens=250)), "doc_id").values())
        == [100] * 3
    )


def test_rejects_unknown_levels_and_negative_weights():
    for weights in ({"planet": {}}, {"lang": {"en": -1}}):
        with pytest.raises(ValueError):
            Mixture(weights=weights)
