import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsieve.llm.jaccard_join import JaccardJoin
from fundsieve.llm.prefixes import signatures
from fundsieve.llm.queries import read_corpus_table, near_duplicate_components
from tests.helpers import to_multiset
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    words,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    similarities = {}
    for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                similarities[left_id, right_id] = overlap / (len(a) + len(b) - overlap)
    return similarities


def expected_components(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> Counter:
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in brute_force_similar_pairs(shingle_sets, threshold_pct):
        if components[left_id] is not components[right_id]:
            components[left_id] |= components[right_id]
            components |= dict.fromkeys(components[right_id], components[left_id])
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(component))
        for doc_id, component in components.items()
    )


@pytest.fixture(scope="module")
def tangled_texts() -> dict[int, str]:
    """Generate near-threshold clusters, chained overlapping texts, exact duplicates and short low-vocabulary texts."""
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "É", "é"], k=rng.randrange(14)))
        for _ in range(250)
    ]
    for length, num_variants in ((150, 300), (30, 40), (64, 40), (260, 20), (1000, 6)):
        original = generate_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(1, 2 + length // 50))
            for _ in range(num_variants)
        ]
        texts += [
            original[: -rng.randint(1, length)] for _ in range(4 * (length != 150))
        ]
    tokens = words(rng, 400)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 5)] + [
        generate_text(rng, 80)
    ] * 300
    rng.shuffle(texts)
    return dict(enumerate(texts))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    union_size, threshold_pct, rng
):
    overlap = -(-union_size * threshold_pct // 100)
    threshold = Fraction(threshold_pct, 100)
    level_choices = rng.choice([[1], [6], [12], [1, 2, 6, 7, 12]])
    tokens = sorted(
        (rng.choice(level_choices), rng.getrandbits(64)) for _ in range(union_size)
    )
    # Tokens unique to one set come first, which is the worst case for prefix filtering.
    memberships = (
        rng.choices([0, 1], [rng.random(), 0.5], k=union_size - overlap) + [2] * overlap
    )

    def compute_signatures(side: int) -> dict[int, int]:
        levels, hashes = zip(
            *compress(tokens, (membership in (side, 2) for membership in memberships)),
            strict=True,
        )
        return signatures(
            np.array(hashes, np.uint64), np.array(levels), len(hashes), threshold
        )

    left = compute_signatures(0)
    right = compute_signatures(1)
    assert any(
        min(left[signature], right[signature]) >= overlap
        for signature in left.keys() & right.keys()
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_tokens"),
    [(3, 90, 1 << 19), (3, 90, 1 << 14), (5, 80, 1 << 15)],
)
def test_components_match_brute_force(
    spark, tangled_texts, width, percent, tile_tokens
):
    join = JaccardJoin(width, percent / 100, tile_tokens=tile_tokens)
    components = join.components(make_documents_df(spark, tangled_texts.items()))
    assert to_multiset(components) == expected_components(tangled_texts, width, percent)


def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(
    spark, tangled_texts
):
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in tangled_texts.items()
        if (shingles := make_shingles(text, 3))
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 90
    )
    expected |= {
        (canonical_ids[shingles], doc_id): 1
        for doc_id, shingles in shingle_sets.items()
        if canonical_ids[shingles] != doc_id
    }
    pairs = JaccardJoin(3, 0.9, tile_tokens=1 << 16).pairs(
        make_documents_df(spark, tangled_texts.items())
    )
    assert to_multiset(pairs) == Counter(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_components_match_brute_force_on_sample_documents(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        near_duplicate_components(spark, sample_dir)
    ) == expected_components(texts, 3, 90)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (None, "one two"),
            (None, "one two"),
        ],
        *[(5, "One\x0btwo"), (5, "One\x0btwo"), (6, " one two "), (7, "one\xa0two")],
        *[(-8, long_text), (9, long_text[9:])],
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "component_id")
    join = JaccardJoin(3, 0.9)
    assert to_multiset(join.components(docs)) == Counter(
        [(n, 0, n) for n in range(1, 5)]
        + [(None, 1, None), (5, 1, 5)] * 2
        + [(6, 1, 5), (7, 1, 7), (-8, 199_998, -8), (9, 199_993, -8)]
    )
    deduplicated_df = join.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 2, 3, 4, None, None, 5, 7, -8)
    )


def test_handles_skewed_doc_ids(spark):
    rng = random.Random(9)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    skewed_df = spark.range(150_000).selectExpr(
        "7L AS doc_id", f"if(id % 2 = 0, '{text_a}', concat('w ', id)) AS text"
    )
    docs = skewed_df.union(
        make_documents_df(
            spark,
            [(3, f"{text_a} end"), (7, text_b), (9, f"{text_b} end"), (11, "alone")],
        )
    )
    components = (
        JaccardJoin(3, 0.9).components(docs).groupBy("doc_id", "component_id").count()
    )
    assert set(to_multiset(components)) == {
        (3, 3, 1),
        (7, 3, 150_001),
        (9, 3, 1),
        (11, 11, 1),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    assert to_multiset(
        JaccardJoin().components(make_documents_df(spark, rows))
    ) == Counter((doc_id, 0, doc_id) for doc_id, _ in rows)
