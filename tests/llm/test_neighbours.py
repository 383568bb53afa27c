import numpy as np
import pytest

from fundsieve.llm.kmeans_tree import fit_tree
from fundsieve.llm.neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
    select_valid_vectors,
)
from fundsieve.llm.queries import read_corpus_table, embedding_neighbours
from tests.llm.corpus import add_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> dict[tuple[int, int], float]:
    ids = np.array(sorted(vectors))
    unit_vectors = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    neighbour_scores = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        order = [
            idx for idx in np.argsort(-scores, kind="stable") if ids[idx] != query_id
        ]
        neighbour_scores |= {
            (query_id, int(ids[idx])): scores[idx] for idx in order[:k]
        }
    return neighbour_scores


def collect_neighbour_scores(result) -> dict[tuple[int, int], float]:
    return {
        (row.query_id, row.vec_id): row.score
        for row in result.orderBy("query_id", "rank").collect()
    }


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(900, 8))
    tree = fit_tree(sample, leaf_size=10, branching=4, seed=0)
    for vector, leaf in zip(sample[:20], tree.leaves_of(sample[:20]), strict=True):
        bins = list(tree.best_bins(vector))
        assert bins[0] == leaf and sorted(bins) == list(range(len(tree.leaf_numbers)))


def test_clustered_vectors_meet_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    valid_df = select_valid_vectors(table(spark, vectors.items()))
    index = build_index(valid_df, leaf_rows=30, branching=8, sample_values=16 * 2000)
    num_probes, calibrated_recall = calibrate(
        index, valid_df.filter("id % 20 = 1"), 5, recall=0.95
    )

    expected = brute_force_neighbours(vectors, range(0, 6000, 20), 5)
    result = collect_neighbour_scores(
        search(index, valid_df.filter("id % 20 = 0"), 5, num_probes, block_rows=200)
    )
    assert sum(index.leaf_rows.values()) == 6000
    assert calibrated_recall >= 0.95 and num_probes < len(index.leaf_rows) / 8
    assert len(result) == len(expected) and len(
        result.keys() & expected.keys()
    ) >= 0.9 * len(expected)


def test_sample_embeddings_meet_target_recall_with_exact_scores(
    spark, large_sample_dir
):
    vectors = dict(
        read_corpus_table(spark, large_sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    result = collect_neighbour_scores(embedding_neighbours(spark, large_sample_dir))
    common = result.keys() & expected.keys()
    assert len(result) == len(expected) and len(common) >= 0.9 * len(expected)
    assert [result[pair] for pair in common] == pytest.approx(
        [expected[pair] for pair in common], abs=1e-14
    )


def test_duplicate_vectors_across_blocks_break_ties_by_lowest_id(spark):
    points = np.random.default_rng(3).normal(size=(600, 7))
    points[::3] = points[0]
    valid_df = select_valid_vectors(table(spark, enumerate(points.tolist())))
    result = collect_neighbour_scores(
        search(
            build_index(valid_df),
            valid_df.filter("id IN (3, 300)"),
            3,
            visits=1,
            block_rows=16,
        )
    )
    assert list(result) == [(3, 0), (3, 6), (3, 9), (300, 0), (300, 3), (300, 6)]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (2, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = add_conflicting_columns(
        table(spark, [*rows, *enumerate(invalid_vectors, 10)]), "vector", "score"
    )
    result = collect_neighbour_scores(
        nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2)"), k=5)
    )
    assert result == {(0, 1): pytest.approx(0.5**0.5), (0, 2): -1}


def test_empty_vectors_or_queries_return_no_neighbours(spark):
    empty_df = table(spark, [])
    non_empty_df = table(spark, [(1, [1.0]), (2, [2.0])])
    assert (
        nearest_neighbours(empty_df, non_empty_df, 5).isEmpty()
        and nearest_neighbours(non_empty_df, empty_df, 5).isEmpty()
    )
