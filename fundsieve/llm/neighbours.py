"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Adjacent leaves are packed into
blocks of bounded size, and an oversized leaf is split across several blocks. A query is routed only to the blocks
that contain the leaves it visits. The number of leaf visits is calibrated against a brute-force search.

Vectors that are null, empty or zero, contain a null or non-finite component, or have a null id are excluded. Shorter
vectors are zero-padded. Ties go to the smaller id. Matches are deduplicated by id, keeping the best score. Other
columns are ignored, and empty input produces an empty result.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsieve.llm.batches import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    splitmix64,
    concat_batches,
)
from fundsieve.llm.frames import bounded_sample, store
from fundsieve.llm.kmeans_tree import KMeansTree, fit_tree

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_QUERY_BATCH_SIZE = 512
_MIN_SAMPLES_PER_LEAF = 4
_VISIT_GROWTH_FACTOR = 1.15


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid vectors as (id, vector, leaf), and the vector count per leaf."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_rows: dict[int, int]

    @property
    def width(self) -> int:
        return self.tree.centres.shape[1]


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index, calibrate it to the target `recall`, and find each query's `k` nearest neighbours.

    Returns (query_id, rank, vec_id, score, leaf_visits, calibrated_recall).
    """
    index = build_index(select_valid_vectors(candidates, id_column, vector_column))
    queries = select_valid_vectors(queries, id_column, vector_column)
    visits, achieved_recall = calibrate(index, queries, k, recall)
    neighbours_df = search(index, queries, k, visits)
    return neighbours_df.withColumns(
        {"leaf_visits": F.lit(visits), "calibrated_recall": F.lit(achieved_recall)}
    )


def select_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return (id, vector) for rows with a non-null id and a finite, non-zero vector."""
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    is_nonzero = "exists(vector, x -> x != 0)"
    return vectors.filter(f"id IS NOT NULL AND {is_finite} AND {is_nonzero}")


def build_index(
    vectors: DataFrame,
    *,
    leaf_rows: int = 48,
    branching: int = 32,
    sample_values: int = 1 << 22,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of `select_valid_vectors`, fitting the tree on at most `sample_values` sampled components."""
    count, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample = bounded_sample(
        vectors, "id", max(sample_values // width, 1), seed
    ).toArrow()
    samples_per_leaf = max(
        leaf_rows * len(sample) / max(count, 1), _MIN_SAMPLES_PER_LEAF
    )
    tree = fit_tree(
        _to_scaled_matrix(sample["vector"].combine_chunks(), width)[0],
        samples_per_leaf,
        branching,
        seed,
    )
    assign_leaf_udf = make_arrow_udf(
        lambda batch: pa.array(tree.leaves_of(_to_scaled_matrix(batch, width)[0])),
        "int",
    )
    indexed_df = store(
        vectors.withColumn("leaf", assign_leaf_udf("vector")), "vector-index"
    )
    return VectorIndex(
        tree, indexed_df, dict(sorted(indexed_df.groupBy("leaf").count().collect()))
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    *,
    sample_size: int = 400,
    seed: int = 0,
) -> tuple[int, float]:
    """Increase the number of leaf visits until a sample of at most `sample_size` queries reaches the target `recall`.

    Returns the number of visits and the recall achieved.
    """
    sample = bounded_sample(queries, "id", sample_size, seed).toArrow()
    if not len(sample):
        return 1, 1.0
    query_batch = concat_batches(sample.to_batches())
    width = index.width

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _VectorBlock(batch, width).matches(query_batch, k)

    ground_truth = (
        _top_k(map_batches(index.vectors, brute_force_search, _MATCHES_SCHEMA), k)
        .select("query_id", "leaf")
        .collect()
    )
    true_leaves = defaultdict(list)
    for query_id, leaf in ground_truth:
        true_leaves[query_id].append(leaf)
    required_visits = []
    for query_id, query in zip(
        query_batch["id"].to_pylist(),
        _to_scaled_matrix(query_batch["vector"], width)[0],
        strict=True,
    ):
        required_visits += _visits_needed(index.tree, query, true_leaves[query_id])

    def recall_at(visits: int) -> float:
        return (
            sum(required <= visits for required in required_visits)
            / len(required_visits)
            if required_visits
            else 1.0
        )

    visits = 1
    while recall_at(visits) < min(recall, 1):
        visits = math.ceil(visits * _VISIT_GROWTH_FACTOR)
    return visits, recall_at(visits)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    *,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as (query_id, rank, vec_id, score).

    `queries` must come from `select_valid_vectors`. A query never matches its own id. It visits `visits` leaves, or
    more if those contain too few vectors.
    """
    tree = index.tree
    width = index.width
    leaf_rows = index.leaf_rows
    first_block, block_count = _pack_leaves(
        leaf_rows, len(tree.leaf_numbers), block_rows
    )

    def assign_blocks(ids: pa.Array, leaves: pa.Array) -> pa.Array:
        leaves = leaves.to_numpy()
        hashes = splitmix64(ids.to_numpy().view(np.uint64)).view(np.int64)
        return pa.array(first_block[leaves] + hashes % block_count[leaves])

    def get_target_blocks(query: np.ndarray) -> list[tuple[int, list[int]]]:
        ranked_leaves = tree.best_bins(query)
        leaves = list(islice(ranked_leaves, visits))
        while sum(leaf_rows.get(leaf, 0) for leaf in leaves) <= k and len(leaves) < len(
            first_block
        ):
            leaves.append(next(ranked_leaves))
        leaves_by_block = defaultdict(list)
        for leaf in leaves:
            for block in range(
                first_block[leaf], first_block[leaf] + block_count[leaf]
            ):
                leaves_by_block[block].append(leaf)
        return list(leaves_by_block.items())

    def route_queries(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx, query in enumerate(
                _to_scaled_matrix(batch["vector"], width)[0]
            ):
                blocks, leaves = zip(*get_target_blocks(query), strict=True)
                routed_batch = batch.take([row_idx] * len(blocks)).append_column(
                    "block", pa.array(blocks, pa.int64())
                )
                yield routed_batch.append_column(
                    "leaves", pa.array(leaves, pa.list_(pa.int32()))
                )

    def search_block(_: tuple[int, ...], batches: Batches) -> Batches:
        """Buffer the block's indexed vectors, which sort first, then stream any number of queries against them."""
        vector_batches, block = [], None
        for batch in batches:
            vector_count = batch["leaves"].null_count
            if vector_count:
                vector_batches.append(batch.slice(0, vector_count))
            if vector_batches and vector_count < len(batch):
                block = block or _VectorBlock(concat_batches(vector_batches), width)
                yield from block.matches(batch.slice(vector_count), k)

    indexed_df = index.vectors.withColumn(
        "block", make_arrow_udf(assign_blocks, "long")("id", "leaf")
    )
    routed_df = map_batches(
        queries,
        route_queries,
        f"{queries.schema.toDDL()}, block long, leaves array<int>",
    )
    combined_df = indexed_df.unionByName(
        routed_df, allowMissingColumns=True
    ).withColumn("is_visitor", F.isnotnull("leaves"))
    return _top_k(
        map_groups(
            combined_df,
            ["block"],
            search_block,
            _MATCHES_SCHEMA,
            order_by=["is_visitor"],
        ),
        k,
    ).drop("leaf")


class _VectorBlock:
    """An in-memory block of vectors, sorted by id."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors, self.lengths = _to_scaled_matrix(rows["vector"], width)
        self.members = {
            leaf: np.flatnonzero(self.leaves == leaf)
            for leaf in np.unique(self.leaves).tolist()
        }

    def matches(self, queries: pa.RecordBatch, k: int) -> Batches:
        """Yield each query's top `k` matches, restricted to its `leaves` if that column is present."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            yield self._best(queries.slice(start, _QUERY_BATCH_SIZE), k)

    def _best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_ids = queries["id"].to_numpy()
        scores = self._scores(queries)
        scores[query_ids[:, None] == self.ids] = -np.inf
        top_indices, top_scores = [], []
        for _ in range(min(k, len(self.ids))):
            top_indices.append(scores.argmax(axis=1))
            top_scores.append(scores.max(axis=1))
            scores[self.ids[top_indices[-1]][:, None] == self.ids] = -np.inf
        rows = np.concatenate(top_indices)
        match_scores = np.concatenate(top_scores)
        columns = [
            np.tile(query_ids, len(top_indices)),
            self.ids[rows],
            match_scores,
            self.leaves[rows],
        ]
        return pa.record_batch(
            columns, names=["query_id", "vec_id", "score", "leaf"]
        ).filter(match_scores > -np.inf)

    def _scores(self, queries: pa.RecordBatch) -> np.ndarray:
        """Compute cosine similarities pair by pair.

        A matrix product may round identical vectors differently, which would make tied scores unequal.
        """
        vectors, norms = _to_scaled_matrix(queries["vector"], self.vectors.shape[1])
        if "leaves" not in queries.column_names:
            return np.vecdot(vectors[:, None], self.vectors) / np.outer(
                norms, self.lengths
            )
        visited_leaves = queries["leaves"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(queries)), queries["leaves"].value_lengths()
        )
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for leaf, members in self.members.items():
            leaf_queries = query_indices[visited_leaves == leaf]
            dot_products = np.vecdot(vectors[leaf_queries, None], self.vectors[members])
            scores[np.ix_(leaf_queries, members)] = dot_products / np.outer(
                norms[leaf_queries], self.lengths[members]
            )
        return scores


def _to_scaled_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `width` components of each vector in double precision, and the full vector's L2 norm.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :width], np.sqrt(np.vecdot(matrix, matrix))


def _visits_needed(tree: KMeansTree, query: np.ndarray, leaves: list[int]) -> list[int]:
    """Return the number of visits the query needs to reach each of `leaves`."""
    rank_by_leaf = {}
    ranked_leaves = enumerate(tree.best_bins(query), 1)
    while len(rank_by_leaf) < len(set(leaves)):
        rank, leaf = next(ranked_leaves)
        if leaf in leaves:
            rank_by_leaf[leaf] = rank
    return [rank_by_leaf[leaf] for leaf in leaves]


def _pack_leaves(
    leaf_rows: dict[int, int], leaf_count: int, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack leaves into blocks, returning each leaf's first block and the number of blocks it spans."""
    first_block = np.zeros(leaf_count, np.int64)
    block_count = np.ones(leaf_count, np.int64)
    block = rows_in_block = 0
    for leaf, rows in leaf_rows.items():
        if rows_in_block + rows > block_rows:
            block, rows_in_block = block + 1, 0
        first_block[leaf], block_count[leaf] = block, math.ceil(rows / block_rows)
        block = block + block_count[leaf] - 1
        rows_in_block = rows_in_block + rows
    return first_block, block_count


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    deduped_df = matches.groupBy("query_id", "vec_id").agg(
        F.expr("max(score) AS score"), F.expr("max_by(leaf, score) leaf")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(F.col("rank") <= k)
