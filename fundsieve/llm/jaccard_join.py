"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets that share a prefix signature are candidates. Candidate pairs are never materialized: all sets with a signature
are assigned to the pool of the one with the fewest unshared shingles, and a task verifies a whole pool by counting
overlaps. Pools too large for one task are partitioned into tiles. Identical sets are deduplicated to one
representative row with the smallest id. Sets are keyed by a serial number because ids need not be unique. Shingles
are compared by their 64-bit hashes.

A null text or one with no words has an empty set and never matches. Rows with a null id never match either. The
threshold is inclusive. Rows that share an id are treated as one document with the union of their matches. Texts are
never truncated, other columns are ignored, and empty input gives empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.batches import Batches, map_groups, unpack_numbers, concat_batches
from fundsieve.llm.frames import (
    restore_input_columns,
    nest_input_columns,
    store,
    workspace,
)
from fundsieve.llm.signed_sets import build_set_signatures
from fundsieve.operators.graphs import connected_components
from fundsieve.operators.joins import skew_aware_join

_TILE_PAIR_KEYS = ["pool", "tile", "other_tile"]
_EDGES_SCHEMA = "node long, other long, similarity double"
_MATRIX_CELLS = 1 << 22
_LARGE_POOL_SIZE = 128

# Small sets count as this many tokens, which bounds the number of sets in a tile.
_MIN_WEIGHT = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Each task compares two tiles of about `tile_tokens` shingles each at a time.
    """

    words: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text_column: str = "text"
    tile_tokens: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self._exact_threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    def components(self, df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

        Tiles of a large pool are first verified independently. This usually connects nearly all of the pool, so only
        the sets outside its largest component need to be compared with the other tiles.
        """
        with workspace(df.sparkSession, "near-duplicates") as save:
            sets, duplicates, members = self._candidates(df)
            edges = self._verified(
                _overlapping_tiles(members), sets, _spanning_forest_edges
            ).drop("similarity")
            edges = edges.union(duplicates.select("id", "representative"))
            labels = store(
                connected_components(duplicates.select("id").distinct(), "id", edges),
                "components",
            )
            large_pools = members.filter("tiles > 1")
            if not large_pools.isEmpty():
                large_pools = large_pools.join(sets.select("serial", "id"), "serial")
                blocks = self._tile_pairs(
                    _flag_outside_largest_component(
                        skew_aware_join(large_pools, labels, ["id"])
                    )
                )
                labels = _merge_components(
                    labels, self._verified(blocks, sets, _spanning_forest_edges)
                )
            labelled = sets.select("id", "size").join(labels, "id", "left")
            return save(
                labelled.selectExpr(
                    "id doc_id",
                    "size n_shingles",
                    "coalesce(component, id) component_id",
                )
            )

    def pairs(self, df: DataFrame) -> DataFrame:
        """Return matching pairs as (doc_id, other_id, similarity), with the smaller id first.

        Identical sets are not expanded: each pairs with their smallest id, which represents them in all other pairs.
        """
        with workspace(df.sparkSession, "similar-pairs") as save:
            sets, duplicates, members = self._candidates(df)
            edges = self._verified(
                self._tile_pairs(members.withColumn("is_stray", F.lit(True))),
                sets,
                _all_edges,
            )
            edges = edges.union(
                duplicates.select("representative", "id", F.lit(1.0))
            ).filter("node != other")
            return save(
                edges.groupBy("node", "other")
                .max("similarity")
                .toDF("doc_id", "other_id", "similarity")
            )

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per connected component, plus all rows with a null id."""
        root_ids = (
            self.components(df)
            .filter("doc_id = component_id")
            .groupBy(F.col("doc_id").alias("id"))
            .count()
        )
        rows = skew_aware_join(
            nest_input_columns(df, id=F.col(self.id_column).cast("long")),
            root_ids,
            ["id"],
            "left",
        )
        deduplicated = rows.filter("id IS NULL OR count = 1")
        if not root_ids.filter("count > 1").isEmpty():
            deduplicated = deduplicated.union(
                rows.filter("count > 1").dropDuplicates(["id"])
            )
        return restore_input_columns(deduplicated)

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _candidates(self, df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all sets, the `representative` of each set that may have a match, and the members of each pool."""
        text = F.coalesce(self.text_column, F.lit(""))
        texts = df.select(
            F.col(self.id_column).cast("long").alias("id"), text.alias("text")
        )
        sets = build_set_signatures(texts, self.words, self._exact_threshold)
        eligible = sets.filter("id IS NOT NULL AND digest IS NOT NULL")
        first_per_digest = eligible.groupBy("digest").agg(
            F.expr("min(struct(id, serial)) AS first")
        )
        representatives = first_per_digest.selectExpr(
            "digest", "first.id AS representative", "first.serial"
        )
        duplicates = store(
            skew_aware_join(
                eligible.select("digest", "id"), representatives, ["digest"]
            ),
            "equal-sets",
        )
        distinct_sets = eligible.join(
            duplicates.select("serial").distinct(), "serial", "left_semi"
        )
        return sets, duplicates, store(self._pools(distinct_sets), "candidate-pools")

    def _pools(self, sets: DataFrame) -> DataFrame:
        """Assign sets to pools as (pool, serial, weight, tiles). Any two sets that may match share a pool."""
        explode_signatures = (
            "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
        )
        postings = sets.selectExpr("serial", "size", "shared", explode_signatures)
        signature_stats = postings.groupBy("signature").agg(
            F.expr("min(struct(size - shared, serial)).serial AS pool"),
            F.expr("min(size) AS least_size"),
            F.expr("count(*) AS sets"),
        )
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        # At threshold t, matching sets overlap in at least t / (1 + t) of the sum of their sizes.
        candidates = skew_aware_join(
            postings, signature_stats.filter("sets > 1"), ["signature"]
        )
        candidates = candidates.filter(
            f"reach * {numerator + denominator} >= {numerator} * (size + least_size)"
        )
        members = candidates.groupBy("pool", "serial").agg(
            F.expr(f"greatest(max(shared), {_MIN_WEIGHT}) AS weight")
        )
        members = store(members, "pool-members")
        pools = members.groupBy("pool").agg(
            F.count("*").alias("sets"), self._tiles().alias("tiles")
        )
        return skew_aware_join(members, pools.filter("sets > 1").drop("sets"), ["pool"])

    def _tiles(self, predicate: str = "true") -> Column:
        """Count the tiles needed so each fits a task. For parallelism, large pools get at least sqrt(sets) / 2."""
        set_count = f"count_if({predicate})"
        min_tiles = f"ceil(sum(if({predicate}, weight, 0)) / {self.tile_tokens})"
        return F.expr(
            f"greatest({min_tiles}, if({set_count} > {_LARGE_POOL_SIZE}, ceil(sqrt({set_count}) / 2), 0))"
        )

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Build tile pairs that compare each `is_stray` set with the rest of its pool. Other pairs may be skipped."""
        tile_counts = self._tiles("is_stray").alias("stray_tiles"), self._tiles(
            "NOT is_stray"
        ).alias("core_tiles")
        pools = members.groupBy("pool").agg(*tile_counts)
        assignments = skew_aware_join(
            members, pools.filter("stray_tiles > 0"), ["pool"]
        ).selectExpr(
            "pool",
            "serial",
            "pmod(xxhash64(serial), if(is_stray, stray_tiles, core_tiles)) + if(is_stray, 0, stray_tiles) AS own",
            "explode(sequence(0, stray_tiles + if(is_stray, core_tiles, 0) - 1)) AS met",
        )
        return assignments.selectExpr(
            "pool",
            "least(own, met) AS tile",
            "greatest(own, met) AS other_tile",
            "serial",
        )

    def _verified(
        self,
        blocks: DataFrame,
        sets: DataFrame,
        select_edges: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Verify each block (tile pair) and return the edges that `select_edges` picks from its adjacency matrix."""
        numerator, denominator = self._exact_threshold.as_integer_ratio()

        def verify_block(_: tuple[int, ...], batches: Batches) -> Batches:
            block = concat_batches(batches)
            ids = block["id"].to_numpy()
            sizes = block["size"].to_numpy()
            overlaps = _pairwise_overlaps(
                unpack_numbers(block["tokens"], np.uint64), block["shared"].to_numpy()
            )
            union_sizes = sizes[:, None] + sizes - overlaps
            left, right = select_edges(
                overlaps * denominator >= union_sizes * numerator
            )
            similarities = overlaps[left, right] / union_sizes[left, right]
            yield pa.record_batch(
                {"node": ids[left], "other": ids[right], "similarity": similarities}
            )

        payloads = sets.filter("digest IS NOT NULL").select(
            "serial", "id", "size", "shared", "tokens"
        )
        return map_groups(
            blocks.join(payloads, "serial"),
            _TILE_PAIR_KEYS,
            verify_block,
            _EDGES_SCHEMA,
            order_by=["id"],
        )


def _overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to up to two tiles and the pool's pivot set to all, so components connect across tiles."""
    hashed_tiles = "array_distinct(transform(array(0, 1), draw -> pmod(xxhash64(draw, pool, serial), tiles)))"
    tile_expr = (
        f"explode(if(serial = pool, sequence(0, tiles - 1), {hashed_tiles})) AS tile"
    )
    return members.selectExpr("pool", tile_expr, "0 AS other_tile", "serial")


def _flag_outside_largest_component(members: DataFrame) -> DataFrame:
    """Add an `is_stray` flag marking sets outside the largest `component` of their pool."""
    largest = members.groupBy("pool", "component").count().groupBy("pool")
    largest = largest.agg(F.expr("max(struct(count, component)).component AS core"))
    return store(
        skew_aware_join(members, largest, ["pool"]).selectExpr(
            "*", "component != core AS is_stray"
        ),
        "strays",
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the (id, component) `labels` by merging components connected by new `edges` between ids."""
    for endpoint in ("node", "other"):
        relabelled = edges.join(labels.withColumnRenamed("id", endpoint), endpoint)
        edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
    return connected_components(
        labels.withColumnRenamed("component", "part"), "part", edges
    ).drop("part")


def _pairwise_overlaps(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from a flat token array and per-set token counts."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    set_indices = np.repeat(np.arange(len(counts)), counts)[order]
    is_duplicate = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    column_count = columns.max(initial=0) + 1
    chunk_width = min(_MATRIX_CELLS // len(counts) + 1, column_count)
    overlaps = np.zeros((len(counts), len(counts)), np.int64)
    for start_column in range(0, column_count, chunk_width):
        start, end = np.searchsorted(
            columns, [start_column, start_column + chunk_width]
        )
        incidence = np.zeros((len(counts), chunk_width), np.float32)
        incidence[set_indices[start:end], columns[start:end] - start_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _all_edges(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.triu(is_linked, 1))


def _spanning_forest_edges(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a breadth-first spanning forest, the fewest needed to preserve connectivity."""
    parents = np.full(len(is_linked), -1)
    for root in range(len(is_linked)):
        if parents[root] < 0:
            parents[root], queue = root, [root]
            for node in queue:
                children = np.flatnonzero(is_linked[node] & (parents < 0))
                parents[children] = node
                queue += children.tolist()
    children = np.flatnonzero(parents != np.arange(len(parents)))
    return parents[children], children
