"""Exact Jaro-Winkler similarity self-join on names, within potentially very large blocks.

Two names of lengths a and b with m matching characters have a Jaro score of at most (m/a + m/b + 1) / 3.
To reach a threshold they can therefore differ in only a few letters, regardless of order, and in even fewer
if their prefixes differ. This gives two candidate filters, neither of which has false negatives:

1. Candidate pairs must share a signature. For each prefix length from 0 to 4 at which a name's prefix is
   still frequent within its block, the prefix is hashed with the name's letter bitmap under each mask in a
   covering family. For any two bitmaps that are close enough for that prefix, at least one mask clears all
   differing bits (Pagh, "CoveringLSH", 2016). The shortest infrequent prefix is used as a signature on its
   own.
2. Candidate pairs are filtered by bitmap distance inside the join. Only the few that pass are scored.
"""

import json
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.similarity import PREFIX_LENGTH, PREFIX_WEIGHT, jaro_winkler
from fundsieve.operators.joins import tiled_join, skew_aware_join
from fundsieve.sources.scratch import materialize

# Up to this many names per prefix, a name has fewer candidates to compare than it would have signatures.
SMALL_BLOCK_SIZE = 128
TILE_ROWS = 2_000

# A name's bitmap encodes which letters occur at least one, two, three and four times. Letters are ordered
# by their typical frequency in names, and only the frequent ones get bits for repeats: 63 bits in total.
_LETTERS = "EARNILOSTHMDCUYGBKPVWFJZXQ"
_BITS = [
    (letter, min_count)
    for min_count, num_letters in enumerate((26, 20, 11, 6), 1)
    for letter in _LETTERS[:num_letters]
]

# Each bit group covers up to five differing bits, which requires 63 masks.
_GROUP_DIMENSIONS = 6
# Names long enough to differ in this many bits all share one signature.
_MAX_RADIUS = 24
# Prevents floating-point error from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-6

_NAME_FEATURE_COLUMNS = ("name", "size", "bitmap", "initials")


def find_similar_names(
    names: DataFrame,
    blocking_keys: Sequence[str],
    threshold: float,
    small_block_size: int = SMALL_BLOCK_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each unique pair of different names in the same block with a `similarity` of at least `threshold`.

    `names` must have distinct rows of the `blocking_keys` and a non-empty `name` of uppercase ASCII letters.
    The result has the blocking keys, `name`, `other_name` and `similarity`. The threshold must exceed 2/3.
    """
    features_df = materialize(
        _add_name_features(names, blocking_keys, small_block_size), "described-names"
    )

    probes = _generate_signatures(features_df, threshold, for_longer=True).select(
        *blocking_keys, "signature", *_NAME_FEATURE_COLUMNS
    )
    index = _generate_signatures(features_df, threshold, for_longer=False).selectExpr(
        *blocking_keys,
        "signature",
        *(f"{feature} AS other_{feature}" for feature in _NAME_FEATURE_COLUMNS),
    )
    return (
        tiled_join(probes, index, [*blocking_keys, "signature"], tile_rows)
        .filter(_bitmap_filter_sql(threshold))
        .filter("size < other_size OR (size = other_size AND name < other_name)")
        .select(*blocking_keys, "name", "other_name")
        .distinct()
        .withColumn("similarity", jaro_winkler("name", "other_name"))
        .filter(F.col("similarity") >= threshold)
    )


def covering_masks(radius: int) -> list[int]:
    """Build masks such that any set of `radius` bits is fully cleared by at least one mask.

    Bits are partitioned into groups so that some group has fewer of those bits than it has dimensions. Each
    bit in a group is assigned a non-zero vector, and each mask keeps the bits whose vector is not orthogonal to
    its own. With fewer vectors than dimensions, some mask's vector is always orthogonal to all of them.
    """
    if radius >= _MAX_RADIUS:
        return [0]
    num_dims = radius + 1
    num_groups = -(-num_dims // _GROUP_DIMENSIONS)
    masks = []
    for group in range(num_groups):
        bits = [
            bit for bit in range(len(_BITS)) if bit % num_dims % num_groups == group
        ]
        # Sort odd-weight vectors first, as they distribute the bits most evenly across the masks.
        vectors = sorted(
            range(1, 2 ** len(range(group, num_dims, num_groups))),
            key=lambda v: v.bit_count() % 2 == 0,
        )
        masks += [
            sum(
                1 << bit
                for bit, vector in zip(bits, cycle(vectors))
                if (vector & mask_vector).bit_count() % 2
            )
            for mask_vector in vectors
        ]
    return masks


def _add_name_features(
    names: DataFrame, blocking_keys: Sequence[str], small_block_size: int
) -> DataFrame:
    """Add each name's length, letter bitmap, integer-encoded prefix and number of frequent prefixes."""
    names = names.withColumn("prefix", F.expr(f"left(name, {PREFIX_LENGTH})"))
    num_frequent_expr = " + ".join(
        f"int(sum(count) OVER (PARTITION BY {', '.join(blocking_keys)}, left(prefix, {length})) > {small_block_size})"
        for length in range(PREFIX_LENGTH + 1)
    )
    prefix_counts = (
        names.groupBy(*blocking_keys, "prefix").count().repartition(*blocking_keys)
    )
    prefix_counts = prefix_counts.withColumn(
        "crowded_prefixes", F.expr(num_frequent_expr)
    ).filter("crowded_prefixes > 0")
    bitmap_expr = " + ".join(
        f"if(length(replace(name, '{letter}')) <= length(name) - {min_count}, {1 << bit}L, 0)"
        for bit, (letter, min_count) in enumerate(_BITS)
    )
    # Exploding signatures multiplies the row count, so repartition even small inputs across all cores.
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    return (
        skew_aware_join(
            names, prefix_counts.drop("count"), [*blocking_keys, "prefix"], "left"
        )
        .fillna({"crowded_prefixes": 0})
        .repartition(num_partitions, *blocking_keys, "name")
        .selectExpr(
            "*",
            "length(name) AS size",
            f"{bitmap_expr} AS bitmap",
            f"CAST(conv(hex(rpad(name, {PREFIX_LENGTH})), 16, 10) AS BIGINT) AS initials",
        )
    )


def _required_overlap(threshold: float, prefix_length: int) -> float:
    """Return the minimum m/a + m/b needed to reach the threshold, given a common prefix of `prefix_length`."""
    prefix_bonus = prefix_length * PREFIX_WEIGHT
    return 3 * (threshold - prefix_bonus) / (1 - prefix_bonus) - 1 - _EPSILON


def _max_bit_distance_sql(longer_size: str, min_overlap: float) -> str:
    """Build SQL for the maximum bitmap Hamming distance to an equal-length or shorter name that meets `min_overlap`."""
    return f"CAST(least({2 - min_overlap}D * {longer_size}, {_MAX_RADIUS}) AS INT)"


def _bitmap_filter_sql(threshold: float) -> str:
    """Build a SQL predicate that checks a name and a longer candidate share enough letters for their common prefix."""
    overlap_cases = " ".join(
        f"WHEN initials ^ other_initials < {256 ** (PREFIX_LENGTH - prefix_length)} "
        f"THEN {_required_overlap(threshold, prefix_length)}D"
        for prefix_length in range(PREFIX_LENGTH, -1, -1)
    )
    max_matches = (
        "least(size, (size + other_size - bit_count(bitmap ^ other_bitmap)) div 2)"
    )
    return (
        f"{max_matches} / size + {max_matches} / other_size >= CASE {overlap_cases} END"
    )


def _generate_signatures(
    features_df: DataFrame, threshold: float, for_longer: bool
) -> DataFrame:
    """Explode each name into signatures for its own length and, if `for_longer`, all longer lengths it could match."""

    def build_signatures_expr(prefix_length: int) -> str:
        min_overlap = _required_overlap(threshold, prefix_length)
        max_size = (
            f"floor(size / {max(min_overlap - 1, _EPSILON)}D)" if for_longer else "size"
        )
        radii = f"sequence({_max_bit_distance_sql('size', min_overlap)}, {_max_bit_distance_sql(max_size, min_overlap)})"
        prefix = f"left(name, {prefix_length})"
        hash_lambda = f"radius -> transform(masks[radius], mask -> xxhash64({prefix}, radius, mask, bitmap & mask))"
        return f"""
            CASE WHEN {prefix_length} < crowded_prefixes THEN flatten(transform({radii}, {hash_lambda}))
                 WHEN {prefix_length} = crowded_prefixes THEN array(xxhash64({prefix}))
                 ELSE array()
            END"""

    masks_json = json.dumps(
        [covering_masks(radius) for radius in range(_MAX_RADIUS + 1)]
    )
    signatures = ", ".join(map(build_signatures_expr, range(PREFIX_LENGTH + 1)))
    with_masks = features_df.withColumn(
        "masks", F.from_json(F.lit(masks_json), "ARRAY<ARRAY<BIGINT>>")
    )
    return with_masks.selectExpr("*", f"explode(concat({signatures})) AS signature")
