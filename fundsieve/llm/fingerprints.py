"""Document fingerprints by a homomorphic multiset hash, in built-in SQL functions alone.

Each paragraph is hashed to a vector of `LANES` signed 16-bit numbers, and a fingerprint is the sum of these
vectors modulo 2**32. Sums ignore order, so texts with the same paragraphs, each as often, have equal fingerprints,
and a paragraph is inserted or deleted by adding or subtracting its vector. As the lanes are wider than their terms,
a fingerprint is also a random projection of the paragraph counts, from which `likeness` estimates overlap.
It is not meant to withstand collisions that someone constructs on purpose.

A paragraph is a non-empty line. Null and empty texts have no paragraphs and a fingerprint of zeros, and long ones
are hashed whole. All functions but `group_fingerprints` work on one row's columns: repeated rows get equal results,
other columns stay as they are, and an empty table stays empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 128
_LANE_BITS = 32
_TERM_BITS = 16


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: an array of `LANES` integers."""
    return insert(F.array_repeat(F.lit(0), NUM_LANES), text)


def insert(lanes: Column | str, text: Column | str) -> Column:
    """A fingerprint after the paragraphs of `text` are inserted anywhere."""
    return _update_fingerprint(lanes, text, 1)


def delete(lanes: Column | str, text: Column | str) -> Column:
    """A fingerprint after the paragraphs of `text` are deleted."""
    return _update_fingerprint(lanes, text, -1)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """About the share of paragraphs that two fingerprints have in common (Dice), from 0 to 1; 1 for equal ones.

    The standard error is at most 1 / sqrt(LANES).
    """

    def total(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda so_far, term: so_far + term)

    apart = total(
        F.zip_with(first, second, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    together = total(F.zip_with(first, second, lambda a, b: F.pow(a, 2) + F.pow(b, 2)))
    return F.greatest(1 - apart / F.greatest(together, F.lit(1.0)), F.lit(0.0))


def to_hex(lanes: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal text, eight digits to a lane."""
    digits = _LANE_BITS // 4
    return F.lower(
        F.array_join(
            F.transform(
                lanes, lambda lane: F.lpad(F.hex(_to_unsigned(lane)), digits, "0")
            ),
            "",
        )
    )


def group_fingerprints(
    docs: DataFrame, keys: Sequence[str], text: str = "text"
) -> DataFrame:
    """The `keys` and the `fingerprint` of all their texts together, to compare copies of a corpus in any order.

    Null is a key like any other. Tasks add up their own rows first, so a group may be of any size.
    """
    rows = docs.select(F.struct(*keys).alias("key"), fingerprint(text).alias("lanes"))
    rows = rows.select("key", F.posexplode("lanes").alias("lane", "term"))
    total = F.pmod(
        F.sum(F.col("term").cast("decimal(20)")), F.lit(1 << _LANE_BITS)
    ).cast("long")
    sums = rows.groupBy("key", "lane").agg(_wrap_to_int32(total).alias("total"))
    lanes = F.sort_array(F.collect_list(F.struct("lane", "total")))["total"]
    return (
        sums.groupBy("key")
        .agg(lanes.alias("fingerprint"))
        .select("key.*", "fingerprint")
    )


def _update_fingerprint(lanes: Column | str, text: Column | str, sign: int) -> Column:
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums, lambda total, lane: total + sign * _lane_hash(digest, lane)
        )

    start = F.transform(lanes, lambda lane: lane.cast("long")).cast("array<long>")
    return F.aggregate(
        digests, start, add, lambda sums: F.transform(sums, _wrap_to_int32)
    )


def _lane_hash(digest: Column, lane: Column) -> Column:
    return F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS)


def _wrap_to_int32(total: Column) -> Column:
    """A long modulo 2**32, as a signed integer."""
    return F.shiftright(F.shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast(
        "int"
    )


def _to_unsigned(lane: Column) -> Column:
    return lane.cast("long").bitwiseAND((1 << _LANE_BITS) - 1)
