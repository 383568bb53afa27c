import hashlib
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from fundsieve.llm.fingerprints import (
    NUM_LANES,
    delete,
    fingerprint,
    group_fingerprints,
    insert,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.corpus import make_documents_df, generate_text, add_conflicting_columns


def by_hand(text: str | None) -> str:
    def hash_paragraph(lane: int, paragraph: str) -> int:
        seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        return struct.unpack(
            ">h",
            xxhash.xxh64_digest(hashlib.sha256(paragraph.encode()).digest(), seed)[:2],
        )[0]

    paragraphs = [line for line in (text or "").split("\n") if line]
    return "".join(
        f"{sum(hash_paragraph(lane, line) for line in paragraphs) % 2**32:08x}"
        for lane in range(NUM_LANES)
    )


def test_fingerprints_are_sums_of_paragraph_vectors(spark):
    texts = [
        None,
        "",
        "\n\n",
        "a",
        "a",
        "a\na",
        "é😀\nb",
        "b\n\né😀\n",
        generate_text(random.Random(1), 5000),
        "x" * 10**5,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    result = [
        row[0]
        for row in docs.orderBy("doc_id").select(to_hex(fingerprint("text"))).collect()
    ]
    assert result == list(map(by_hand, texts))
    assert (
        result[0] == result[2] == "0" * 8 * NUM_LANES
        and result[6] == result[7]
        and result[4] != result[5]
    )


def test_incremental_update_matches_recompute_and_handles_overflow(spark):
    updated = insert(
        delete(fingerprint(F.lit("a\nb\nb\nc")), F.lit("b\nc")), F.lit("d")
    )
    max_fingerprint = F.array_repeat(F.lit(2**31 - 1), NUM_LANES)
    invariants = (
        updated == fingerprint(F.lit("d\nb\na")),
        delete(insert(max_fingerprint, F.lit("a")), F.lit("a")) == max_fingerprint,
    )
    assert tuple(spark.range(1).select(*invariants).first()) == (True, True)


def test_similarity_approximates_paragraph_overlap(spark):
    def make_text(start: int) -> str:
        return "\n".join(f"line {number}" for number in range(start, start + 20))

    rows = [
        (shift, make_text(100 * trial), make_text(100 * trial + shift))
        for shift in (0, 5, 10, 20)
        for trial in range(30)
    ]
    pairs = spark.createDataFrame(
        [*rows, (-1, None, ""), (-2, None, "a")], "shift int, a string, b string"
    )
    means = dict(
        pairs.groupBy("shift")
        .agg(F.avg(fingerprint_similarity(fingerprint("a"), fingerprint("b"))))
        .collect()
    )
    assert means == pytest.approx(
        {0: 1, 5: 0.75, 10: 0.5, 20: 0, -1: 1, -2: 0}, abs=0.06
    )
    assert (means[0], means[-1], means[-2]) == (1, 1, 0)


def test_group_fingerprint_matches_concatenated_texts(spark):
    docs = make_documents_df(spark, [(1, "a\nb"), (1, "a\nb"), (1, None), (None, "c")])
    groups = group_fingerprints(docs, ["doc_id"]).select(
        "doc_id", to_hex("fingerprint")
    )
    assert dict(groups.collect()) == {1: by_hand("a\na\nb\nb"), None: by_hand("c")}
    assert group_fingerprints(docs.limit(0), ["doc_id"]).isEmpty()
