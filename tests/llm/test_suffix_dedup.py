import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsieve.llm.queries import read_corpus_table, repeated_passages
from fundsieve.llm.suffix_dedup import remove_duplicate_substrings
from fundsieve.llm.suffix_sort import sort_with_lcp
from tests.helpers import to_multiset
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def brute_force_deduplicate(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, duplicate_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained
    return results


def collect_dedup_results(result) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    }


@settings(deadline=None, database=None)
@given(st.integers(0, 300), st.integers(1, 20), st.floats(0, 0.5), st.integers(0, 999))
def test_multikey_quicksort(count, width, density, seed):
    strings = (np.random.default_rng(seed).random((count, width)) < density).astype(
        np.uint8
    ) * 200
    order, lcp = sort_with_lcp(strings)
    ordered = [row.tobytes() for row in strings[order]]
    assert sorted(order) == list(range(count)) and ordered == sorted(ordered)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *ordered], ordered, strict=False)
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"),
    [(50, 200_000), (50, 200), (7, 3000), (1, 9000), (300, 500)],
)
def test_deduplication_matches_brute_force(spark, length, bucket_suffixes):
    rng = random.Random(length)
    passage = generate_text(rng, 60)
    originals = [generate_text(rng, rng.randrange(120)) for _ in range(30)]
    texts = [
        *originals,
        *(
            replace_random_words(rng, rng.choice(originals), rng.randrange(6))
            for _ in range(40)
        ),
        *(
            generate_text(rng, 4)
            + passage[rng.randrange(9) : rng.randint(45, 400)]
            + generate_text(rng, 4)
            for _ in range(300)
        ),
        *(
            rng.choice(["a", "ab", "\0", "la é "]) * rng.randrange(120)
            for _ in range(60)
        ),
        *("".join(rng.choices("ab", [30, 1], k=120)) for _ in range(40)),
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts_by_id.items()),
        length,
        bucket_suffixes=bucket_suffixes,
    )
    assert collect_dedup_results(result) == brute_force_deduplicate(texts_by_id, length)


def test_repeated_passages_match_brute_force_on_sample_documents(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained),
            len(removed_spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (removed_spans, retained) in brute_force_deduplicate(
            texts, 50
        ).items()
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == expected


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rng = random.Random(3)
    earlier_text, later_text, unique_text = (generate_text(rng, 40) for _ in range(3))
    rows = [
        (1, earlier_text),
        (2, f"<{earlier_text}>"),
        (2, unique_text),
        *[(2, later_text)] * 500,
        (2, f"({later_text})"),
        (3, f"[{later_text}]"),
    ]
    result = remove_duplicate_substrings(
        make_documents_df(spark, rows), bucket_suffixes=200
    ).selectExpr("doc_id", "string(kept)")
    assert to_multiset(result) == Counter(
        [(1, earlier_text), (2, "<>"), *rows[2:-1], (3, "[]")]
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(100_000)))
    short_fragments = [(1, long_text[:30]), (2, long_text[30:60])]
    rows = [
        *short_fragments,
        (3, None),
        (4, ""),
        *[(5, long_text)] * 2,
        *[(6, f"<{long_text}>")] * 2,
        (None, long_text),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "kept", "bytes")
    result = remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "size(removed)", "string(kept)", "bytes"
    )
    unchanged = [(doc_id, 0, text or "", "own") for doc_id, text in rows if doc_id != 6]
    assert to_multiset(result) == Counter([*unchanged, *[(6, 1, "<>", "own")] * 2])
    assert remove_duplicate_substrings(docs.limit(0)).isEmpty()
    assert to_multiset(
        remove_duplicate_substrings(docs.filter("doc_id < 5")).selectExpr(
            "size(removed)"
        )
    ) == {(0,): 4}
