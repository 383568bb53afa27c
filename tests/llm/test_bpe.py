import hashlib
import os
import random
import struct
from itertools import batched, chain, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundsieve.llm.bpe import BytePairTokenizer
from fundsieve.llm.bpe_automaton import compile_merges
from fundsieve.llm.bpe_words import word_pattern
from fundsieve.llm.queries import read_corpus_table, token_digests
from fundsieve.llm.recipe import TOKENIZER_FILE
from tests.helpers import to_multiset
from tests.llm.corpus import make_documents_df, generate_text, add_conflicting_columns


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def tokenizer(spark) -> BytePairTokenizer:
    return BytePairTokenizer.from_file(spark, TOKENIZER_FILE)


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == merge:
                tokens[pos : pos + 2] = [b"".join(merge)]
            pos += 1
    return tokens


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.lists(st.text("ab", max_size=30)),
)
def test_automaton_matches_sequential_merges(index_pairs, words):
    tokens, merges = [b"a", b"b"], []
    for index_pair in index_pairs:
        left, right = (tokens[index % len(tokens)] for index in index_pair)
        if left + right not in tokens and len(left + right) < 12:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
        )
    }
    automaton = compile_merges(vocabulary, merges)

    for word in map(str.encode, words):
        assert automaton.encode(word) == [
            vocabulary[token] for token in apply_merges_sequentially(word, merges)
        ]
    for pair in product(
        [
            token
            for token in tokens
            if automaton.longest.get(token) == vocabulary[token]
        ],
        repeat=2,
    ):
        is_accepted = automaton.has_arc(
            automaton.targets[vocabulary[pair[0]]], vocabulary[pair[1]]
        )
        assert is_accepted == (
            apply_merges_sequentially(b"".join(pair), merges) == list(pair)
        )


def test_pre_tokenization_matches_reference_across_unicode_scripts(library):
    code_points = chain(
        range(0xD800), range(0xE000, 0x40000), range(0x40000, 0x110000, 17)
    )
    for characters in batched(map(chr, code_points), 4096):
        text = "".join(f"a{character}1{character}!" for character in characters)
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [word.span() for word in word_pattern().finditer(text)] == expected


def test_encode_and_decode_match_reference_on_edge_cases(spark, tokenizer, library):
    rng = random.Random(5)
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0 'sStrevmld019²é中😀.!-",
        "<|endoftext|>",
        "<|endof",
        "  ",
        "the",
    ]
    texts = [
        *(
            None,
            "",
            " ",
            "a" * 50_001,
            " " * 5000 + "x",
            "=" * 3000,
            generate_text(rng, 40_000),
            "same",
            "same",
        ),
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        *(
            "".join(f"{chr(rng.randrange(0x10000, 0x34000))}'s " for _ in range(40))
            for _ in range(50)
        ),
        *(library.decode(rng.choices(range(50_256), k=30)) for _ in range(2000)),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    rows = (
        docs.withColumn("ids", tokenizer.encode("text"))
        .select("doc_id", "ids", tokenizer.decode("ids"))
        .collect()
    )
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        text = texts[doc_id] or ""
        assert (ids, decoded) == (
            library.encode(text, add_special_tokens=False).ids,
            text,
        )
    round_trip_df = docs.select(
        "doc_id", tokenizer.round_trip("text").alias("both")
    ).select("doc_id", "both.*")
    assert list(map(tuple, round_trip_df.collect())) == list(map(tuple, rows))
    assert docs.limit(0).select(tokenizer.encode("text")).isEmpty()


def test_decode_matches_reference_on_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(6)
    id_sequences = [
        rng.choices([*range(100, 256), 50_256, 60_000], k=8) for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in (*id_sequences, None, [None, -1, 64])], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [row[0] for row in df.select(tokenizer.decode("ids")).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_token_digests_match_reference_on_sample_documents(spark, sample_dir, library):
    expected = {}
    for doc_id, text in (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected[doc_id, len(ids), *digests] = 1
    assert to_multiset(token_digests(spark, sample_dir)) == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(spark, "word_bpe_49k.json")
