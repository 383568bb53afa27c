"""Byte-level byte-pair encoding (BPE) and decoding using a tokenization automaton.

Null and empty texts encode to no tokens. Texts are never truncated. Special token strings in a text encode to their
token ids. Decoding skips null and unknown ids and replaces invalid UTF-8 with U+FFFD. Both are row-wise column
expressions: duplicate rows get identical results, other columns are unchanged, and empty input gives empty output.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from fundsieve.llm.batches import make_arrow_udf, lengths_to_offsets, pack_numbers
from fundsieve.llm.bpe_automaton import TokenAutomaton, compile_merges
from fundsieve.llm.bpe_words import word_pattern
from fundsieve.llm.frames import utf8

_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


class BytePairTokenizer:
    """BPE column functions for one vocabulary. Lookup tables are broadcast once and scale only with the vocabulary."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Mapping[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        special_tokens = dict(special_tokens or {})
        labels = {token_id: label for label, token_id in vocabulary.items()}
        labels |= {token_id: text.encode() for text, token_id in special_tokens.items()}
        by_id = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 2)]
        )
        automaton = compile_merges(vocabulary, merges)
        tables = {
            "automaton": vars(automaton),
            "words": word_pattern(),
            "special": special_tokens,
            "labels": by_id,
        }
        self._tables = spark.sparkContext.broadcast(tables)

    @classmethod
    def from_file(
        cls, spark: SparkSession, filename: str, directory: str | None = None
    ) -> "BytePairTokenizer":
        """Load a `tokenizers` JSON file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        _validate_byte_level_bpe(config)
        model = config["model"]
        char_to_byte = _char_to_byte_map()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        def to_bytes(text: str) -> bytes:
            return bytes(map(char_to_byte.__getitem__, text))

        vocab = {
            to_bytes(text): token_id
            for text, token_id in model["vocab"].items()
            if text not in special_tokens
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            spark,
            vocab,
            [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
            special_tokens,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        return self._function(
            lambda coder, texts: _to_list_array(*coder.encode(texts)), "array<int>"
        )(utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text."""

        def decode_batch(coder: _Coder, id_lists: pa.Array) -> pa.Array:
            tokens = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
            return coder.decode(
                tokens,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )

        return self._function(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str, *, pack: bool = False) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of `ids` and `decoded`.

        With `pack`, the ids are one binary value of little-endian uint32s, the format that data loaders read.
        """

        def round_trip_batch(coder: _Coder, texts: pa.Array) -> pa.Array:
            tokens, offsets = coder.encode(texts)
            ids = (
                pack_numbers(tokens, offsets)
                if pack
                else _to_list_array(tokens, offsets)
            )
            return pa.StructArray.from_arrays(
                [ids, coder.decode(tokens, offsets)], ["ids", "decoded"]
            )

        id_type = "binary" if pack else "array<int>"
        return self._function(
            round_trip_batch, f"struct<ids {id_type}, decoded string>"
        )(utf8(text))

    def _function(
        self, batch_fn: Callable[["_Coder", pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        coder = _Coder(self._tables)
        return make_arrow_udf(lambda values: batch_fn(coder, values), return_type)


class _Coder:
    """Per-task encoder and decoder. A batch is represented as a flat token array with per-text offsets."""

    def __init__(self, tables: Broadcast):
        self._tables = tables

    @cached_property
    def _words(self) -> "_EncodedWords":
        return _EncodedWords(TokenAutomaton(**self._tables.value["automaton"]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        special_tokens = self._tables.value["special"]
        pre_tokenize = self._tables.value["words"].findall
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        def encode_text(text: bytes) -> bytes:
            segments = special_pattern.split(text.decode(errors="replace"))
            segments[1::2] = [
                _pack([special_tokens[token]]) for token in segments[1::2]
            ]
            segments[::2] = [
                b"".join(map(self._words.__getitem__, pre_tokenize(segment)))
                for segment in segments[::2]
            ]
            return b"".join(segments)

        encoded_rows = list(map(encode_text, texts.to_pylist()))
        tokens = np.frombuffer(b"".join(encoded_rows), "<u4")
        return (
            tokens,
            lengths_to_offsets(list(map(len, encoded_rows))) // tokens.itemsize,
        )

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate token labels into texts. Out-of-range ids map to the last label, which is empty."""
        labels = self._tables.value["labels"]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, labels.take(np.minimum(tokens, len(labels) - 1))
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class _EncodedWords(dict):
    """Bounded cache from words to packed token ids. The automaton only runs on a cache miss."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton

    def __missing__(self, word: str) -> bytes:
        ids = _pack(self._automaton.encode(word.encode()))
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def _to_list_array(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))


def _char_to_byte_map() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable non-space bytes use Latin-1; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only byte-level BPE without normalizer, word markers, dropout or stripping is supported."
        )
