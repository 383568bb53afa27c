"""Convert documents to sets of word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundsieve.llm.batches import lengths_to_offsets, splitmix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, along with the set offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero padding after each text stops shingles from crossing texts and completes a short text's only shingle.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    windows = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        windows *= _ODD_MULTIPLIER
        windows += padded[i : i + len(windows)]

    counts = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    skipped = (
        word_offsets[:-1] + (shingle_size - 1) * np.arange(len(texts)) - offsets[:-1]
    )
    return _distinct_per_set(
        splitmix64(windows[np.arange(offsets[-1]) + np.repeat(skipped, counts)]),
        offsets,
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_word]],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ],
    )


def _distinct_per_set(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
