"""Feature extraction for a document's two views, text content and page metadata, each a short uint8 vector."""

import zlib
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from fundsieve.llm.batches import flatten_binary, lengths_to_offsets

# Non-ASCII bytes count as lower-case letters, and any other unlisted byte counts as a symbol.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\r",
    ".,;:'\"-()",
    "!?",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 64
_NUM_REPETITION_FEATURES = 3

_METADATA_BUCKETS = 32
_KNOTS = 12
# Log2 ranges for a page's byte count, line count, bytes per line, bytes per word and compression ratio.
_LAYOUT_RANGES = ((0, 22), (0, 11), (0, 11), (1, 4.5), (-0.5, 5))

CONTENT_WIDTH = _CLASS_COUNT**2 + _NUM_REPETITION_FEATURES + _WORD_BUCKETS
METADATA_WIDTH = len(_LAYOUT_RANGES) * _KNOTS + _METADATA_BUCKETS


def extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> np.ndarray:
    """Return one row per document, with its content features followed by its metadata features."""
    data, offsets = flatten_binary(texts)
    bigram_counts = _byte_class_bigrams(data, offsets)
    bigram_freqs = (
        bigram_counts.reshape(len(texts), -1) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    content = np.sqrt(np.hstack([bigram_freqs, _word_features(texts)]))
    metadata = np.hstack(
        [
            _layout_features(data, offsets, bigram_counts.sum(axis=1)),
            _hash_metadata(metadata_hashes),
        ]
    )
    return np.rint(255 * np.hstack([content, metadata])).astype(np.uint8)


def _byte_class_bigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count byte-class bigrams in each text, treating the first byte as if it followed a line break."""
    class_lookup = np.full(256, _CLASS_COUNT - 1, np.uint8)
    class_lookup[128:] = 0
    for class_id, chars in enumerate(_BYTE_CLASSES):
        class_lookup[list(chars.encode())] = class_id
    classes = np.frombuffer(data.tobytes().translate(class_lookup.tobytes()), np.uint8)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[offsets] = class_lookup[ord("\n")]
    bigrams = prev_classes[:-1] * _CLASS_COUNT + classes
    counts = [
        np.bincount(bigrams[start:end], minlength=_CLASS_COUNT**2)
        for start, end in pairwise(offsets.tolist())
    ]
    return np.reshape(counts, (-1, _CLASS_COUNT, _CLASS_COUNT))


def _word_features(texts: pa.Array) -> np.ndarray:
    """Compute word repetition ratios and hashed term frequencies for each text.

    The ratios are the fractions of words that repeat the previous word, any earlier word and the most frequent word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        % _WORD_BUCKETS
    )
    all_words = encoded.indices.to_numpy()
    features = np.zeros((len(texts), _NUM_REPETITION_FEATURES + _WORD_BUCKETS))
    doc_lengths = word_lists.value_lengths().to_numpy()
    for row, (start, end) in zip(
        features, pairwise(lengths_to_offsets(doc_lengths).tolist()), strict=True
    ):
        words = all_words[start:end]
        term_counts = np.unique_counts(words).counts
        row[:_NUM_REPETITION_FEATURES] = (
            np.count_nonzero(words[1:] == words[:-1]),
            len(words) - len(term_counts),
            term_counts.max() - 1,
        )
        row[_NUM_REPETITION_FEATURES:] = np.bincount(
            buckets[words], minlength=_WORD_BUCKETS
        )
    return features / doc_lengths[:, None]


def _layout_features(
    data: np.ndarray, offsets: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Encode each page layout metric as linear interpolation weights on its two nearest knots."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_size = np.array(
        [
            len(compressor.compress(data[start:end]))
            for start, end in pairwise(offsets.tolist())
        ]
    )
    size = np.diff(offsets) + 1
    n_lines = class_counts[:, _BYTE_CLASSES.index("\n\r")] + 1
    n_words = n_lines + class_counts[:, _BYTE_CLASSES.index(" \t")]
    metrics = np.log2(
        np.column_stack(
            [size, n_lines, size / n_lines, size / n_words, size / compressed_size]
        )
    )
    low, high = np.transpose(_LAYOUT_RANGES)
    positions = np.clip((metrics - low) / (high - low), 0, 1) * (_KNOTS - 1)
    return np.maximum(1 - np.abs(positions[:, :, None] - np.arange(_KNOTS)), 0).reshape(
        len(size), -1
    )


def _hash_metadata(metadata_hashes: pa.Array) -> np.ndarray:
    flags = np.zeros((len(metadata_hashes), _METADATA_BUCKETS))
    row_indices = np.repeat(
        np.arange(len(metadata_hashes)), metadata_hashes.value_lengths()
    )
    flags[row_indices, metadata_hashes.flatten().to_numpy() % _METADATA_BUCKETS] = 1
    return flags
