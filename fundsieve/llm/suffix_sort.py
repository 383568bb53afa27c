"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) for byte strings, vectorized across each level's partitions."""

import numpy as np


def sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix's row sort order and each sorted row's longest common prefix length with its predecessor."""
    num_rows, width = strings.shape
    words = np.zeros((num_rows, -(-width // 8)), ">u8")
    words.view(np.uint8)[:, :width] = strings
    order = multikey_quicksort(words.astype(np.uint64))
    sorted_strings = strings[order]
    is_mismatch = np.ones((num_rows, width + 1), bool)
    is_mismatch[1:, :width] = sorted_strings[1:] != sorted_strings[:-1]
    return order, is_mismatch.argmax(axis=1)


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically, treating each word as one character.

    Each partition is split three ways around a pivot character. Rows below or above the pivot continue at the same
    character and equal rows advance to the next, so a common prefix is never compared twice.
    """
    num_rows, width = words.shape
    order = np.arange(num_rows)
    if num_rows < 2:
        return order
    rng = np.random.default_rng(0)
    # A cursor is the index in `characters` of an unsorted row's next comparison. A partition's cursors are contiguous.
    characters, cursors = words.ravel(), order * width
    sizes = np.array([num_rows])
    first_ranks = np.array([0])
    depths = np.array([0])
    while len(sizes):
        starts, keys = np.cumsum(sizes) - sizes, characters[cursors]
        first, second, third = keys[
            starts + (rng.random((3, 1)) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.clip(first, np.minimum(second, third), np.maximum(second, third)), sizes
        )
        is_equal, is_greater = keys == pivots, keys > pivots
        num_equal, num_greater = (
            np.add.reduceat(mask, starts, dtype=np.int32)
            for mask in (is_equal, is_greater)
        )
        num_less = sizes - num_equal - num_greater

        partition_labels = is_equal.view(np.uint8) + 2 * is_greater.view(np.uint8)
        cursors = (cursors + is_equal)[np.argsort(partition_labels, kind="stable")]
        sizes = np.concatenate([num_less, num_equal, num_greater])
        first_ranks = np.concatenate(
            [first_ranks, first_ranks + num_less, first_ranks + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < width)
        is_active_row = np.repeat(is_active, sizes)
        row_offsets = cursors[~is_active_row] - np.repeat(
            depths[~is_active], sizes[~is_active]
        )
        finished_sizes = sizes[~is_active]
        rank_offsets = first_ranks[~is_active] - (
            np.cumsum(finished_sizes) - finished_sizes
        )
        order[np.arange(len(row_offsets)) + np.repeat(rank_offsets, finished_sizes)] = (
            row_offsets // width
        )
        cursors = cursors[is_active_row]
        sizes = sizes[is_active]
        first_ranks = first_ranks[is_active]
        depths = depths[is_active]
    return order
