"""A sparse suffix array that finds every duplicate window of a fixed length.

A window's anchor is the position of its minimizer, the `lead`-byte substring with the smallest hash. Equal windows
select the same position, so only suffixes starting at anchors need sorting (Grabowski and Raniszewski, SPIRE 2015).
Adjacent windows usually share an anchor, leaving about one suffix per (length - lead) / 2 windows. A window's `shift`
is the byte offset of its anchor within the window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from fundsieve.llm.batches import run_starts, splitmix64
from fundsieve.llm.suffix_sort import sort_with_lcp

_WINDOW_BATCH_SIZE = 1 << 16
_SALT_BYTES = 4


class Suffixes(NamedTuple):
    """A batch of anchored suffixes, each with its windows' shift range and a `context` row containing those windows.

    `variants` distinguishes texts that share an id.
    """

    ids: np.ndarray
    variants: np.ndarray
    positions: np.ndarray
    least_shifts: np.ndarray
    most_shifts: np.ndarray
    context: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[rows] for column in self))

    def draws(self) -> np.ndarray:
        """Return a hash of each suffix's (id, variant, position)."""
        locations = self.variants.astype(np.uint64) << 32 | self.positions.astype(
            np.uint64
        )
        return splitmix64(splitmix64(self.ids.view(np.uint64)) + locations)


@dataclass(frozen=True)
class Anchoring:
    """The minimizer scheme for windows of `length` bytes. In each context row, the anchor is at column `max_shift`."""

    length: int

    @property
    def lead(self) -> int:
        return self.length - self.max_shift

    @property
    def max_shift(self) -> int:
        return min(self.length * 3 // 5, 100)

    def suffixes(
        self,
        ids: np.ndarray,
        variants: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[Suffixes]:
        """Yield the anchored suffixes of the texts concatenated in `data`, in batches of bounded size."""
        for start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
            minimizers = self._elect(chunk)
            first_windows = run_starts(minimizers)
            anchors = minimizers[first_windows].astype(np.int64)
            end_windows = np.append(first_windows[1:], len(minimizers))
            text_idx = np.searchsorted(offsets, start + anchors, side="right") - 1
            positions = start + anchors - offsets[text_idx]
            remaining = offsets[text_idx + 1] - start - anchors
            # Exclude windows that cross a text boundary.
            min_shifts = np.maximum(anchors - end_windows + 1, self.length - remaining)
            max_shifts = np.minimum(anchors - first_windows, positions)
            rows = np.flatnonzero(min_shifts <= max_shifts)
            context = sliding_window_view(
                np.pad(chunk, self.max_shift), self.max_shift + self.length
            )[anchors[rows]]
            shifts = min_shifts[rows].astype(np.uint8), max_shifts[rows].astype(
                np.uint8
            )
            yield Suffixes(
                ids[text_idx[rows]],
                variants[text_idx[rows]],
                positions[rows].astype(np.int32),
                *shifts,
                context,
            )

    def range_keys(self, suffixes: Suffixes) -> np.ndarray:
        """Return range partitioning keys: each suffix's prefix plus a salt that spreads hot prefixes across buckets."""
        salts = (
            (suffixes.draws() >> 32)
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, _SALT_BYTES)
        )
        return (
            np.hstack([self.leads(suffixes), salts])
            .view(f"S{self.lead + _SALT_BYTES}")
            .ravel()
        )

    def leads(self, suffixes: Suffixes) -> np.ndarray:
        return suffixes.context[:, self.max_shift : self.length]

    def windows(self, suffixes: Suffixes, shift: int) -> np.ndarray:
        return suffixes.context[
            :, self.max_shift - shift : self.max_shift - shift + self.length
        ]

    def pack(self, suffixes: Suffixes) -> bytes:
        """Serialize and compress suffixes, omitting context bytes that none of their windows cover."""
        columns = [np.diff(suffixes.ids, prepend=0), *suffixes[1:-1]]
        byte_planes = [
            column.view(np.uint8).reshape(len(column), -1).T.tobytes()
            for column in columns
        ]
        covered = suffixes.context[
            self._covered(suffixes.least_shifts, suffixes.most_shifts)
        ]
        stream = zstandard.ZstdCompressor(level=1).compressobj(
            size=sum(map(len, byte_planes)) + len(covered)
        )
        end_of_block = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        blocks = [
            stream.compress(part) + stream.flush(end_of_block)
            for part in (*byte_planes, covered)
        ]
        return b"".join([*blocks, stream.flush()])

    def unpack(self, payload: bytes, count: int) -> Suffixes:
        data = np.frombuffer(zstandard.decompress(payload), np.uint8)
        columns = []
        for dtype in (np.int64, np.int32, np.int32, np.uint8, np.uint8):
            byte_planes, data = np.split(data, [count * np.dtype(dtype).itemsize])
            columns.append(byte_planes.reshape(-1, count).T.ravel().view(dtype))
        id_deltas, variants, positions, min_shifts, max_shifts = columns
        context = np.zeros((count, self.max_shift + self.length), np.uint8)
        context[self._covered(min_shifts, max_shifts)] = data
        return Suffixes(
            np.cumsum(id_deltas), variants, positions, min_shifts, max_shifts, context
        )

    def repeated_windows(self, suffixes: Suffixes) -> np.ndarray:
        """Return a (shift, suffix) mask of the windows that also occur in a document with a smaller id.

        Windows with the same shift are equal if they match on `length - shift` bytes from the anchor and `shift` bytes
        before it. Sorting the suffixes and their reversed left contexts turns each condition into a contiguous run.
        """
        is_duplicate = np.zeros((self.max_shift + 1, len(suffixes.ids)), bool)
        order, forward_lcp = sort_with_lcp(suffixes.context[:, self.max_shift :])
        matches_previous = forward_lcp >= self.lead
        has_prefix_match = matches_previous | np.append(matches_previous[1:], False)
        rows = order[has_prefix_match]
        forward_lcp = forward_lcp[has_prefix_match]

        prefix_ids = (
            np.cumsum(forward_lcp < self.lead)
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        backward_keys = np.hstack(
            [prefix_ids, suffixes.context[rows, : self.max_shift][:, ::-1]]
        )
        backward_order, backward_lcp = sort_with_lcp(backward_keys)
        rows = rows[backward_order]
        backward_lcp = backward_lcp - prefix_ids.shape[1]
        ids = suffixes.ids[rows]
        min_shifts = suffixes.least_shifts[rows]
        max_shifts = suffixes.most_shifts[rows]
        for shift in range(self.max_shift + 1):
            active = np.flatnonzero((min_shifts <= shift) & (shift <= max_shifts))
            forward_run_ids = np.cumsum(forward_lcp < self.length - shift)[
                backward_order[active]
            ]
            class_ids = (
                np.cumsum(backward_lcp < shift)[active] * (len(rows) + 1)
                + forward_run_ids
            )
            is_duplicate[shift, rows[active]] = ids[active] > _min_per_class(
                class_ids, ids[active]
            )
        return is_duplicate

    def _elect(self, chunk: np.ndarray) -> np.ndarray:
        """Return the anchor position of each window, breaking hash ties by the leftmost position."""

        def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mixed = left * np.uint32(0x9E3779B1) + right
            return mixed ^ (mixed >> 15)

        hashes = _reduce_sliding_windows(
            chunk.astype(np.uint32), self.lead, combine_hashes
        ) * np.uint32(0x85EBCA6B)
        sort_keys = (hashes & np.uint32(0xFFFF0000)).astype(
            np.uint64
        ) << 16 | np.arange(len(hashes), dtype=np.uint64)
        return _reduce_sliding_windows(
            sort_keys, self.max_shift + 1, np.minimum
        ).astype(np.uint32)

    def _covered(self, min_shifts: np.ndarray, max_shifts: np.ndarray) -> np.ndarray:
        shifts = np.arange(self.max_shift + 1)[:, None]
        columns = np.arange(-self.max_shift, self.length)
        return (columns >= -shifts)[max_shifts] & (columns < self.length - shifts)[
            min_shifts
        ]


def concat_suffixes(parts: list[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*parts, strict=True)))


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining subwindows that double in width and may overlap."""
    current_width = 1
    while current_width < width:
        stride = min(current_width, width - current_width)
        values = combine(values[:-stride], values[stride:])
        current_width = current_width + stride
    return values


def _min_per_class(class_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(class_ids, kind="stable")
    starts = run_starts(class_ids[order])
    minimums = np.empty_like(values)
    minimums[order] = np.repeat(
        np.minimum.reduceat(values[order], starts), np.diff(starts, append=len(order))
    )
    return minimums
