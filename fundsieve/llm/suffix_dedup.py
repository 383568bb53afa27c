"""Remove substrings that already occur in an earlier document, using a distributed suffix array.

Suffixes are range-partitioned into buckets by prefix, using sampled splitters. Each task sorts one bucket at a time
with multikey quicksort and compares adjacent suffixes. Hot prefixes that span several buckets are first deduplicated
within each bucket, and the remaining windows are then compared across bucket boundaries.

Suffixes include their context, so they take up several times the corpus size. The ranges are therefore processed in
passes, each of which frees its shuffle files before the next begins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.batches import (
    Batches,
    make_arrow_udf,
    flatten_binary,
    map_batches,
    map_groups,
    lengths_to_offsets,
    pack_numbers,
    run_starts,
)
from fundsieve.llm.frames import (
    INPUT_STRUCT,
    restore_input_columns,
    nest_input_columns,
    store,
    utf8,
    workspace,
)
from fundsieve.llm.sparse_suffixes import Anchoring, Suffixes, concat_suffixes
from fundsieve.operators.joins import skew_aware_join

_SAMPLES_PER_BUCKET = 32
_MAX_BUCKETS_PER_PASS = 1 << 20
_TEXT_KEYS = ["id", "variant"]
_MATCHES_SCHEMA = "id long, variant int, start int, end int, window binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_suffixes: int = 200_000,
    passes: int = 2,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte window that also occurs in a document with a smaller id.

    Adds `removed`, the merged (start, end) spans of removed bytes, and `kept`, the remaining bytes. A span may split
    a character, so `kept` is binary. Matches are computed on the original input and never span documents; duplicates
    within a single document are kept. More `passes` use less disk space but read the texts more often.

    Null text is treated as empty. Rows with a null id are kept intact and do not affect other rows. Rows sharing an
    id, such as duplicate rows, are not deduplicated against each other, and each is evaluated on its own text. Other
    columns pass through unless their names collide with an output column. Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("Repeats are at least one byte long.")
    anchoring = Anchoring(min_length)
    doc_id = F.col(id_column).cast("long")
    text = utf8(text_column)
    texts = docs.select(doc_id.alias("id"), text.alias("bytes")).filter(
        "id IS NOT NULL"
    )
    duplicate_ids = store(
        texts.groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr("id", "true is_shared"),
        "shared-ids",
    )
    with workspace(docs.sparkSession, "repeated-runs") as store_result:
        texts = _distinct_texts(texts, duplicate_ids)
        matches_per_pass = [
            store(ranges.findings(texts), "repeated-windows")
            for ranges in _plan_passes(texts, anchoring, bucket_suffixes, passes)
        ]
        spans = _resolve_boundary_matches(
            reduce(DataFrame.union, matches_per_pass)
        ).groupBy(*_TEXT_KEYS)
        spans = spans.agg(
            F.expr(
                "sort_array(collect_list(shiftleft(bigint(start), 32) | end)) AS spans"
            )
        )
        removed = make_arrow_udf(_merge_spans, "array<struct<start int, end int>>")(
            "spans"
        )
        merged_spans = store_result(spans.select(*_TEXT_KEYS, removed.alias("removed")))
    input_text = utf8(f"{INPUT_STRUCT}.`{text_column}`")
    df = skew_aware_join(
        nest_input_columns(docs, id=doc_id), duplicate_ids, ["id"], "left"
    )
    df = df.withColumn(
        "variant", F.when(F.col("is_shared"), F.hash(input_text)).otherwise(0)
    )
    df = skew_aware_join(df, merged_spans, _TEXT_KEYS, "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    deduplicated_text = make_arrow_udf(_remove_spans, "binary")(input_text, "removed")
    return restore_input_columns(
        df.withColumn("kept", deduplicated_text), "removed", "kept"
    )


@dataclass(frozen=True)
class _BucketRanges:
    """Consecutive buckets. Bucket n covers range keys from `bounds[n]` (inclusive) to `bounds[n + 1]` (exclusive)."""

    anchoring: Anchoring
    bounds: np.ndarray
    bucket_suffixes: int

    def findings(self, texts: DataFrame) -> DataFrame:
        """Return the spans to remove, plus candidate spans (non-null `window`) that need a cross-bucket comparison."""
        bucketed = map_batches(
            texts, self._deal, "bucket long, count long, payload binary"
        )
        return map_groups(bucketed, ["bucket"], self._settle, _MATCHES_SCHEMA)

    def _deal(self, batches: Batches) -> Batches:
        buffer, count = [], 0
        for suffixes in _iter_suffixes(batches, self.anchoring):
            keys = self.anchoring.range_keys(suffixes)
            buffer.append(
                suffixes.take(
                    np.flatnonzero((self.bounds[0] <= keys) & (keys < self.bounds[-1]))
                )
            )
            count += len(buffer[-1].ids)
            if count >= self.bucket_suffixes:
                yield self._cells(concat_suffixes(buffer))
                buffer, count = [], 0
        if count:
            yield self._cells(concat_suffixes(buffer))

    def _cells(self, suffixes: Suffixes) -> pa.RecordBatch:
        buckets = (
            np.searchsorted(
                self.bounds, self.anchoring.range_keys(suffixes), side="right"
            )
            - 1
        )
        order = np.argsort(buckets, kind="stable")
        starts = run_starts(buckets[order])
        groups = np.split(order, starts[1:])
        payloads = [self.anchoring.pack(suffixes.take(group)) for group in groups]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]],
                "count": list(map(len, groups)),
                "payload": payloads,
            }
        )

    def _settle(self, key: tuple[int, ...], batches: Batches) -> Batches:
        (bucket,), anchoring = key, self.anchoring
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        suffixes = concat_suffixes(
            [anchoring.unpack(record["payload"], record["count"]) for record in records]
        )
        is_duplicate = anchoring.repeated_windows(suffixes)

        # All windows of a suffix overlap, so its duplicate windows merge into a single span.
        rows = np.flatnonzero(is_duplicate.any(axis=0))
        shift_mask = is_duplicate[:, rows]
        starts = (
            suffixes.positions[rows]
            - anchoring.max_shift
            + shift_mask[::-1].argmax(axis=0)
        )
        ends = suffixes.positions[rows] - shift_mask.argmax(axis=0) + anchoring.length
        yield _build_match_batch(
            suffixes.take(rows), starts, ends, pa.nulls(len(rows), pa.binary())
        )

        rows = np.flatnonzero(
            self._is_cut_by(bucket, suffixes) | self._is_cut_by(bucket + 1, suffixes)
        )
        on_boundary = suffixes.take(rows)
        is_duplicate = is_duplicate[:, rows]
        for shift in range(anchoring.max_shift + 1 if len(rows) else 0):
            pending = on_boundary.take(
                (on_boundary.least_shifts <= shift)
                & (shift <= on_boundary.most_shifts)
                & ~is_duplicate[shift]
            )
            windows = pack_numbers(
                anchoring.windows(pending, shift),
                np.arange(len(pending.ids) + 1) * anchoring.length,
            )
            yield _build_match_batch(
                pending,
                pending.positions - shift,
                pending.positions - shift + anchoring.length,
                windows,
            )

    def _is_cut_by(self, bound_idx: int, suffixes: Suffixes) -> np.ndarray:
        """Return a mask of the suffixes whose prefix spans a bucket boundary. Only salted boundaries split a prefix."""
        bound = self.bounds[bound_idx : bound_idx + 1].view(np.uint8)
        prefix, salt = np.split(bound, [self.anchoring.lead])
        return (
            (self.anchoring.leads(suffixes) == prefix).all(axis=1)
            if salt.any()
            else np.zeros(len(suffixes.ids), bool)
        )


def _distinct_texts(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate (id, bytes) and add `variant`: a text hash for duplicate ids, else 0. Unique ids are not shuffled."""
    deduplicated = store(
        skew_aware_join(texts, duplicate_ids, ["id"]).select("id", "bytes").distinct(),
        "texts-of-shared-ids",
    )
    unique_id_texts = skew_aware_join(texts, duplicate_ids, ["id"], "left_anti")
    return unique_id_texts.withColumn("variant", F.lit(0)).union(
        deduplicated.withColumn("variant", F.hash("bytes"))
    )


def _iter_suffixes(batches: Batches, anchoring: Anchoring) -> Iterator[Suffixes]:
    for batch in batches:
        yield from anchoring.suffixes(
            batch["id"].to_numpy(),
            batch["variant"].to_numpy(),
            *flatten_binary(batch["bytes"]),
        )


def _build_match_batch(
    suffixes: Suffixes, starts: np.ndarray, ends: np.ndarray, windows: pa.Array
) -> pa.RecordBatch:
    spans = {"start": np.int32(starts), "end": np.int32(ends), "window": windows}
    return pa.record_batch({"id": suffixes.ids, "variant": suffixes.variants, **spans})


def _plan_passes(
    texts: DataFrame, anchoring: Anchoring, bucket_suffixes: int, passes: int
) -> Iterator[_BucketRanges]:
    """Sample the suffixes, sort the sample on the cluster, and fetch its splitters one pass at a time."""
    stride = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batches: Batches) -> Batches:
        for suffixes in _iter_suffixes(batches, anchoring):
            keys = anchoring.range_keys(
                suffixes.take(np.flatnonzero(suffixes.draws() % stride == 0))
            )
            yield pa.record_batch({"key": pack_numbers(keys, np.arange(len(keys) + 1))})

    sorted_sample = store(
        map_batches(texts, sample_keys, "key binary"), "suffix-sample"
    ).orderBy("key")
    splitters = store(
        sorted_sample.filter(
            F.monotonically_increasing_id() % _SAMPLES_PER_BUCKET == 0
        ),
        "splitters",
    )
    buckets_per_pass = min(
        max(math.ceil((splitters.count() + 1) / passes), _SAMPLES_PER_BUCKET),
        _MAX_BUCKETS_PER_PASS,
    )
    keys = (bytes(row.key) for row in splitters.orderBy("key").toLocalIterator())
    upper_sentinel = b"\xff" * (anchoring.length + 8)
    for ranges in batched(
        pairwise(
            chain([b""], _align_first_splitters(keys, anchoring.lead), [upper_sentinel])
        ),
        buckets_per_pass,
    ):
        yield _BucketRanges(
            anchoring,
            np.array([ranges[0][0], *(upper for _, upper in ranges)]),
            bucket_suffixes,
        )


def _align_first_splitters(
    splitters: Iterator[bytes], prefix_length: int
) -> Iterator[bytes]:
    """Strip the salt from the first splitter of each prefix, so that only hot prefixes are split across buckets."""
    for previous, splitter in pairwise(chain([b""], splitters)):
        yield (
            splitter
            if splitter[:prefix_length] == previous[:prefix_length]
            else splitter[:prefix_length]
        )


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    candidates = matches.filter("window IS NOT NULL")
    min_ids = candidates.groupBy("window").agg(F.min("id").alias("owner"))
    duplicates = skew_aware_join(candidates, min_ids, ["window"]).filter("id > owner")
    return (
        matches.filter("window IS NULL")
        .drop("window")
        .unionByName(duplicates.drop("window", "owner"))
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each row. Spans must be sorted and packed as `start << 32 | end`."""
    values = spans.flatten().to_numpy()
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    row_bases = np.repeat(np.arange(len(spans)) << 32, np.diff(offsets))
    starts = row_bases + (values >> 32)
    max_ends = np.maximum.accumulate(row_bases + (values & 0xFFFFFFFF))
    first_idx = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
    last_idx = np.append(first_idx[1:], len(values)) - 1
    merged = pa.StructArray.from_arrays(
        [np.int32(starts[first_idx]), np.int32(max_ends[last_idx])], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_idx, offsets), merged)


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *chain.from_iterable(span.values() for span in spans),
            len(text),
        ]
        return b"".join(text[start:end] for start, end in batched(boundaries, 2))

    return pa.array(
        map(remove_from_text, texts.to_pylist(), removed.to_pylist()), pa.binary()
    )
