"""Utilities for running NumPy code over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CHUNKS_PER_BATCH = 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition, in batches of approximately `BATCH_BYTES`."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: _coalesce_batches(func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple[int, ...], Batches], Batches],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer `keys` and call `func` with each group's key and batch iterator, sorted by `order_by`.

    Unlike `applyInArrow`, this preserves row order within a group and transfers many small groups in one batch.
    """

    def split_by_key(
        batches: Batches,
    ) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(key_values)]):
                yield tuple(key_values[start].tolist()), batch.slice(start, end - start)

    def apply_to_groups(batches: Batches) -> Batches:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_groups,
        schema,
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF, marked nondeterministic so it runs once per row even if its result is reused."""
    _limit_batch_size(SparkSession.active())

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply_to_arrays, return_type).asNondeterministic()


def concat_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate `batches` into a single batch. The input must fit in memory."""
    return pa.concat_batches(list(batches))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_numbers(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode a binary array into a flat NumPy array of `dtype`."""
    return np.require(flatten_binary(values)[0].view(dtype), requirements="A")


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode `numbers` as a binary array with one value per pair of consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer((offsets * numbers.itemsize).astype(np.int32)),
        pa.py_buffer(numbers.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, since intermediate arrays are many times a batch's size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine small batches to reduce Spark's fixed per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES // 4 or len(buffer) == _MAX_CHUNKS_PER_BATCH:
            yield concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield concat_batches(buffer)
