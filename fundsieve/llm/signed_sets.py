"""Order shingle sets by corpus frequency and compute their signatures for the Jaccard join.

Counting with one row per shingle would shuffle many times the corpus size, so documents are packed into blocks. Each
block sends one row of distinct shingles and their counts to each counting bucket, and receives a frequency level per
shingle. A shingle that occurs in every document therefore adds only one entry per block to its bucket.

A block is one Arrow batch, and a bucket counts roughly as many shingles as a block contains. Use larger batches on
executors with more memory to get fewer, larger rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.batches import (
    Batches,
    flatten_binary,
    map_batches,
    map_groups,
    pack_numbers,
    run_starts,
    unpack_numbers,
    concat_batches,
)
from fundsieve.llm.frames import store, workspace
from fundsieve.llm.prefixes import allowed_misses, frequency_levels, signatures
from fundsieve.llm.shingles import shingle_sets

_SETS_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "signatures": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)
_SETS_DDL = "id long, size long, shared long, digest binary, tokens binary, signatures array<long>, reaches array<long>"
_TEXTS_BUCKET = -1


def build_set_signatures(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized table with the shingle set `size` and a unique `serial` for each (id, text) row.

    Sets that share enough tokens with other documents to be match candidates also get a `digest`, a `shared` token
    count, those `tokens` packed as binary, and `signatures` with their `reaches`. Otherwise these columns are null.
    """
    with workspace(texts.sparkSession, "shingle-sets") as store_result:
        blocks = map_batches(texts, _compress, "text_bytes long, payload binary")
        blocks = store(
            blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
        )
        (num_buckets,) = blocks.selectExpr(
            "coalesce(ceil(sum(text_bytes) / max(text_bytes)), 1)"
        ).first()

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"], strict=True
                ):
                    tokens, _ = shingle_sets(_decompress(payload)["text"], shingle_size)
                    yield _count_request(block_id, _counting_keys(tokens, num_buckets))

        def compute_signatures(_: tuple[int, ...], batches: Batches) -> Batches:
            payloads = concat_batches(batches)["payload"]
            docs = _decompress(payloads[0])
            tokens, offsets = shingle_sets(docs["text"], shingle_size)
            levels = unpack_numbers(payloads[1:], np.uint8)[
                _dense_ranks(_counting_keys(tokens, num_buckets))
            ]
            records = [
                {
                    "id": doc_id,
                    **_build_signature_record(
                        tokens[start:end], levels[start:end], threshold
                    ),
                }
                for doc_id, start, end in zip(
                    docs["id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _SETS_ARROW_SCHEMA)

        requests = map_batches(
            blocks,
            build_requests,
            "bucket long, block long, keys binary, counts binary",
        )
        responses = map_groups(
            requests,
            ["bucket"],
            _answer_count_requests,
            "block long, bucket long, payload binary",
        )
        combined = responses.unionByName(
            blocks.select("block", F.lit(_TEXTS_BUCKET).alias("bucket"), "payload")
        )
        sets = map_groups(
            combined, ["block"], compute_signatures, _SETS_DDL, order_by=["bucket"]
        )
        return store_result(sets.withColumn("serial", F.monotonically_increasing_id()))


def _compress(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "text_bytes": [batch["text"].nbytes],
                "payload": [sink.getvalue().to_pybytes()],
            }
        )


def _decompress(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _counting_keys(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build a key for each token from its bucket number followed by its low 32 bits.

    Rare key collisions merge the tokens' counts. This only affects token order, and any consistent order is correct.
    """
    return (((tokens >> 32) * np.uint64(num_buckets)) >> 32 << 32) | (
        tokens & np.uint64(0xFFFFFFFF)
    )


def _count_request(block_id: int, keys: np.ndarray) -> pa.RecordBatch:
    keys.sort()
    key_starts = run_starts(keys)
    counts = np.diff(key_starts, append=len(keys))
    keys = keys[key_starts]
    bucket_starts = run_starts(keys >> 32)
    offsets = np.append(bucket_starts, len(keys))
    return pa.record_batch(
        {
            "bucket": (keys[bucket_starts] >> 32).astype(np.int64),
            "block": np.full(len(bucket_starts), block_id),
            "keys": pack_numbers(keys.astype(np.uint32), offsets),
            "counts": pack_numbers(counts.astype(np.uint32), offsets),
        }
    )


def _answer_count_requests(_: tuple[int, ...], batches: Batches) -> Batches:
    requests = concat_batches(batches)
    ranks = _dense_ranks(unpack_numbers(requests["keys"], np.uint32))
    levels = frequency_levels(
        np.bincount(ranks, unpack_numbers(requests["counts"], np.uint32))
    )[ranks]
    offsets = flatten_binary(requests["keys"])[1] // np.dtype(np.uint32).itemsize
    yield requests.select(["block", "bucket"]).append_column(
        "payload", pack_numbers(levels, offsets)
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, in ascending order."""
    return np.unique(keys, return_inverse=True)[1]


def _build_signature_record(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict[str, object]:
    size = len(tokens)
    num_shared = np.count_nonzero(levels)
    if not num_shared or size - num_shared > allowed_misses(size, threshold):
        return {"size": size}
    rarest_first = np.argsort(levels, kind="stable")[size - num_shared :]
    reach_by_signature = signatures(
        tokens[rarest_first], levels[rarest_first], size, threshold
    )
    return {
        "size": size,
        "shared": num_shared,
        "digest": xxhash.xxh3_128_digest(tokens),
        "tokens": tokens[rarest_first].tobytes(),
        "signatures": list(reach_by_signature),
        "reaches": list(reach_by_signature.values()),
    }
