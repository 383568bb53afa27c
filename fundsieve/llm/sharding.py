"""Longest-processing-time (LPT) sharding: assign groups, largest first, to the least-loaded shard.

LPT is sequential, but groups of equal size are interchangeable. The heap therefore processes the histogram of group
sizes, which has at most sqrt(2 * total size) rows, to compute each shard's quota of groups per size. Groups are then
assigned to these quotas in parallel. The resulting loads are identical to assigning the groups one at a time.
"""

from bisect import bisect_right
from collections import Counter
from heapq import heapify, heapreplace
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.batches import Batches, map_batches
from fundsieve.llm.frames import (
    add_row_number_by_bucket,
    restore_input_columns,
    nest_input_columns,
    store,
    workspace,
)
from fundsieve.operators.joins import skew_aware_join


class ShardLoads:
    """A min-heap of shards ordered by load, with ties broken by the lower shard number."""

    def __init__(self, num_shards: int):
        self._heap = [(0, shard) for shard in range(num_shards)]

    def place(self, size: int, num_groups: int) -> Counter[int]:
        """Assign each of `num_groups` equal-sized groups to the least-loaded shard and return the count per shard."""
        counts = (
            self._level(size, num_groups)
            if num_groups > 8 * len(self._heap)
            else Counter()
        )
        for _ in range(num_groups - counts.total()):
            load, shard = self._heap[0]
            heapreplace(self._heap, (load + size, shard))
            counts[shard] += 1
        return +counts

    def _level(self, size: int, num_groups: int) -> Counter[int]:
        """Assign all but the last few groups in bulk by filling every shard to a common load level."""
        min_load, least_loaded_shard = self._heap[0]
        if not size:
            return Counter({least_loaded_shard: num_groups})

        def quotas_at(level: int) -> Counter[int]:
            return Counter(
                {shard: max(-((load - level) // size), 0) for load, shard in self._heap}
            )

        levels = range(min_load, min_load + size * num_groups + 1)
        counts = quotas_at(
            levels[
                bisect_right(
                    levels, num_groups, key=lambda level: quotas_at(level).total()
                )
                - 1
            ]
        )
        self._heap = [
            (load + size * counts[shard], shard) for load, shard in self._heap
        ]
        heapify(self._heap)
        return counts


def assign_shards(
    rows: DataFrame, num_shards: int, *, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add a zero-based `shard` column and `slot`, a consecutive zero-based row number within the shard.

    Rows with the same `group` share a shard, and per-shard totals of `size` differ by at most the largest group.
    Slots are ordered by a hash of `order` and `group`, giving a deterministic shuffle; ties on both get consecutive
    slots. A shard's n rows are numbered in sqrt(n) buckets, so even a very large group is spread across many tasks.

    Null is a regular group key, and a null or negative size counts as 0. Groups are never split, regardless of size.
    Duplicate rows are assigned like any others. Input columns that collide with an output column are overwritten.
    Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    size = F.greatest(size, F.lit(0)).cast("long")
    keyed = nest_input_columns(
        rows,
        size=size,
        group=F.struct(group.alias("key")),
        draw=F.xxhash64(order, group),
    )
    with workspace(rows.sparkSession, "shards-of-groups") as store_result:
        groups = keyed.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        group_shards = store_result(
            _assign_groups_to_shards(store(groups, "groups"), num_shards)
        )
    row_counts = dict(group_shards.groupBy("shard").agg(F.sum("rows")).collect())
    num_buckets = F.lit(
        [isqrt(row_counts.get(shard, 0)) + 1 for shard in range(num_shards)]
    )[F.col("shard")]
    assigned = skew_aware_join(keyed, group_shards.drop("rows"), ["group"]).withColumn(
        "bucket", F.pmod("draw", num_buckets)
    )
    return restore_input_columns(
        add_row_number_by_bucket(assigned, ["shard"], ["draw", "group"], "slot"),
        "shard",
        "slot",
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields ascending slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign each group a `shard` by numbering the groups of each size and filling the shard quotas in order."""
    quotas = store(
        _shard_quotas(
            groups.groupBy("size").agg(F.count("*").alias("peers")), num_shards
        ),
        "shard-quotas",
    )
    bucketed = skew_aware_join(groups, quotas.select("size", "peers"), ["size"])
    bucketed = bucketed.withColumn(
        "bucket", F.pmod(F.xxhash64("group"), F.ceil(F.sqrt("peers")))
    )
    numbered = skew_aware_join(
        add_row_number_by_bucket(bucketed, ["size"], ["group"], "turn"),
        quotas.drop("peers"),
        ["size"],
    )
    return numbered.selectExpr(
        "group",
        "rows",
        "takers[size(filter(quota_ends, last -> last <= turn))] AS shard",
    )


def _shard_quotas(histogram: DataFrame, num_shards: int) -> DataFrame:
    """For each group size, return the shards that receive groups of that size and their cumulative quotas."""

    def compute_quotas(batches: Batches) -> Batches:
        loads = ShardLoads(num_shards)
        for batch in batches:
            quotas = list(
                map(loads.place, batch["size"].to_pylist(), batch["peers"].to_pylist())
            )
            shard_ids = pa.array(
                [list(quota) for quota in quotas], pa.list_(pa.int32())
            )
            quota_ends = pa.array(
                [list(accumulate(quota.values())) for quota in quotas],
                pa.list_(pa.int64()),
            )
            yield batch.append_column("takers", shard_ids).append_column(
                "quota_ends", quota_ends
            )

    largest_first = histogram.repartition(1).sortWithinPartitions(F.desc("size"))
    return map_batches(
        largest_first,
        compute_quotas,
        "size long, peers long, takers array<int>, quota_ends array<long>",
    )
