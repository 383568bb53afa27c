import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundsieve.llm.sharding import ShardLoads, assign_shards, write_shards
from tests.helpers import to_multiset
from tests.llm.corpus import make_documents_df, add_conflicting_columns


def expected_shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assign_shards_by_text(docs, num_shards: int):
    return assign_shards(
        docs,
        num_shards,
        size=F.length("text"),
        group=F.col("text"),
        order=F.col("doc_id"),
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 300), max_size=8),
    st.integers(1, 7),
)
def test_batch_assignment_matches_sequential_assignment(histogram, num_shards):
    heap, loads = ShardLoads(num_shards), [0] * num_shards
    for size in sorted(histogram, reverse=True):
        counts_by_shard = heap.place(size, histogram[size])
        assert counts_by_shard.total() == histogram[size]
        loads = [
            load + size * counts_by_shard[shard] for shard, load in enumerate(loads)
        ]
    assert loads == expected_shard_loads(
        list(Counter(histogram).elements()), num_shards
    )


def test_balances_loads_colocates_groups_and_assigns_contiguous_slots(spark):
    rng = random.Random(8)
    texts = [
        f"{rng.randrange(900):0{rng.choice([4, 4, 4, 9, rng.randrange(4, 99)])}d}"
        for _ in range(1500)
    ]
    texts += ["hot"] * 750
    docs = make_documents_df(spark, enumerate(texts))
    assigned = assign_shards_by_text(docs, 5)

    loads, slots_by_shard = [0] * 5, defaultdict(list)
    for row in assigned.collect():
        loads[row.shard] += len(row.text)
        slots_by_shard[row.shard].append(row.slot)
    assert loads == expected_shard_loads(
        [len(text) * count for text, count in Counter(texts).items()], 5
    )
    assert len(to_multiset(assigned, "text", "shard")) == len(set(texts))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert to_multiset(assign_shards_by_text(docs.repartition(7), 5)) == to_multiset(
        assigned
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (None, "x" * 10**6), (4, "a"), (4, "a")]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "shard")
    assigned = assign_shards_by_text(docs, 24)
    assert to_multiset(assigned, "doc_id", "shard", "size") == Counter(
        (doc_id, shard, "own")
        for doc_id, shard in [(None, 0), (4, 1), (4, 1), (1, 2), (2, 2), (3, 2)]
    )
    assert set(to_multiset(assigned, "shard", "slot")) == {
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (2, 2),
    }
    assert assign_shards_by_text(docs.limit(0), 24).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path: Path):
    write_shards(
        assign_shards_by_text(
            make_documents_df(spark, ((n, f"{n:03d}") for n in range(300))), 3
        ),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(100))
