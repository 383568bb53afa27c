"""Compare the general-purpose operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundsieve.operators.edit_distance_join import join_within_edit_distance
from fundsieve.operators.graphs import connected_components, follow_to_roots
from fundsieve.operators.joins import flag_members, tiled_join
from fundsieve.operators.ranking import get_duplicate_rows
from fundsieve.operators.similarity_join import covering_masks, find_similar_names
from fundsieve.operators.spans import aggregate_covering_spans
from fundsieve.operators.trailing import add_preceding_min, add_rolling_sums
from tests.helpers import to_multiset, edit_distance

WINDOWS = (1, 2, 7, 10**12)


def test_add_rolling_sums(spark):
    rng = random.Random(1)
    rows = [
        (w, ts, rng.choice([None, -3, 5]))
        for w in (-4, 0, *WINDOWS)
        for ts in rng.sample(range(-30, 30), 35)
    ]
    expected = {
        (w, second): sum(
            v or 0
            for other_w, ts, v in rows
            if other_w == w and second - w <= ts <= second
        )
        for w, second, _ in rows
    }
    totals_df = add_rolling_sums(
        spark.createDataFrame(rows, "w long, second long, v long"),
        ["w"],
        "w",
        {"total": "v"},
    )
    assert {(row.w, row.second): row.total for row in totals_df.collect()} == expected


@pytest.mark.parametrize("slice_seconds", [None, 1, 3, 10])
def test_add_preceding_min(spark, slice_seconds):
    rng = random.Random(2)
    values = [
        (w, rng.randrange(-30, 30), rng.randrange(100))
        for w in WINDOWS
        for _ in range(20)
    ]
    probes = [(w, second) for w in WINDOWS for second in range(-32, 40)]
    expected = Counter(
        (
            w,
            second,
            min(
                (
                    v
                    for other_w, ts, v in values
                    if other_w == w and second - w <= ts < second
                ),
                default=None,
            ),
        )
        for w, second in probes
    )
    probes_df = spark.createDataFrame(probes, "w long, second long")
    values_df = spark.createDataFrame(values, "w long, second long, v int")
    assert (
        to_multiset(
            add_preceding_min(probes_df, values_df, ["w"], "w", "v", slice_seconds)
        )
        == expected
    )


@pytest.mark.parametrize("longest", [1, 16, 21])
def test_aggregate_covering_spans(spark, longest):
    rng = random.Random(longest)
    starts = [rng.randrange(-40, 40) for _ in range(120)]
    spans = [
        (
            rng.randrange(2),
            start,
            start + rng.randrange(-1, longest),
            rng.randrange(6),
            1,
            rng.random(),
        )
        for start in starts
    ]
    points = [
        (key, second, size)
        for key in range(3)
        for second in range(-45, 65, 1 + key * 8)
        for size in (0, 3)
    ]
    expected = Counter()
    for key, second, size in points:
        matched_values = [
            v
            for k, first, last, s, _, v in spans
            if k == key and first <= second <= last and s <= size
        ]
        if matched_values:
            expected[key, second, size, len(matched_values), max(matched_values)] += 1

    result_df = aggregate_covering_spans(
        spark.createDataFrame(points, "k int, second long, size int"),
        spark.createDataFrame(
            spans,
            "k int, first_second long, last_second long, size int, n int, v double",
        ),
        ["k"],
        longest,
        {"n": "sum", "v": "max"},
    )
    assert to_multiset(result_df) == expected


def test_connected_components_handles_long_path_star_and_isolated_nodes(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    star_nodes = range(300, 400)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((399, node) for node in star_nodes),
        (500, 500),
        (501, None),
    ]
    nodes_df = spark.createDataFrame(
        [(node,) for node in (*path_nodes, *star_nodes, 500, 501)], "id int"
    )
    components_df = connected_components(
        nodes_df, "id", spark.createDataFrame(edges * 2, "node int, other int")
    )
    assert dict(components_df.collect()) == {
        **dict.fromkeys(path_nodes, 0),
        **dict.fromkeys(star_nodes, 300),
        500: 500,
        501: 501,
    }


def test_follow_to_roots(spark):
    parents_df = spark.createDataFrame(
        [*((n, n - 1) for n in range(1, 40)), (70, 5), (81, 80)], "node int, parent int"
    )
    assert to_multiset(follow_to_roots(parents_df)) == Counter(
        [*((n, 0, n) for n in range(1, 40)), (70, 0, 6), (81, 80, 1)]
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_join_within_edit_distance(spark, max_edits):
    rng = random.Random(4)
    texts, targets = (
        {"".join(rng.choices("ab😀", k=rng.randint(1, 9))) for _ in range(150)}
        for _ in range(2)
    )
    expected = Counter(
        (a, b, d)
        for a in texts
        for b in targets
        if (d := edit_distance(a, b)) <= max_edits
    )
    left_df = spark.createDataFrame(zip(texts), "a string")
    right_df = spark.createDataFrame(zip(targets), "b string")
    assert (
        to_multiset(join_within_edit_distance(left_df, "a", right_df, "b", max_edits))
        == expected
    )


@given(st.sets(st.integers(0, 62), max_size=30), st.integers(0, 3))
def test_at_least_one_covering_mask_excludes_all_differing_bits(
    bit_positions, extra_distance
):
    diff_mask = sum(1 << bit for bit in bit_positions)
    assert any(
        mask & diff_mask == 0
        for mask in covering_masks(len(bit_positions) + extra_distance)
    )


@pytest.mark.parametrize(
    ("small_block", "tile_rows"), [(10_000, 10_000), (12, 50), (0, 5)]
)
def test_find_similar_names_returns_all_matching_pairs(spark, small_block, tile_rows):
    rng = random.Random(5)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 1 + len(name) // 5)):
            pos = rng.randrange(len(name))
            name = (
                name[:pos]
                + rng.choice(["", "Q", "E", name[pos] + "X"])
                + name[pos + 1 :]
                or "A"
            )
        return name

    originals = [
        "".join(rng.choices("AAEEINORSTLMKZB", k=length))
        for length in (*range(1, 31), 60, 90, 150)
    ]
    names = sorted({add_typos(name) for name in originals for _ in range(30)})
    pairs = pa.Table.from_pylist([{"a": a, "b": b} for a, b in combinations(names, 2)])
    expected = (
        duckdb.from_arrow(pairs)
        .filter("jaro_winkler_similarity(a, b) >= 0.9")
        .fetchall()
    )

    names_df = spark.createDataFrame(
        [(1, name) for name in names], "block int, name string"
    )
    matches = find_similar_names(
        names_df, ["block"], 0.9, small_block, tile_rows
    ).collect()
    assert sum(a[0] != b[0] for a, b in expected) > 20
    assert sorted(
        tuple(sorted((row.name, row.other_name))) for row in matches
    ) == sorted(expected)


def test_tiled_join_matches_standard_join(spark):
    left_df = spark.createDataFrame([(n % 3, n) for n in range(20)], "k int, a int")
    right_df = spark.createDataFrame(
        [(min(n, 1), n % 25) for n in range(40)], "k int, b int"
    )
    assert to_multiset(
        tiled_join(left_df, right_df, ["k"], tile_rows=4)
    ) == to_multiset(left_df.join(right_df, "k"))


def test_flag_members_does_not_duplicate_rows_or_match_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    members_df = spark.createDataFrame([("a",), ("a",), (None,)], "y string")
    assert to_multiset(flag_members(df, "x", members_df, "flag")) == Counter(
        [("a", True), ("b", False), (None, False)]
    )


def test_get_duplicate_rows_includes_exact_duplicates_of_first_row(spark):
    df = spark.createDataFrame([("a", 1)] * 3 + [("a", 2), ("b", 5)], "k string, v int")
    assert to_multiset(get_duplicate_rows(df, ["k"], "v")) == Counter(
        {("a", 1): 2, ("a", 2): 1}
    )
