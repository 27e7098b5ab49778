"""Check distributed operators against brute-force results, with many tasks and a skewed key."""

from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from tallydock.functions.keys import fingerprint_aggregates
from tallydock.functions.positions import earlier_matches, row_index_in_partition
from tallydock.operators.gaps import find_key_gaps
from tallydock.operators.graphs import (
    find_ancestors,
    find_terminal_nodes,
    connected_components,
)
from tallydock.operators.groups import with_group_min
from tallydock.operators.numbering import with_surrogate_key, with_prefix_sum
from tallydock.operators.runs import build_state_intervals
from tallydock.session import overridden
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def path_from(node, successors):
    """Return the path from ``node``, stopping at a terminal node or before revisiting a node."""
    path = [node]
    while path[-1] in successors and successors[path[-1]] not in path:
        path.append(successors[path[-1]])
    return path


@pytest.mark.parametrize("mode", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_running_counts_reset_per_partition(spark, mode):
    df = spark.range(0, 20, numPartitions=2).withColumn(
        "position", row_index_in_partition()
    )
    counted_df = df.withColumn(
        "earlier", earlier_matches(df.id.isin(2, 3, 15), col("position"))
    )
    expected = [
        (i, i % 10, sum(i - i % 10 <= match_id < i for match_id in (2, 3, 15)))
        for i in range(20)
    ]
    with overridden(spark, {"spark.sql.codegen.factoryMode": mode}):
        assert_rows(counted_df, expected)


def test_surrogate_keys_are_consecutive_and_ordered_with_duplicate_rows():
    values = [None] * 5 + [7] * 300 + list(range(100))
    keyed_df = with_surrogate_key(
        make_df("value int", zip(values[::-1])), "key", ["value"], start=10
    )
    assert_rows(keyed_df, enumerate([None] * 5 + sorted(values[5:]), start=10))


def test_prefix_sum_returns_exclusive_sums_and_total():
    amounts = Random(6).choices([0, 1, 2**33], k=100)
    df = make_df("turn int, amount bigint", list(enumerate(amounts))[::-1])
    prefix_sum_df, total = with_prefix_sum(df, "before", "amount", ["turn"])
    assert_rows(prefix_sum_df, zip(range(100), amounts, accumulate(amounts, initial=0)))
    assert total == sum(amounts)


def test_group_min_and_count_are_added_to_every_row():
    df = make_df(
        "key string, value int", [("rare", 9), *(("hot", i) for i in range(3, 500))]
    )
    assert_rows(
        with_group_min(df, ["key"], col("value"), spread_by=["value"]),
        [("rare", 9, 9, 1), *(("hot", i, 3, 497) for i in range(3, 500))],
    )


def test_key_gaps_are_found_across_bucket_boundaries_at_every_level():
    boundaries = [
        sign * 2**bits + d
        for sign in (1, -1)
        for bits in (16, 32, 48)
        for d in (-1, 0, 2)
    ]
    keys = sorted(
        {-(2**63), 2**63 - 1, -1, 0, *boundaries, *Random(7).sample(range(200_000), 50)}
    )
    df = make_df("key bigint, label string", [(key, str(key)) for key in keys])
    expected = [(a + 1, b - 1, str(a), str(b)) for a, b in pairwise(keys) if b - a > 1]
    assert_rows(find_key_gaps(df, "key", "label"), expected)


@pytest.mark.parametrize("cut_count", [1, 10, 1000])
def test_state_intervals_are_independent_of_partitioning(cut_count):
    rng = Random(8)
    histories = {
        "busy": rng.choices("aab", k=400),
        "steady": ["a"] * 200 + ["b"] + ["a"] * 200,
        "quiet": ["a", "b"],
    }
    events, expected = [], []
    for key, states in histories.items():
        events += [(key, time, state) for time, state in enumerate(states)]
        starts = [
            next(run)[0]
            for _, run in groupby(enumerate(states), lambda event: event[1])
        ]
        expected += [
            (key, start, states[start], end) for start, end in pairwise([*starts, None])
        ]
    df = make_df("key string, valid_from int, state string", events)
    assert_rows(build_state_intervals(df, ["key"], len(events), cut_count), expected)


def test_finds_terminal_nodes_and_returns_null_for_cycles():
    successors = {node: node + 1 for node in range(40)} | dict.fromkeys(
        range(100, 160), 20
    )
    successors |= {200: 201, 201: 202, 202: 203, 203: 201}
    paths = {node: path_from(node, successors) for node in successors}
    assert_rows(
        find_terminal_nodes(make_df("node int, successor int", successors.items())),
        [
            (
                (node, None, None)
                if path[-1] in successors
                else (node, path[-1], len(path) - 1)
            )
            for node, path in paths.items()
        ],
    )


def test_finds_ancestors_at_any_depth_and_in_cycles():
    parents = {node: node + 1 for node in range(12)} | {
        20: 21,
        21: 22,
        22: 21,
        30: 30,
        31: None,
    }
    assert_rows(
        find_ancestors(make_df("node int, parent int", parents.items())),
        [
            (node, ancestor)
            for node in parents
            for ancestor in path_from(node, parents)
            if ancestor in parents
        ],
    )


def test_connected_components_handles_paths_stars_self_loops_and_nulls():
    edges = [
        *pairwise(Random(9).sample(range(60), 60)),
        *((199, i) for i in range(100, 199)),
    ]
    edges += [(300, 301), (301, 300), (400, 400), (500, None)]
    assert_rows(
        connected_components(make_df("one int, other int", edges)),
        [
            (n, nodes[0])
            for nodes in (range(60), range(100, 200), range(300, 302))
            for n in nodes
        ],
    )


def test_fingerprints_ignore_only_row_order():
    datasets = [
        [("a", None), ("b", ""), ("b", "")],
        [("b", ""), ("a", None), ("b", "")],
        [("a", None), ("a", None), ("b", "")],
        [(None, "a"), ("b", ""), ("b", "")],
        [("a", ""), ("b", ""), ("b", "")],
    ]
    rows = [
        (number, *row) for number, dataset in enumerate(datasets) for row in dataset
    ]
    groups = make_df("number int, x string, y string", rows).groupBy("number")
    fingerprints = [
        row[1:]
        for row in sorted(collect_rows(groups.agg(*fingerprint_aggregates(["x", "y"]))))
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4
