"""Tests for pointer jumping against naive traversal on deep, wide, broken and cyclic trees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybook.operators.forest import BROKEN, CYCLE, ROOT, PathAggregate, Forest
from tests.frames import collect_by_key, create_df, collect_sorted_tuples


def build_parent_map():
    """Build a parent map with random edges, a deep chain, a wide fan-out and a long cycle.

    A long chain of non-cycle nodes leads into the cycle.
    """
    rng = random.Random(3)
    ids = [f"{n:04d}" for n in rng.sample(range(10_000), 620)]
    random_ids = ids[:150]
    chain_ids = ids[150:350]
    sibling_ids = ids[350:500]
    tail_and_cycle_ids = ids[500:]
    parents = {
        node: rng.choice([None, "", "unknown", node] * 3 + random_ids)
        for node in random_ids
    }
    parents |= dict(zip(chain_ids, [None, *chain_ids]))
    parents |= dict.fromkeys(sibling_ids, chain_ids[3])
    return parents | dict(
        zip(tail_and_cycle_ids, [*tail_and_cycle_ids[1:], tail_and_cycle_ids[56]])
    )


PARENTS = build_parent_map()


def walk_ancestors(node):
    """Return the path from the node through its ancestors, and the ID where traversal stops."""
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path, node


@pytest.fixture(scope="module")
def forest(spark):
    edges_df = create_df(spark, "id string, parent string", PARENTS.items())
    return Forest.resolve(
        edges_df, "id", "parent", {"path": PathAggregate(F.array("id"), F.concat)}
    )


def test_iteration_count_is_logarithmic_in_depth(forest):
    assert len(forest.jumps) <= 9


def test_resolved_nodes_match_naive_traversal(forest):
    nodes = collect_by_key(forest.nodes, "id")
    assert nodes.keys() == PARENTS.keys()
    for node, row in nodes.items():
        path, stop_id = walk_ancestors(node)
        if stop_id in path:
            assert (row["ending"], row["anchor"]) == (
                CYCLE,
                min(path[path.index(stop_id) :]),
            )
        else:
            assert (row["ending"], row["anchor"]) == (
                (BROKEN, stop_id) if stop_id else (ROOT, path[-1])
            )
            assert (row["depth"], row["path"]) == (len(path) - 1, path[::-1])


def test_cycle_members_are_their_own_ancestors(forest):
    assert collect_sorted_tuples(forest.cycle_members()) == sorted(
        (n,) for n in PARENTS if walk_ancestors(n)[1] == n
    )


def test_ancestors_returns_shortest_distances(spark, forest):
    start_ids = list(PARENTS)[::50] + [list(PARENTS)[349]]
    expected = {}
    for start_id in start_ids:
        for distance, node in enumerate(walk_ancestors(start_id)[0]):
            expected[node] = min(distance, expected.get(node, distance))
    actual = dict(
        collect_sorted_tuples(
            forest.ancestors(create_df(spark, "id string", zip(start_ids)))
        )
    )
    actual.pop("unknown", None)
    assert actual == expected


def test_roll_up_counts_each_descendant_once(forest):
    subtree_sizes = Counter(
        ancestor for node in PARENTS for ancestor in walk_ancestors(node)[0]
    )
    unit_sizes_df = forest.nodes.select("id", F.lit(1).alias("size"))
    totals = dict(collect_sorted_tuples(forest.roll_up(unit_sizes_df, {"size": F.sum})))
    non_cycle_nodes = [node for node in PARENTS if walk_ancestors(node)[1] != node]
    assert {node: totals[node] for node in non_cycle_nodes} == {
        node: subtree_sizes[node] for node in non_cycle_nodes
    }
