"""Validate chain resolution and descendant search against iterative graph traversals."""

import random
from collections import Counter
from unittest import mock

import pytest

from landfall.operators import graphs
from landfall.operators.graphs import find_descendants, resolve_chains
from tests.support import frame, count_rows_by_value


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    rng = random.Random(0)
    edges = {node: node + 1 for node in range(1000, 1300)}
    edges |= {node: rng.randrange(105) for node in range(100)}
    edges |= {200: 201, 201: 200, 202: 200, 203: 203}

    def traverse_chain(node: int) -> tuple:
        target = node
        for hops in range(1, len(edges) + 1):
            target = edges[target]
            if target not in edges:
                return node, target, hops
        return node, None, None

    resolved_df = resolve_chains(frame(spark, "node int, target int", *edges.items()))
    assert count_rows_by_value(resolved_df) == Counter(map(traverse_chain, edges))


@pytest.mark.parametrize("extra_links", [0, 25])
def test_assigns_descendants_to_nearest_root(spark, extra_links):
    rng = random.Random(extra_links)
    edges = [(str(max(0, n - rng.randint(1, 3))), str(n)) for n in range(120)]
    edges += [
        (str(rng.randrange(120)), str(rng.randrange(120))) for _ in range(extra_links)
    ]
    edges += [*edges[:5], (None, "1"), ("1", None), ("x", "y"), ("y", "x")]
    roots = ["9", "10", "60", "not stored"]

    visited, frontier, depth = {}, {root: root for root in roots}, 0
    while frontier:
        visited |= {node: (root, depth) for node, root in frontier.items()}
        children = [
            (child, frontier[parent])
            for parent, child in edges
            if parent in frontier and child
        ]
        frontier = {
            node: root
            for node, root in sorted(children, reverse=True)
            if node not in visited
        }
        depth += 1

    descendants_df = find_descendants(
        frame(spark, "id string", *zip([*roots, "9", None])),
        frame(spark, "parent_id string, id string", *edges),
    )
    assert count_rows_by_value(descendants_df) == Counter(
        (node, *nearest) for node, nearest in visited.items()
    )


@pytest.mark.parametrize(
    "other_parent, length, most_tables", [("stray {}", 40, 24), ("{}", 24, 60)]
)
def test_traverses_multi_parent_chain_with_bounded_materializations(
    spark, other_parent, length, most_tables
):
    edges = [
        (parent, str(n))
        for n in range(1, length + 1)
        for parent in (str(n - 1), other_parent.format(n - 2))
    ]
    step = 2 if other_parent == "{}" else 1

    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        descendants_df = find_descendants(
            frame(spark, "id string", ("0",)),
            frame(spark, "parent_id string, id string", *edges),
        )

    assert count_rows_by_value(descendants_df) == Counter(
        (str(n), "0", -(-n // step)) for n in range(length + 1)
    )
    assert materialize_spy.call_count <= most_tables
