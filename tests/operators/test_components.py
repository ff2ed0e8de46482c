import random
from collections import defaultdict

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import get_shared_folder
from tests.support import assert_rows, make_df

SCHEMA = "member string, club string"


def reference_components(memberships: list[tuple[str, str]]) -> list[tuple]:
    """Traverse the graph and return (node, minimum node in component, component size) rows."""
    links_by_node = defaultdict(set)
    nodes_by_link = defaultdict(set)
    for node, link in memberships:
        links_by_node[node].add(link)
        nodes_by_link[link].add(node)
    rows = []
    while links_by_node:
        visited, stack = set(), [next(iter(links_by_node))]
        while stack:
            visited.add(node := stack.pop())
            for link in links_by_node.pop(node, ()):
                stack += nodes_by_link.pop(link, ())
        min_node = min(visited)
        rows += [(node, min_node, len(visited)) for node in visited]
    return rows


@pytest.mark.parametrize("block_size", [20, 1_000_000])
def test_components_match_reference_graph_traversal(spark, block_size):
    rng = random.Random(6)
    chain = [(str(n + step), f"chain {n}") for n in range(300) for step in (0, 1)]
    star = [(f"star {n}", "hub") for n in range(100)]
    random_edges = [
        (f"n{rng.randrange(150)}", f"l{rng.randrange(150)}") for _ in range(170)
    ]
    memberships = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:20],
        ("", "alone"),
        ("Ä", "x"),
        ("z", "x"),
    ]
    components_df = connected_components(
        make_df(spark, SCHEMA, memberships), "member", "club", block_size
    )
    assert_rows(components_df, reference_components(memberships))
    scratch_entries = Location(spark, get_shared_folder(spark)).child_names()
    assert not [
        name
        for name in scratch_entries
        if name.startswith(("edges-", "moves-", "work-"))
    ]


def test_isolated_nodes_form_singleton_components(spark):
    components_df = connected_components(
        make_df(spark, SCHEMA, [("a", "1"), ("b", "2")]), "member", "club"
    )
    assert_rows(components_df, [("a", "a", 1), ("b", "b", 1)])
