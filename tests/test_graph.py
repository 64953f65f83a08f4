"""Test the graph operators against naive reference implementations."""

from collections import Counter
from random import Random

import pytest

from firmlake.operators.ancestry import find_ancestors, with_roots
from firmlake.operators.components import connected_components
from tests.builders import row_multiset


@pytest.fixture(scope="module")
def parents():
    """Return a parent map with a long chain, cycles, a self-loop, a dangling edge and branches."""
    rng = Random(1)
    parent_map = {0: None, **{node: node - 1 for node in range(1, 70)}, 70: 70, 71: -1}
    for size in (2, 3, 4, 17):
        start = len(parent_map)
        parent_map |= {
            start + offset: start + (offset + 1) % size for offset in range(size)
        }
    parent_map |= {node: rng.randrange(node) for node in range(len(parent_map), 200)}
    return parent_map


@pytest.fixture(scope="module")
def graphs(parents):
    """Return the ``parents`` graph, an edgeless copy, and many small graphs that reuse node IDs."""
    rng = Random(8)
    small_graphs = {
        f"small {index}": {
            node: rng.choice([None, *range(size + 1)]) for node in range(size)
        }
        for index, size in enumerate(rng.choices(range(1, 9), k=100))
    }
    return {"linked": parents, "unlinked": dict.fromkeys(parents), **small_graphs}


@pytest.fixture
def links(spark, graphs):
    rows = [
        (name, *edge) for name, parents in graphs.items() for edge in parents.items()
    ]
    return spark.createDataFrame(rows, "graph string, node long, parent long")


def ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_with_roots_matches_reference(graphs, links):
    expected = Counter()
    for name, parents in graphs.items():
        for node, parent in parents.items():
            *hops, last_node = ancestor_path(node, parents)
            root = (
                (last_node, len(hops)) if parents[last_node] is None else (None, None)
            )
            expected[(name, node, parent, *root)] += 1
    assert row_multiset(with_roots(links, ["graph"])) == expected


def test_find_ancestors_matches_reference(graphs, links):
    expected = Counter(
        (name, node, ancestor, distance)
        for name, parents in graphs.items()
        for node in parents
        for distance, ancestor in enumerate(ancestor_path(node, parents)[1:], start=1)
    )
    assert row_multiset(find_ancestors(links, ["graph"])) == expected


def test_connected_components_matches_reference(spark):
    rng = Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), (500, 500), (600, 601), (601, 600)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbor long")
    )

    assert row_multiset(result_df) == Counter(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )
