"""Tests for connected components against a reference that merges labels edge by edge."""

import random

import pytest

from hoopcast.operators.graph import connected_components
from hoopcast.sources.tables import create_local_dataframe


def reference_connected_components(edges):
    labels = {(key, node): node for key, *endpoints in edges for node in endpoints}
    for key, src, dst in edges:
        low, high = sorted([labels[key, src], labels[key, dst]])
        labels = {
            node: low if (node[0], label) == (key, high) else label
            for node, label in labels.items()
        }
    return sorted((*node, component) for node, component in labels.items())


@pytest.mark.parametrize("edges_per_batch", [150, 10_000])
def test_chains_hubs_and_loops_are_labelled_by_min_node_id(spark, edges_per_batch):
    rng = random.Random(1)
    edges = [("chain", node, node + 1) for node in range(200)]
    edges += [("hub", 50, node) for node in range(150)]
    edges += [
        ("sparse", rng.randrange(200), rng.randrange(200)) for _ in range(110)
    ] * 2
    edges_df = create_local_dataframe(spark, edges, "graph string, a long, b long")
    components = connected_components(edges_df, ["graph"], edges_per_batch)
    assert sorted(components.collect()) == reference_connected_components(edges)


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [], "a long, b long")
        ).collect()
        == []
    )
