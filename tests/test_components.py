import itertools
import random

import pyarrow as pa

from tallyhouse.operators.components import connected_components


def reference_component_labels(edges):
    """Propagate the minimum label until convergence and return the labels of non-root nodes."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if node != label}


def test_chains_hubs_loops_and_random_graphs_match_brute_force(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(rng.sample(range(1000, 1100), 100)),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)),
        *[(5000, 5000), (2**62, 6000), (6000, 2**62)],
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
    )
    assert sorted(connected_components(edges_df, "a", "b").collect()) == sorted(
        reference_component_labels(edges).items()
    )
