"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), flattened to fit in a row.

A tree is a list of distinct values with the root first. For each non-root value, `parents` holds
its parent's index and `edges` holds its Hamming distance from that parent.
"""

from collections.abc import Iterator, Sequence

import numpy as np


def build(values: Sequence[int]) -> tuple[list[int], list[int]]:
    """Build a tree by inserting `values` in order, and return its `parents` and `edges`."""
    children: list[dict[int, int]] = [{} for _ in values]
    parents, edges = [], []
    for node in range(1, len(values)):
        child = 0
        while child != node:
            parent = child
            distance = ((values[node] ^ values[parent]) % (1 << 64)).bit_count()
            child = children[parent].setdefault(distance, node)
        parents.append(parent)
        edges.append(distance)
    return parents, edges


def search(
    values: Sequence[int],
    parents: Sequence[int],
    edges: Sequence[int],
    queries: Sequence[int],
    radius: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node within Hamming distance `radius` of any query, with those queries' indices.

    Queries traverse the tree as a batch. By the triangle inequality, a query at distance d from a
    node only needs to follow the edges from d - radius to d + radius.
    """
    children: list[dict[int, int]] = [{} for _ in values]
    for node, (parent, edge) in enumerate(zip(parents, edges), start=1):
        children[parent][edge] = node
    node_values = np.array(values, np.int64).view(np.uint64)
    query_values = np.array(queries, np.int64).view(np.uint64)

    stack = [(0, np.arange(len(query_values)))]
    while stack:
        node, query_indices = stack.pop()
        distances = np.bitwise_count(
            query_values[query_indices] ^ node_values[node]
        ).view(np.int8)
        if (matches := query_indices[distances <= radius]).size:
            yield node, matches
        for edge, child in children[node].items():
            if (candidates := query_indices[np.abs(distances - edge) <= radius]).size:
                stack.append((child, candidates))
