"""Naive reference implementation of connected components."""

import numpy as np


def min_reachable_ids(adjacency: np.ndarray, ids: list[int | None]) -> list[int | None]:
    """Return the smallest non-null ID reachable from each node of an adjacency matrix, including the node's own."""
    labels, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = unvisited.intersection(np.flatnonzero(adjacency[node]).tolist())
            unvisited -= neighbors
            component += neighbors
        labels |= dict.fromkeys(
            component,
            min((ids[i] for i in component if ids[i] is not None), default=None),
        )
    return [labels[i] for i in range(len(ids))]
