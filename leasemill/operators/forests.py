"""In-memory union-find for computing connected components within a single task."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(n_nodes)
    # Merge each edge's higher root into its lower root and compress paths, until every edge's endpoints share a root.
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
