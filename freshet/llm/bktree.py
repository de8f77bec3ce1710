"""A BK-tree (Burkhard and Keller, 1973) of 64-bit values under the Hamming distance.

The tree is stored as two arrays in breadth-first order: each node's value and its incoming edge,
encoded as ``parent * 65 + distance to the parent``. This keeps the edges sorted, so a node's
children within a distance range are contiguous. Build and search are vectorised per tree level.
"""

import numpy as np

from freshet.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and edges of the tree built by inserting distinct values in order."""
    nodes, edges = values[:1], np.array([-1])
    pending = values[1:]
    parent = np.zeros(len(values) - 1, np.int64)
    while len(pending):
        edge_keys = parent * _NUM_DISTANCES + _hamming_distances(pending, nodes[parent])
        new_edges, first_idx, child = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parent = np.delete(len(nodes) + child, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, node) pairs within Hamming distance ``radius``, as two value arrays.

    From a node at distance ``d``, only edges from ``d - radius`` to ``d + radius`` are followed.
    """
    node_idx = np.zeros(len(probes), np.int64)
    sources, targets = [probes[:0]], [nodes[:0]]
    while len(probes):
        distance = _hamming_distances(probes, nodes[node_idx])
        sources.append(probes[distance <= radius])
        targets.append(nodes[node_idx[distance <= radius]])
        min_edge = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        max_edge = node_idx * _NUM_DISTANCES + np.minimum(
            distance + radius, _NUM_DISTANCES - 1
        )
        first_child = np.searchsorted(edges, min_edge, "left")
        num_children = np.searchsorted(edges, max_edge, "right") - first_child
        probes = np.repeat(probes, num_children)
        node_idx = concat_ranges(first_child, num_children)
    return np.concatenate(sources), np.concatenate(targets)
