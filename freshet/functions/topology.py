"""Topology validation between the rings of a geometry, assuming each ring is valid on its own.

The rings divide the plane into faces. Every face borders either a ring's first edge or a
sub-segment adjacent to an intersection of two rings. It is therefore enough to probe both sides of
those segments and find the rings that contain each probe. This handles crossing, touching, nested
and collinear rings uniformly.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from freshet.functions.edges import Edges, Segments
from freshet.functions.geometry import TOLERANCE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points within this distance are treated as coincident, so shorter sub-segments border no face.
_RESOLUTION = 100 * TOLERANCE


def _candidate_pairs(
    segments: Segments, group: np.ndarray, predicate: Callable
) -> np.ndarray:
    """Return distinct nearby pairs within each group that match ``predicate`` in either order."""
    pair_keys = [np.empty(0, np.int64)]
    for pair in segments.nearby(group, TOLERANCE):
        pair_keys += [
            (a * len(group) + b)[predicate(a, b)] for a, b in (pair, pair[::-1])
        ]
    return np.array(divmod(np.unique(np.concatenate(pair_keys)), len(group)))


def _locate(
    edges: Edges, edge: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's fractional position along its edge and whether it lies on that edge."""
    direction = edges.dx[edge] + 1j * edges.dy[edge]
    offset = x - edges.x1[edge] + 1j * (y - edges.y1[edge])
    fraction = (offset / direction).real.clip(0, 1)
    return fraction, abs(offset - fraction * direction) <= TOLERANCE


def _probe_points(
    edges: Edges, edge: np.ndarray, fraction: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split edges at the given fractions and return each sub-segment's edge index and midpoint."""
    probed = np.union1d(edge, edges.ring_start)
    edge = np.concatenate([edge, probed, probed])
    fraction = np.concatenate([fraction, np.zeros(len(probed)), np.ones(len(probed))])
    order = np.lexsort((fraction, edge))
    edge, fraction = edge[order], fraction[order]
    has_length = (
        np.diff(fraction) * np.hypot(edges.dx, edges.dy)[edge[1:]] > _RESOLUTION
    )
    edge = edge[1:][has_length]
    midpoint = (fraction[1:] + fraction[:-1])[has_length] / 2
    return (
        edge,
        edges.x1[edge] + midpoint * edges.dx[edge],
        edges.y1[edge] + midpoint * edges.dy[edge],
    )


def _containing_rings(
    edges: Edges, probe_edge: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (face, containing ring) pairs, where a face is one side of a probe point.

    A ring passing through the probe contains one side, determined by its winding order. Any other
    ring contains both sides or neither, determined by casting a ray north and counting crossings.
    """
    max_y = np.full(edges.shape.max() + 1, -np.inf)
    num_edges = len(edges.ring)
    np.maximum.at(max_y, edges.shape, edges.y1)
    rays = (x, y, x, max_y[edges.shape[probe_edge]])
    edges_and_rays = Segments(
        *map(np.append, (edges.x1, edges.y1, edges.x2, edges.y2), rays)
    )
    row_ids = np.append(edges.shape, edges.shape[probe_edge])
    edge, ray = _candidate_pairs(
        edges_and_rays, row_ids, lambda a, b: (a < num_edges) & (b >= num_edges)
    )
    probe_edge = probe_edge[ray - num_edges]
    x = x[ray - num_edges]
    y = y[ray - num_edges]
    dx = edges.dx[edge]
    dy = edges.dy[edge]
    ring = edges.ring[edge]

    below = (dx * (y - edges.y1[edge]) - dy * (x - edges.x1[edge]) < 0) == (dx > 0)
    crossed = below & ((edges.x1[edge] > x) != (edges.x2[edge] > x))
    winding = np.sign(edges.ring_areas(edges.x1 + 1j * edges.y1))[ring]
    to_left = (
        _locate(edges, edge, x, y)[1]
        * winding
        * (dx * edges.dx[probe_edge] + dy * edges.dy[probe_edge])
    )
    (ray, ring), pair = np.unique([ray, ring], axis=1, return_inverse=True)
    side = np.bincount(pair, to_left)
    is_inside = np.bincount(pair, crossed) % 2 == 1
    left, right = (
        np.where(side == 0, is_inside, contains_side)
        for contains_side in (side > 0, side < 0)
    )
    return np.append(2 * ray[left], 2 * ray[right] + 1), np.append(
        ring[left], ring[right]
    )


def _find_area_errors(
    edges: Edges, face: np.ndarray, ring: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each error type to ring indices of the geometries that have that error in any face."""
    (face, _), first, inverse = np.unique(
        [face, edges.ring_polygon[ring]], axis=1, return_index=True, return_inverse=True
    )
    hole_counts = np.bincount(inverse, edges.ring_is_hole[ring])
    in_shell = np.bincount(inverse) > hole_counts
    return {
        "hole_outside": ring[first][~in_shell],
        "holes_overlap": ring[first][hole_counts > 1],
        "parts_overlap": ring[first][np.bincount(face, hole_counts == 0)[face] > 1],
    }


def _find_collinear_rings(face: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Return rings that share a probed sub-segment, i.e. each contains only one side of it."""
    (probe, ring), side_counts = np.unique(
        [face // 2, ring], axis=1, return_counts=True
    )
    return ring[(side_counts == 1) & (np.bincount(probe, side_counts == 1)[probe] > 1)]


def _find_rings_in_cycles(
    edges: Edges, edge: np.ndarray, vertex: np.ndarray
) -> np.ndarray:
    """Return touching rings that form a cycle in a polygon, given edges and vertices on them."""
    polygon = edges.ring_polygon[edges.ring]
    edge, vertex = np.array([edge, vertex])[:, polygon[edge] == polygon[vertex]]
    point_keys = (
        polygon[vertex],
        *np.round(np.array([edges.x1, edges.y1])[:, vertex] / _RESOLUTION) + 0,
    )
    point = np.unique(point_keys, axis=1, return_inverse=True)[1]
    links = np.unique([edges.ring[np.append(edge, vertex)], np.tile(point, 2)], axis=1)
    while not (
        non_leaf := np.minimum(*(np.bincount(nodes)[nodes] for nodes in links)) > 1
    ).all():
        links = links[:, non_leaf]
    return links[0]


@arrow_udf(StringType())
def ring_fault(shapes: pa.Array) -> pa.Array:
    """Return each geometry's first topology error, or 'valid' if it has none.

    Expects coordinates in degrees and normalized, simple rings. The errors are:

    - 'hole_outside': part of a hole lies outside its exterior ring.
    - 'holes_overlap': two holes of a polygon overlap.
    - 'parts_overlap': two polygons overlap, excluding their holes.
    - 'shared_edge': two rings share a line segment.
    - 'split_interior': touching rings disconnect a polygon's interior.

    Rings may otherwise touch at points. A vertex within ``TOLERANCE`` of an edge counts as on it.
    """
    edges = Edges(shapes)
    status = np.full(len(shapes), "valid", object)
    if len(edges.ring):
        a, b = _candidate_pairs(
            edges, edges.shape, lambda a, b: edges.ring[a] != edges.ring[b]
        )
        (b1, b2), (a1, a2) = edges.sides(a, b), edges.sides(b, a)
        crosses = (a1 * a2 < 0) & (b1 * b2 < 0)
        fraction, touches = _locate(edges, a, edges.x1[b], edges.y1[b])
        split_edges = np.concatenate([a[crosses], a[touches], b[touches]])
        split_fractions = np.concatenate(
            [a1[crosses] / (a1 - a2)[crosses], fraction[touches], 0 * fraction[touches]]
        )
        containment = _containing_rings(
            edges, *_probe_points(edges, split_edges, split_fractions)
        )
        errors = _find_area_errors(edges, *containment) | {
            "shared_edge": _find_collinear_rings(*containment),
            "split_interior": _find_rings_in_cycles(edges, a[touches], b[touches]),
        }
        for name, rings in reversed(errors.items()):
            status[edges.ring_shape[rings]] = name
    return pa.array(status, pa.string())
