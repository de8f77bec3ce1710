"""NumPy edge arrays for batches of geometries, with a spatial search for candidate edge pairs."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Groups with more than CROWDED segments are partitioned into cells of about CELL_SIZE segments.
CROWDED, CELL_SIZE = 512, 32

# Stop splitting a cell after _TRIES failed attempts, and stop entirely at _MAX_PIECES fragments per
# segment. These limits are only reached when most segments actually intersect.
_TRIES, _MAX_PIECES = 8, 16

# Cell overlap relative to coordinate magnitude, well above the rounding error of a split.
_CELL_MARGIN = 1e-11


def parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the index of the parent list of each flattened element."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _clip_segments(ends: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Clip segments to a half-plane, given each endpoint's signed distance (positive outside)."""
    fraction = np.divide(
        distance,
        distance - distance[::-1],
        out=np.zeros(distance.shape),
        where=distance > 0,
    )
    return ends + fraction * (ends[::-1] - ends)


def _partition_into_cells(
    ends: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (segment, cell) assignments in which intersecting segments of a group share a cell.

    A fixed grid would replicate long segments across many cells and put closely spaced parallel
    segments in the same cells. Instead, each cell is split parallel or perpendicular to one of its
    segments, whichever leaves fewer candidate pairs. This adapts to geometries at any orientation.
    The random choice of pivot segment only affects performance.
    """
    is_dense = np.bincount(group)[group] > CROWDED
    assignments = [(np.flatnonzero(~is_dense), group[~is_dense])]
    next_cell_id = group.max(initial=0) + 1
    segment, cell, ends = np.flatnonzero(is_dense), group[is_dense], ends[:, is_dense]
    attempts = np.zeros_like(cell)
    rng = np.random.default_rng(0)
    budget = _MAX_PIECES * len(cell)
    while len(cell):
        cell = (np.cumsum(np.bincount(cell) > 0) - 1)[cell]
        size = np.bincount(cell)
        shuffled = rng.permutation(len(cell))
        pivot = np.empty_like(size)
        pivot[cell[shuffled]] = shuffled
        start, end = ends[:, pivot]
        rotated = (ends - ((start + end) / 2)[cell]) * np.exp(
            -1j * np.angle(end - start)
        )[cell]
        overlap = _CELL_MARGIN * (1 + abs(ends[0]) + abs(ends[1]))
        parallel_cost, normal_cost = (
            np.bincount(cell, np.minimum(*offset) <= overlap) ** 2
            + np.bincount(cell, np.maximum(*offset) >= -overlap) ** 2
            for offset in (rotated.imag, rotated.real)
        )
        done = (size[cell] <= CELL_SIZE) | (attempts >= _TRIES) | (len(cell) > budget)
        assignments.append((segment[done], next_cell_id + cell[done]))
        next_cell_id = next_cell_id + len(size)
        budget = budget - done.sum()

        improves = (np.minimum(parallel_cost, normal_cost) < 0.98 * size**2)[cell]
        offset, retry = (
            np.where((parallel_cost < normal_cost)[cell], rotated.imag, rotated.real),
            ~done & ~improves,
        )
        parts = [(segment[retry], 2 * cell[retry], ends[:, retry], attempts[retry] + 1)]
        for side, distance in enumerate((offset - overlap, -offset - overlap)):
            on_side = ~done & improves & (np.minimum(*distance) <= 0)
            clipped = _clip_segments(ends[:, on_side], distance[:, on_side])
            parts.append(
                (
                    segment[on_side],
                    2 * cell[on_side] + side,
                    clipped,
                    0 * attempts[on_side],
                )
            )
        segment, cell, ends, attempts = (
            np.concatenate(part, axis=-1) for part in zip(*parts)
        )
    return tuple(map(np.concatenate, zip(*assignments)))


class Segments:
    """Line segments from (``x1``, ``y1``) to (``x2``, ``y2``)."""

    def __init__(self, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray):
        self.x1 = x1
        self.y1 = y1
        self.x2 = x2
        self.y2 = y2
        self.dx, self.dy = x2 - x1, y2 - y1

    def nearby(
        self, group: np.ndarray, margin: float = 0, wanted: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate index pairs within each group, covering all intersections.

        A pair's bounding boxes are at most ``margin`` apart, and pairs may be repeated. The caller
        can set a group's entry in the ``wanted`` mask to False to skip its remaining pairs.

        Uses sweep and prune within each cell, with segments sorted from west to east.
        """
        west = np.minimum(self.x1, self.x2)
        east = np.maximum(self.x1, self.x2) + margin
        south = np.minimum(self.y1, self.y2)
        north = np.maximum(self.y1, self.y2) + margin
        ends = np.array([self.x1 + 1j * self.y1, self.x2 + 1j * self.y2])
        segment, cell = _partition_into_cells(ends, group)
        order = np.lexsort((west[segment], cell))
        segment = segment[order]
        cell = cell[order]
        active = np.arange(len(order))
        for step in range(1, len(order)):
            active = active[active + step < len(order)]
            a, b = segment[active], segment[active + step]
            in_range = (cell[active] == cell[active + step]) & (west[b] <= east[a])
            if wanted is not None:
                in_range &= wanted[group[a]]
            if not in_range.any():
                return
            active = active[in_range]
            boxes_overlap = in_range & (south[a] <= north[b]) & (south[b] <= north[a])
            yield a[boxes_overlap], b[boxes_overlap]

    def sides(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cross products for the start and end of ``b``, positive when left of ``a``."""
        x = self.x1[a]
        y = self.y1[a]
        dx = self.dx[a]
        dy = self.dy[a]
        return (
            dx * (self.y1[b] - y) - dy * (self.x1[b] - x),
            dx * (self.y2[b] - y) - dy * (self.x2[b] - x),
        )


class Edges(Segments):
    """Edges of a batch of normalized geometries in ring order, with ring and geometry indices."""

    def __init__(self, shapes: pa.Array):
        polygons = shapes.flatten()
        rings = polygons.flatten()
        x, y = (
            axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten()
        )
        ring = parent_indices(rings)
        self.ring_polygon = parent_indices(polygons)
        start = np.flatnonzero(ring[:-1] == ring[1:])
        super().__init__(x[start], y[start], x[start + 1], y[start + 1])
        self.ring = ring[start]
        self.ring_size = np.bincount(self.ring, minlength=len(rings))
        self.ring_start = np.cumsum(self.ring_size) - self.ring_size
        self.ring_is_hole = np.diff(self.ring_polygon, prepend=-1) == 0
        self.ring_shape = parent_indices(shapes)[self.ring_polygon]
        self.shape = self.ring_shape[self.ring]

    def ring_areas(self, vertices: np.ndarray) -> np.ndarray:
        """Return each ring's signed area, given each edge's start vertex as a complex number."""
        # Fan triangulation from the ring's first vertex; the closing edge contributes no area.
        vectors = vertices - vertices[self.ring_start[self.ring]]
        triangle_areas = (vectors.conj() * np.roll(vectors, -1)).imag / 2
        return np.bincount(self.ring, triangle_areas, len(self.ring_size))
