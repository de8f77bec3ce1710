"""Vectorized Arrow UDFs that find edge intersections in normalized geometries using NumPy.

Intersection detection needs a loop with early exit, which array expressions don't support, and a
self-join would shuffle every vertex.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from freshet.functions.edges import Edges

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@arrow_udf(BooleanType())
def rings_are_simple(shapes: pa.Array) -> pa.Array:
    """Check that no ring of the geometry crosses, touches or overlaps itself."""
    edges = Edges(shapes)
    is_simple = np.ones(len(edges.ring_size), dtype=bool)
    for a, b in edges.nearby(edges.ring, wanted=is_simple):
        (b1, b2), (a1, a2) = edges.sides(a, b), edges.sides(b, a)
        intersects = (a1 * a2 <= 0) & (b1 * b2 <= 0)
        is_reversed = edges.dx[a] * edges.dx[b] + edges.dy[a] * edges.dy[b] < 0
        is_spike = (b1 == 0) & (b2 == 0) & is_reversed
        is_adjacent = (abs(a - b) == 1) | (
            abs(a - b) == edges.ring_size[edges.ring[a]] - 1
        )
        is_simple[edges.ring[a[np.where(is_adjacent, is_spike, intersects)]]] = False
    return pa.array(
        np.bincount(edges.ring_shape[~is_simple], minlength=len(shapes)) == 0
    )


@arrow_udf(ArrayType(DoubleType()))
def crossing_longitudes(shapes: pa.Array) -> pa.Array:
    """Return the x coordinate of every edge crossing in a geometry, within or between rings.

    The result may contain duplicates.
    """
    edges = Edges(shapes)
    row_id_batches = [np.empty(0, dtype=int)]
    longitudes = [np.empty(0)]
    for a, b in edges.nearby(edges.shape):
        (b1, b2), (a1, a2) = edges.sides(a, b), edges.sides(b, a)
        crosses = (a1 * a2 < 0) & (b1 * b2 < 0)
        a, a1, a2 = a[crosses], a1[crosses], a2[crosses]
        row_id_batches.append(edges.shape[a])
        longitudes.append(edges.x1[a] + edges.dx[a] * a1 / (a1 - a2))
    row_ids = np.concatenate(row_id_batches)
    order = np.argsort(row_ids, kind="stable")
    offsets = np.searchsorted(row_ids[order], np.arange(len(shapes) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(longitudes)[order])
