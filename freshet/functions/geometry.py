"""Planar geometry on nested arrays.

A geometry is an array of polygons, a polygon is an array of rings with the exterior ring first,
and a ring is an array of ``(x, y)`` vertices.
"""

from itertools import product
from typing import NamedTuple

from freshet.functions.expressions import literal

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"

# Tolerance for floating-point error in coordinates, in degrees (about 0.1 micrometres).
TOLERANCE = 1e-12


class Box(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float


def vertices(geom: str) -> str:
    """Flatten a geometry into a single array of vertices."""
    return f"flatten(flatten({geom}))"


def polygon_count(geom: str) -> str:
    """Return the number of polygons, or 0 for a null geometry."""
    return f"coalesce(array_size({geom}), 0)"


def ring_count(geom: str) -> str:
    """Return the number of rings, including holes, or 0 for a null geometry."""
    return f"coalesce(array_size(flatten({geom})), 0)"


def vertex_count(geom: str) -> str:
    """Return the number of vertices, including closing vertices, or 0 for a null geometry."""
    return f"coalesce(array_size({vertices(geom)}), 0)"


def bounds(geom: str) -> list[str]:
    """Return select expressions for ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``."""
    return [
        f"array_{agg}({vertices(geom)}.{axis}) AS {agg}_{name}"
        for agg in ("min", "max")
        for axis, name in (("x", "lon"), ("y", "lat"))
    ]


def normalize_rings(geom: str) -> str:
    """Close each ring and remove consecutive duplicate vertices."""
    closed = "concat(ring, slice(ring, 1, 1))"
    differs_from_previous = "i = 0 OR v.x != ring[i - 1].x OR v.y != ring[i - 1].y"
    normalized = f"filter({closed}, (v, i) -> {differs_from_previous})"
    return f"transform({geom}, part -> transform(part, ring -> {normalized}))"


def rings_are_closed(geom: str) -> str:
    """Check that every ring ends at its first vertex."""
    return f"forall(flatten({geom}), ring -> try_element_at(ring, 1) <=> try_element_at(ring, -1))"


def rings_are_complete(geom: str) -> str:
    """Check that each normalized polygon has a ring and each ring has at least three edges."""
    return f"forall({geom}, part -> size(part) > 0 AND forall(part, ring -> size(ring) > 3))"


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring: positive if counter-clockwise, else negative.

    Y values are relative to the first vertex to keep precision for small rings far from the origin.
    """
    term = f"({ring}[i].x - v.x) * (({ring}[i].y - {ring}[0].y) + (v.y - {ring}[0].y))"
    terms = f"transform(slice({ring}, 2, size({ring})), (v, i) -> {term})"
    return f"(aggregate({terms}, 0D, (total, strip) -> total + strip) / 2)"


def planar_area(geom: str) -> str:
    """Return the total area of exterior rings minus holes, regardless of winding order."""
    ring_areas = (
        f"transform(part, (ring, n) -> IF(n = 0, 1, -1) * abs({signed_area('ring')}))"
    )
    areas = f"flatten(transform({geom}, part -> {ring_areas}))"
    return f"aggregate({areas}, 0D, (total, area) -> total + area)"


def orient_rings(geom: str) -> str:
    """Orient exterior rings counter-clockwise and holes clockwise, as GeoJSON requires."""
    oriented = f"IF(({signed_area('ring')} > 0) = (n = 0), ring, reverse(ring))"
    return f"transform({geom}, part -> transform(part, (ring, n) -> {oriented}))"


def edges_of(rings: str) -> str:
    """Return the edges of an array of closed rings as ``(x1, y1, x2, y2)`` structs."""
    edge = "struct(ring[i].x AS x1, ring[i].y AS y1, v.x AS x2, v.y AS y2)"
    ring_edges = f"transform(slice(ring, 2, size(ring)), (v, i) -> {edge})"
    return f"flatten(transform({rings}, ring -> {ring_edges}))"


def _cross_product(x: str, y: str) -> str:
    """Return a point's orientation to edge ``e``: positive left, negative right, 0 if collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def point_in_polygon(edges: str, x: str, y: str) -> str:
    """Check whether a point is inside a polygon or on its boundary, using the even-odd rule.

    ``edges`` only needs to contain the polygon edges that span the point's latitude.
    """
    spanning_edges = (
        f"filter({edges}, e -> IF(e.y1 < {y}, e.y2 >= {y}, e.y2 <= {y} OR e.y1 = {y}))"
    )
    crosses_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({_cross_product(x, y)} > 0) = (e.y2 > e.y1)"
    )
    on_edge = (
        f"(e.x1 - {x}) * (e.x2 - {x}) <= 0"
        f" AND abs({_cross_product(x, y)}) <= {literal(TOLERANCE)} * hypot(e.x2 - e.x1, e.y2 - e.y1)"
    )
    return (
        f"exists(array({spanning_edges}), level -> size(filter(level, e -> {crosses_ray})) % 2 = 1"
        f" OR exists(level, e -> {on_edge}))"
    )


def intersects_box(geom: str, box: Box) -> str:
    """Check whether any edge of a geometry intersects the box, or any polygon contains it."""
    west, south, east, north = (literal(float(bound)) for bound in box)
    corner_sides = ", ".join(
        _cross_product(x, y) for x, y in product((west, east), (south, north))
    )
    edge_intersects = (
        f"least(e.x1, e.x2) <= {east} AND greatest(e.x1, e.x2) >= {west}"
        f" AND least(e.y1, e.y2) <= {north} AND greatest(e.y1, e.y2) >= {south}"
        f" AND least({corner_sides}) <= 0 AND greatest({corner_sides}) >= 0"
    )
    return (
        f"exists(transform({geom}, part -> {edges_of('part')}), outline ->"
        f" exists(outline, e -> {edge_intersects}) OR {point_in_polygon('outline', west, south)})"
    )
