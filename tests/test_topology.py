"""Test large rings, topology errors and UTM conversion against exact arithmetic and known values."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from freshet.functions import edges
from freshet.functions.edges import Edges
from freshet.functions.geometry import GEOMETRY
from freshet.functions.outlines import rings_are_simple
from freshet.functions.topology import ring_fault
from freshet.functions.utm import from_utm, to_utm
from freshet.plans import landuse
from freshet.plans.landuse.topology import TOPOLOGY_ERRORS, VALID_COUNTS, VALID_LAYERS
from freshet.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    reference_connected_components,
    make_df,
    make_rectangle,
    ring,
)

SHAPES_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def make_ring_array(vertices):
    closed = np.append(vertices, vertices[0])
    return pa.array(
        [[[list(zip(closed.real.tolist(), closed.imag.tolist()))]]], SHAPES_TYPE
    )


def make_comb(n):
    teeth = np.tile([0, 1, 1, 0], n // 4) + 1j * (np.arange(n) // 2) / n
    return np.append(teeth, [teeth[-1] - 1, -1])


def make_star(n):
    return np.tile([0.01, 1], n // 2) * np.exp(2j * np.pi * np.arange(n) / n)


def make_spiral(n):
    rotations = 1j ** (np.arange(n // 2) % 4)
    return (
        np.append(
            (np.arange(n // 2) + 9) * rotations,
            ((np.arange(n // 2) + 11) * rotations)[::-1],
        )
        / n
    )


@pytest.mark.parametrize(
    "corners",
    [
        make_comb(100_000),
        make_comb(100_000) * 1j,
        make_comb(100_000) * (1 + 1j),
        make_star(100_000),
        make_spiral(20_000),
    ],
    ids=["east to west", "north to south", "diagonal", "star", "spiral"],
)
def test_large_ring_with_long_edges_needs_near_linear_comparisons(corners):
    shapes = make_ring_array(corners + 7 + 9j)
    ring_edges = Edges(shapes)
    endpoints = np.array(
        [ring_edges.x1 + 1j * ring_edges.y1, ring_edges.x2 + 1j * ring_edges.y2]
    )
    _, cell_ids = edges._partition_into_cells(endpoints, ring_edges.ring)
    assert (np.bincount(cell_ids) ** 2).sum() / 2 < 100 * len(corners)
    assert rings_are_simple.func(shapes).to_pylist() == [True]


def test_detects_self_intersections_in_large_rings():
    self_touching_comb = make_comb(100_000)
    self_touching_comb[50_002] = self_touching_comb[50_005]
    random_ring = np.random.default_rng(0).random((20_000, 2)) @ [1, 1j]
    shapes = pa.concat_arrays(
        [make_ring_array(self_touching_comb * (1 + 2j)), make_ring_array(random_ring)]
    )
    assert rings_are_simple.func(shapes).to_pylist() == [False, False]


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def intersect_segments(a, b, c, d):
    """Return the intersection of segments ab and cd: empty, one point, or an overlap's endpoints."""
    if (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    ):
        t = Fraction(orientation(c, d, a)) / (
            orientation(c, d, a) - orientation(c, d, b)
        )
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    endpoint_checks = ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
    return {
        p
        for p, u, v in endpoint_checks
        if min(u, v) <= p <= max(u, v) and orientation(u, v, p) == 0
    }


def test_candidate_pairs_include_all_intersecting_edges(monkeypatch):
    monkeypatch.setattr(edges, "CROWDED", 3)
    monkeypatch.setattr(edges, "CELL_SIZE", 2)
    steps = np.random.default_rng(1).integers(-3, 4, (20, 40, 2))
    walks = [list(map(tuple, walk)) for walk in steps.cumsum(axis=1).tolist()]
    walk_edges = Edges(pa.array([[[walk]] for walk in walks], SHAPES_TYPE))
    candidate_pairs = {
        frozenset(pair)
        for a, b in walk_edges.nearby(walk_edges.ring)
        for pair in zip(a, b)
    }
    for n, walk in enumerate(walks):
        for (i, first), (j, second) in combinations(
            enumerate(pairwise(walk), 39 * n), 2
        ):
            assert {i, j} in candidate_pairs or not intersect_segments(*first, *second)


def exact_fault(shape):
    """Return a shape's first topology error, or "valid", using exact arithmetic.

    Scans each vertical slab between consecutive vertices and intersections from bottom to top.
    """
    rings = {
        (p, r): ring for p, part in enumerate(shape) for r, ring in enumerate(part)
    }
    if len(rings) == 1:
        return "valid"
    exact_rings = {
        ring_id: [tuple(map(Fraction, v)) for v in ring]
        for ring_id, ring in rings.items()
    }
    segments = [
        (ring_id, *sorted(edge))
        for ring_id, ring in exact_rings.items()
        for edge in pairwise(ring)
    ]
    intersections = [
        (first_id, second_id, intersect_segments(a, b, c, d))
        for (first_id, a, b), (second_id, c, d) in combinations(segments, 2)
        if first_id != second_id and a[0] <= d[0] and c[0] <= b[0]
    ]
    slab_bounds = {
        x
        for points in (*exact_rings.values(), *(hit[2] for hit in intersections))
        for x, _ in points
    }
    faces = []
    for x in ((west + east) / 2 for west, east in pairwise(sorted(slab_bounds))):
        active_segments = [
            (ring_id, a, b) for ring_id, a, b in segments if a[0] < x < b[0]
        ]
        crossings = sorted(
            (a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]), n)
            for n, a, b in active_segments
        )
        enclosing_rings = set()
        for (y, ring_id), (next_y, _) in pairwise(crossings):
            enclosing_rings = enclosing_rings ^ {ring_id}
            faces += [enclosing_rings] * (y < next_y)
    hole_counts = [Counter(p for p, r in face if r) for face in faces]
    same_part_points = [
        (a, b, (a[0], *point))
        for a, b, points in intersections
        if a[0] == b[0]
        for point in points
    ]
    touches = {
        (ring_id, point)
        for *ring_ids, point in same_part_points
        for ring_id in ring_ids
    }
    nodes = {node for touch in touches for node in touch}
    num_components = len(
        {id(group) for group in reference_connected_components(nodes, touches).values()}
    )
    errors = {
        "hole_outside": any((p, 0) not in face for face in faces for p, _ in face),
        "holes_overlap": any(
            count > 1 for counts in hole_counts for count in counts.values()
        ),
        "parts_overlap": any(
            len({p for p, _ in f} - set(h)) > 1 for f, h in zip(faces, hole_counts)
        ),
        "shared_edge": any(len(points) > 1 for *_, points in intersections),
        "split_interior": len(touches) > len(nodes) - num_components,
    }
    return next((name for name, found in errors.items() if found), "valid")


def random_triangle(rng):
    """Return a random triangle on a coarse grid, so that edges often touch or overlap."""
    while True:
        x, y = rng.randrange(5), rng.randrange(3)
        vertices = [(x + rng.randrange(3), y + rng.randrange(3)) for _ in range(3)]
        if orientation(*vertices):
            return [*vertices, vertices[0]]


@pytest.mark.parametrize(
    "crowded, scale", [(512, 1), (3, 0.0001)], ids=["whole", "in cells"]
)
def test_topology_errors_match_exact_reference(monkeypatch, crowded, scale):
    monkeypatch.setattr(edges, "CROWDED", crowded)
    monkeypatch.setattr(edges, "CELL_SIZE", 3)
    rng, shapes = random.Random(crowded), []
    for _ in range(1200):
        shell = [(0, 0), (5, 0), (5, 4), (0, 4), (0, 0)][:: rng.choice([1, -1])]
        holes = [random_triangle(rng) for _ in range(rng.randrange(4))]
        fixed_holes = [[(1, 0), (4, 1), (4, 3), (1, 3), (1, 0)]]
        extra_parts = [[random_triangle(rng)] for _ in range(rng.choice([0, 0, 1, 2]))]
        shapes.append(
            [
                rng.choice(
                    [[shell, *holes], [shell, *fixed_holes], [random_triangle(rng)]]
                ),
                *extra_parts,
            ]
        )
    expected = list(map(exact_fault, shapes))
    assert len(set(expected)) == 6
    transformed = [
        [
            [[(7.1 + x * scale, 9.3 + y * scale) for x, y in r] for r in part]
            for part in shape
        ]
        for shape in shapes
    ]
    assert ring_fault.func(pa.array(transformed, SHAPES_TYPE)).to_pylist() == expected


def test_writes_valid_parcels_and_quarantines_invalid_ones(spark, inputs, output):
    shell = make_rectangle(0, 0, 8, 8)
    hole = make_rectangle(1, 1, 5, 5)
    cases = [
        ("valid", [[shell]]),
        ("valid", [[shell, hole], [ring((1, 1), (3, 2), (2, 3))]]),
        (
            "valid",
            [[shell, ring((0, 4), (2, 3), (2, 5)), ring((0, 4), (1, 7), (2, 7))]],
        ),
        ("hole_outside", [[shell, make_rectangle(9, 9, 10, 10)]]),
        ("hole_outside", [[hole, shell]]),
        ("holes_overlap", [[shell, hole, make_rectangle(2, 2, 3, 3)]]),
        ("parts_overlap", [[shell], [shell[::-1]]]),
        (
            "shared_edge",
            [[shell, make_rectangle(0, 2, 4, 6)], [make_rectangle(-1, 3, 2, 5)]],
        ),
        ("split_interior", [[shell, ring((0, 4), (4, 3), (8, 4), (4, 5))]]),
    ]
    inputs.add(
        "land_use",
        [(n, "alpha", None, 4326, shape) for n, (_, shape) in enumerate(cases)],
    )
    statuses = [(n, "alpha", status) for n, (status, _) in enumerate(cases)]
    assert_rows_equal(landuse.check_topology(spark, inputs.dir, output), statuses)
    ws = Workspace(spark, inputs.dir, output)
    assert_rows_equal(ws.read(VALID_LAYERS).select("feature_id"), zip(range(3)))
    assert_rows_equal(ws.read(TOPOLOGY_ERRORS).drop("landuse", "geom"), statuses[3:])
    assert_rows_equal(ws.read(VALID_COUNTS), [("alpha", 9, 3, 6)])


def test_utm_conversion_matches_known_values_and_round_trips(spark):
    # Known values: a zone's western edge at the equator, and 45 degrees N and S on a central meridian.
    points = [(32631, 0, 0), (32632, 9, 45), (32721, -57, -45), (32601, -179.5, 83.9)]
    expected_utm = [
        (166021.4431, 0),
        (500_000, 4982950.4002),
        (500_000, 10**7 - 4982950.4002),
    ]
    rows = [(srid, [[ring((x, y))]]) for srid, x, y in points] + [
        (None, None),
        (32631, []),
    ]
    utm_geom = to_utm("geom", "srid")
    shapes_df = make_df(spark, f"srid int, geom {GEOMETRY}", rows)
    projected, round_tripped = zip(
        *shapes_df.select(utm_geom, from_utm(utm_geom, "srid")).collect()
    )
    assert np.array(projected[:3])[:, 0, 0, 0] == pytest.approx(
        np.array(expected_utm), abs=1e-3
    )
    assert np.array(round_tripped[:4])[:, 0, 0, 0] == pytest.approx(
        np.array(points)[:, 1:], abs=1e-12
    )
    assert round_tripped[4:] == (None, [])
