"""Tests that compare the spatial operators with brute-force reference implementations."""

import random
from fractions import Fraction

import pytest

from freshet.functions.geometry import GEOMETRY, planar_area
from freshet.functions.outlines import rings_are_simple
from freshet.operators import proximity
from freshet.operators.spatial import join_overlapping_boxes, with_containing_polygons
from freshet.operators.untangle import rebuild_even_odd
from tests.support import (
    assert_rows_equal,
    make_df,
    great_circle_km,
    make_rectangle,
    ring,
)

BOX_SCHEMA = "min_lon double, min_lat double, max_lon double, max_lat double"


def _get_edges(rings):
    exact_rings = [
        [(Fraction(v["x"]), Fraction(v["y"])) for v in vertices] for vertices in rings
    ]
    return [(*a, *b) for coords in exact_rings for a, b in zip(coords, coords[1:])]


def _contains_point(edges, x, y):
    spanning_edges = [edge for edge in edges if (edge[1] > y) != (edge[3] > y)]
    return (
        sum(
            x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for x1, y1, x2, y2 in spanning_edges
        )
        % 2
        == 1
    )


def _is_on_boundary(edges, x, y):
    return any(
        (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        and min((x1, y1), (x2, y2)) <= (x, y) <= max((x1, y1), (x2, y2))
        for x1, y1, x2, y2 in edges
    )


def test_point_in_polygon_handles_boundaries_holes_enclaves_and_islands(spark):
    hole = ring((-1, 0), (-0.5, 0.5), (-1, 1), (-1.5, 0.5))
    shapes = {
        "west": [
            [
                ring((-2, -1), (0, -1), (1, 2), (-2, 2)),
                hole,
                make_rectangle(-1, 1.25, 0, 1.75),
            ]
        ],
        "east": [
            [ring((0, -1), (1, 2), (2, 2), (1.5, 0), (2, -1))],
            [make_rectangle(2.5, 0, 3, 0.25)],
        ],
        "enclave": [[make_rectangle(-1, 1.25, 0, 1.75)]],
    }
    edges_by_name = {
        name: _get_edges(sum(parts, [])) for name, parts in sorted(shapes.items())
    }
    grid = [
        (Fraction(x, 8), Fraction(y, 8)) for x in range(-18, 27) for y in range(-10, 19)
    ]

    def find_containing_polygons(x, y):
        return [
            name
            for name, e in edges_by_name.items()
            if _contains_point(e, x, y) or _is_on_boundary(e, x, y)
        ]

    expected = [(float(x), float(y), find_containing_polygons(x, y)) for x, y in grid]
    expected += [(None, 0.5, []), (0.5, None, []), (1e300, -1e300, [])]
    points = make_df(spark, "lon double, lat double", expected)
    polygons = make_df(spark, f"name string, geom {GEOMETRY}", shapes.items())
    assert_rows_equal(
        with_containing_polygons(points, "lon", "lat", polygons, "name"), expected
    )


def test_point_on_shared_diagonal_edge_matches_both_polygons(spark):
    a, b = (3.1, 6.1), (3.4, 6.7)
    shapes = [("east", [[ring(a, (4, 6), b)]]), ("west", [[ring(a, b, (3, 7))]])]
    polygons = make_df(spark, f"name string, geom {GEOMETRY}", shapes)
    points = make_df(spark, "lon double, lat double", [(3.2, 6.3)])
    assert with_containing_polygons(
        points, "lon", "lat", polygons, "name"
    ).first().holders == ["east", "west"]


def test_join_overlapping_boxes_returns_each_pair_once(spark):
    rng = random.Random(6)

    def make_random_box(box_id, max_size):
        x, y = rng.randint(-8, 8), rng.randint(-8, 8)
        return box_id, x, y, x + rng.randint(0, max_size), y + rng.randint(0, max_size)

    boxes = [make_random_box(n, 7) for n in range(200)] + [(200, -180, -90, 180, 90)]
    regions = [make_random_box(n, 3) for n in range(25)]
    expected = [
        (a[0], b[0])
        for a in boxes
        for b in regions
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    joined_df = join_overlapping_boxes(
        make_df(spark, f"box int, {BOX_SCHEMA}", [*boxes, (201, -9, None, 9, 9)]),
        make_df(spark, f"region int, {BOX_SCHEMA}", regions),
    )
    assert_rows_equal(joined_df.select("box", "region"), expected)


def _generate_points(rng, count):
    """Generate points in four clusters: dense, sparse, on the antimeridian and near the pole."""
    clusters = [(6.5, 3.4, 0.002), (6.5, 3.4, 1.0), (0.0, 180.0, 0.6), (89.5, 0.0, 0.5)]
    points = []
    for point_id in range(count):
        lat, lon, spread = rng.choice(clusters)
        lon = (
            lon + rng.uniform(-spread, spread) * (300 if lat > 80 else 1) + 180
        ) % 360 - 180
        points.append((point_id, lat + rng.uniform(-spread, spread), lon))
    return points


@pytest.fixture
def neighbourhood(spark):
    """Return points, sites (some co-located) and each point's sites within 20 km, nearest first."""
    rng = random.Random(7)
    points, sites = _generate_points(rng, 400), _generate_points(rng, 200)
    sites += [
        (site_id + 1000 * sign, lat, lon)
        for site_id, lat, lon in sites[:50]
        for sign in (-1, 1)
    ]
    ranked_sites = {
        point_id: sorted(
            (km, site_id)
            for site_id, *site_coords in sites
            if (km := great_circle_km(*coords, *site_coords)) <= 20
        )
        for point_id, *coords in points
    }
    null_latitude_rows = [(9999, None, 3.4)]
    return (
        make_df(
            spark,
            "point_id int, latitude double, longitude double",
            points + null_latitude_rows,
        ),
        make_df(
            spark,
            "site_id int, latitude double, longitude double",
            sites + null_latitude_rows,
        ),
        ranked_sites,
    )


def test_k_nearest_sites(neighbourhood):
    points, sites, ranked_sites = neighbourhood
    result_df = proximity.find_k_nearest_sites(
        points, "point_id", sites, "site_id", 3, 20.0
    )
    expected = [
        (point_id, rank, site_id, km)
        for point_id, neighbours in ranked_sites.items()
        for rank, (km, site_id) in enumerate(neighbours[:3], 1)
    ]
    assert_rows_equal(
        result_df.select("point_id", "position", "site_id", "distance_km"), expected
    )


@pytest.mark.parametrize("crowd", [1000, 3])
def test_nearest_site_with_and_without_grid_refinement(
    neighbourhood, monkeypatch, crowd
):
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CUBE", crowd)
    points, sites, ranked_sites = neighbourhood
    result_df = proximity.find_nearest_site(points, "point_id", sites, "site_id", 20.0)
    expected = [
        (point_id, neighbours[0][1], neighbours[0][0])
        for point_id, neighbours in ranked_sites.items()
        if neighbours
    ]
    assert 0 < len(expected) < len(ranked_sites)
    assert_rows_equal(result_df, expected)


def _rebuild_shapes(spark, shapes):
    return rebuild_even_odd(
        make_df(spark, f"n int, geom {GEOMETRY}", enumerate(shapes)), "n"
    )


def test_rebuild_even_odd_keeps_lobes_and_drops_spikes(spark):
    bow_tie = ring((0, 0), (2, 2), (2, 0), (0, 2))
    hourglass = ring((0, 0), (2, 2), (0, 2), (2, 0))
    spiked = ring((0, 0), (1, 0), (5, 3), (1, 0), (1, 1), (0, 1))
    collinear = ring((0.1, 0.1), (0.2, 0.3), (0.4, 0.7))
    square = make_rectangle(0, 0, 1, 1)
    shapes = [
        [[bow_tie]],
        [[hourglass]],
        [[spiked]],
        [[collinear]],
        [[square, square]],
        [[], [square]],
    ]
    result_df = _rebuild_shapes(spark, shapes).selectExpr(
        "n", planar_area("geom"), "array_max(flatten(flatten(geom)).x)"
    )
    assert_rows_equal(
        result_df, [(0, 2.0, 2.0), (1, 2.0, 2.0), (2, 1.0, 1.0), (5, 1.0, 1.0)]
    )


@pytest.mark.parametrize("lattice", [True, False], ids=["degenerate", "general"])
def test_rebuilt_polygons_are_simple_and_cover_even_odd_interior_once(spark, lattice):
    rng = random.Random(8)

    def sample_coordinate(origin, on_lattice):
        return origin + (rng.randrange(6) if on_lattice else rng.uniform(0, 5)) / 1000

    def make_random_ring():
        vertex_count = rng.randint(3, 9)
        return ring(
            *(
                (sample_coordinate(7.3, lattice), sample_coordinate(6.1, lattice))
                for _ in range(vertex_count)
            )
        )

    shapes = [
        [[make_random_ring() for _ in range(rng.randint(1, 2))]] for _ in range(150)
    ]
    rebuilt_rows = (
        _rebuild_shapes(spark, shapes)
        .withColumn("simple", rings_are_simple("geom"))
        .collect()
    )
    assert all(row.simple for row in rebuilt_rows)
    polygons = {row.n: row.geom for row in rebuilt_rows}
    for n, (rings,) in enumerate(shapes):
        assert all(len(r) > 3 and r[0] == r[-1] for (r,) in polygons.get(n, []))
        original_edges, rebuilt_edges = _get_edges(rings), [
            _get_edges(polygon) for polygon in polygons.get(n, [])
        ]
        for _ in range(25):
            x, y = Fraction(sample_coordinate(7.3, False)), Fraction(
                sample_coordinate(6.1, False)
            )
            assert sum(
                _contains_point(edges, x, y) for edges in rebuilt_edges
            ) == _contains_point(original_edges, x, y)
