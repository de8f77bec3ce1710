"""Tests for the row-level SQL expressions and column functions."""

import math
import random
from datetime import date, datetime
from itertools import combinations

import pytest

from freshet.functions import geometry, meteo, text, times
from freshet.functions.expressions import literal, quoted, map_codes
from freshet.functions.geometry import GEOMETRY, Box
from freshet.functions.outlines import rings_are_simple
from freshet.functions.projections import to_wgs84, utm_zone
from freshet.functions.sphere import great_circle_km
from freshet.functions.utm import utm_area
from tests.support import make_df, make_rectangle, ring


def evaluate(spark, expr, dtype, values):
    """Evaluate a SQL expression on each value, bound to column ``v0``, preserving input order."""
    df = make_df(spark, f"n int, v0 {dtype}", enumerate(values))
    return [result for _, result in sorted(df.selectExpr("n", expr).collect())]


def assert_formula_results(spark, expr, dtype, expected):
    assert dict(zip(expected, evaluate(spark, expr, dtype, expected))) == expected


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "",
        "é\n",
        0.1,
        -1e-300,
        -3,
        date(2024, 2, 29),
    ]
    row = spark.range(1).selectExpr(*map(literal, values)).first()
    assert list(row) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a.b`c')}").columns == ["a.b`c"]


def test_map_codes_falls_back_to_default(spark):
    expr = map_codes("v0", {"1.0": "Low"}, "'?'")
    assert_formula_results(spark, expr, "string", {"1.0": "Low", "1": "?", None: "?"})


def test_parses_only_iso_timestamps(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "2019-01-02T23:59:59.5": datetime(2019, 1, 2, 23, 59, 59, 500000),
        "2019-01-02 03:04:05.000006": datetime(2019, 1, 2, 3, 4, 5, 6),
    }
    invalid = [
        *(
            None,
            "",
            "n/a",
            "2019",
            "2019-1-2",
            "2019-02-30",
            "0000-01-01",
            " 2019-01-02",
        ),
        *(
            "2019-01-02\n",
            "2019-01-02 03:04",
            "2019-01-02 24:00:00",
            "2019-01-02 03:04:60",
        ),
        *(
            "2019-01-02T03:04:05Z",
            "2019-01-02 03:04:05.1234567",
            "2019-01-02 03:04:05.",
            "today",
        ),
    ]
    expected_timestamps = {**valid, **dict.fromkeys(invalid)}
    expected_dates = {raw: ts and ts.date() for raw, ts in expected_timestamps.items()}
    assert_formula_results(
        spark, times.parse_timestamp("v0"), "string", expected_timestamps
    )
    assert_formula_results(spark, times.parse_date("v0"), "string", expected_dates)


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    expected = {
        datetime(2018, 11, 2, 2): 1,
        datetime(2018, 10, 31, 23): -1,
        datetime(2018, 11, 6, 23, 59, 59, 999999): 5,
        datetime(2018, 11, 7): 6,
        None: None,
    }
    expr = times.elapsed_days("TIMESTAMP_NTZ '2018-11-01'", "v0")
    assert_formula_results(spark, expr, "timestamp_ntz", expected)


def test_timestamp_truncation_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2018, 11, 4, 0, 30, 59, 999999)
    truncated_ts = dst_gap_ts.replace(microsecond=0)
    assert_formula_results(
        spark,
        times.truncate_to_second("v0"),
        "timestamp_ntz",
        {dst_gap_ts: truncated_ts},
    )
    assert_formula_results(
        spark,
        times.truncate_to_hour("v0"),
        "timestamp_ntz",
        {dst_gap_ts: datetime(2018, 11, 4)},
    )


def test_weeks_start_on_monday_in_utc(spark):
    monday_millis = 1748822400000
    expected = {
        monday_millis: date(2025, 6, 2),
        monday_millis - 1: date(2025, 5, 26),
        -1: date(1969, 12, 29),
    }
    assert_formula_results(spark, times.millis_to_week_start("v0"), "bigint", expected)


def test_text_normalization_and_matching(spark):
    expected_titles = {
        "semi-severe": "Semi-Severe",
        "VERY  éLEVÉ": "Very  Élevé",
        "1.5": "1.5",
        "": "",
    }
    assert_formula_results(
        spark,
        text.title_case("v0"),
        "string",
        {**expected_titles, "2nd": "2Nd", None: None},
    )
    assert_formula_results(
        spark, text.strip_padding("v0"), "string", {"\xa0 a b \xa0": "a b", " ": None}
    )
    expected_matches = {"Chad, NIGERIA": True, "Niger": False, None: False}
    assert_formula_results(
        spark, text.contains_ignoring_case("v0", "Nigeria"), "string", expected_matches
    )


def test_relative_humidity(spark):
    actual = evaluate(
        spark, meteo.relative_humidity("30D", "v0"), "double", [20, 30, 31, None]
    )
    assert actual == [pytest.approx(55.1, abs=0.05), 100, 100, None]


def test_great_circle_distance_across_antimeridian_and_to_antipode(spark):
    actual = evaluate(
        spark, great_circle_km("0D", "179.5D", "0D", "v0"), "double", [-179.5, -0.5]
    )
    assert actual == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])


def test_normalize_rings_closes_rings_and_drops_repeated_vertices(spark):
    raw_ring = ring((0, 0), (0, 0), (1, 0), (1, 1), (1, 1), closed=False)
    normalized_ring = ring((0, 0), (1, 0), (1, 1))
    geometries = [[[raw_ring]], [[normalized_ring]], [[[]]], None]
    actual = evaluate(spark, geometry.normalize_rings("v0"), GEOMETRY, geometries)
    vertices = [(v["x"], v["y"]) for v in normalized_ring]
    assert actual == [[[vertices]], [[vertices]], [[[]]], None]


def test_area_and_orientation_ignore_input_winding_order(spark):
    geom = [
        [make_rectangle(0, 0, 4, 4)[::-1], make_rectangle(1, 1, 2, 2)],
        [make_rectangle(5, 5, 6, 7)],
    ]
    assert evaluate(spark, geometry.planar_area("v0"), GEOMETRY, [geom]) == [17]
    signed_areas_expr = f"transform(flatten({geometry.orient_rings('v0')}), r -> {geometry.signed_area('r')})"
    assert evaluate(spark, signed_areas_expr, GEOMETRY, [geom]) == [[16, -1, 2]]


def test_intersects_box(spark):
    intersecting = [
        [[make_rectangle(0.2, 0.2, 0.4, 0.4)]],
        [[make_rectangle(1, 0.2, 2, 0.4)]],
        [[make_rectangle(-1, -1, 2, 2)]],
        [[ring((0.5, 1.25), (1.25, 0.5), (2, 2))]],
        [[ring((0, 2), (2, 0), (2, 2))]],
    ]
    disjoint = [
        [[ring((0.5, 2), (2, 0.5), (2, 2))]],
        [[make_rectangle(-2, -2, 3, 3), make_rectangle(-1, -1, 2, 2)]],
        [[make_rectangle(-2, 0, -1, 1)], [make_rectangle(2, 0, 3, 1)]],
    ]
    actual = evaluate(
        spark,
        geometry.intersects_box("v0", Box(0, 0, 1, 1)),
        GEOMETRY,
        intersecting + disjoint,
    )
    assert actual == [True] * len(intersecting) + [False] * len(disjoint)


def _orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _is_simple_polygon(vertices):
    """Return True if no vertex repeats or lies in an edge's interior, and no two edges cross."""
    edges = list(zip(vertices, vertices[1:] + vertices[:1]))
    has_vertex_on_edge = any(
        _orientation(a, b, c) == 0 and min(a, b) < c < max(a, b)
        for a, b in edges
        for c in vertices
    )
    has_crossing_edges = any(
        _orientation(a, b, c) * _orientation(a, b, d) < 0
        and _orientation(c, d, a) * _orientation(c, d, b) < 0
        for (a, b), (c, d) in combinations(edges, 2)
    )
    return (
        len(set(vertices)) == len(vertices)
        and not has_vertex_on_edge
        and not has_crossing_edges
    )


def test_rings_are_simple_matches_brute_force(spark):
    rng = random.Random(1)
    candidates = (
        [(rng.randrange(5), rng.randrange(5)) for _ in range(rng.randint(3, 7))]
        for _ in range(4000)
    )
    polygons = [p for p in candidates if all(a != b for a, b in zip(p, p[1:] + p[:1]))]
    df = make_df(
        spark, f"n int, geom {GEOMETRY}", enumerate([[ring(*p)]] for p in polygons)
    )
    actual = dict(df.select("n", rings_are_simple("geom")).collect())
    assert actual == {
        n: _is_simple_polygon(vertices) for n, vertices in enumerate(polygons)
    }
    assert 500 < sum(actual.values()) < len(actual) - 500


def test_reprojects_web_mercator_to_wgs84(spark):
    mercator_geom = [[[{"x": 1113194.9079327357, "y": 5621521.486192066}]]]
    df = make_df(
        spark,
        f"srid int, geom {GEOMETRY}",
        [(3857, mercator_geom), (0, mercator_geom), (None, mercator_geom)],
    )
    actual = dict(df.selectExpr("srid", to_wgs84("geom", "srid")).collect())
    assert tuple(actual[3857][0][0][0]) == pytest.approx((10, 45))
    assert actual[0] is None and actual[None] is None


def test_utm_zones(spark):
    assert_formula_results(
        spark, utm_zone("v0"), "double", {-180.0: 1, 5.999: 31, 6.0: 32}
    )


@pytest.mark.parametrize("lon, lat", [(3.0, 6.5), (5.9, 13.0), (3.0, -48.0)])
def test_utm_area_equals_ellipsoid_area_times_squared_scale_factor(spark, lon, lat):
    half_side, e2 = 0.001, 0.00669437999014
    phi = math.radians(lat)
    radii_product = 6378137**2 * (1 - e2) / (1 - e2 * math.sin(phi) ** 2) ** 2
    meridian_offset = math.radians(lon - 3) * math.cos(phi)
    scale_factor = 0.9996 * (
        1
        + meridian_offset**2 / 2 * (1 + e2 / (1 - e2) * math.cos(phi) ** 2)
        + meridian_offset**4 / 24 * (5 - 4 * math.tan(phi) ** 2)
    )
    area = (
        radii_product
        * math.cos(phi)
        * math.radians(2 * half_side) ** 2
        * scale_factor**2
    )
    square = make_rectangle(
        lon - half_side, lat - half_side, lon + half_side, lat + half_side
    )
    hole = make_rectangle(
        lon - half_side / 2,
        lat - half_side / 2,
        lon + half_side / 2,
        lat + half_side / 2,
    )
    geometries = [[[square]], [[square[::-1], hole]], [[square], [square]]]
    df = make_df(
        spark, f"geom {GEOMETRY}, zone int", [(geom, 31) for geom in geometries]
    )
    actual = sorted(
        row[0] for row in df.coalesce(1).select(utm_area("geom", "zone")).collect()
    )
    assert actual == pytest.approx([0.75 * area, area, 2 * area], rel=1e-7)
