"""DuckDB reference queries that compute the land-use jobs' results from the input tables."""

from freshet.plans.sql import containing_states_query, distance_km_expr


def _orientation_expr(a: str, b: str, c: str) -> str:
    """Return SQL for the orientation of three points: 1 left turn, -1 right turn, 0 collinear."""
    return (
        f"sign(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"
    )


def _edges_query(table: str) -> str:
    """Return a query with one row per edge: ends ``a`` and ``b``, index ``i`` of ``n`` per ring."""
    return f"""
    WITH parts AS (
        SELECT feature_id, generate_subscripts(geom, 1) AS part_no, unnest(geom) AS part
        FROM {table}
    ), rings AS (
        SELECT feature_id, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
        FROM parts
    )
    SELECT feature_id, part_no, ring_no, len(ring) - 1 AS n, generate_subscripts(ring[2:], 1) AS i,
        unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM rings
    """


_EDGES_INTERSECT = f"""
    least(e.a.x, e.b.x) <= greatest(f.a.x, f.b.x) AND least(f.a.x, f.b.x) <= greatest(e.a.x, e.b.x)
    AND least(e.a.y, e.b.y) <= greatest(f.a.y, f.b.y)
    AND least(f.a.y, f.b.y) <= greatest(e.a.y, e.b.y)
    AND {_orientation_expr("e.a", "e.b", "f.a")} * {_orientation_expr("e.a", "e.b", "f.b")} <= 0
    AND {_orientation_expr("f.a", "f.b", "e.a")} * {_orientation_expr("f.a", "f.b", "e.b")} <= 0
"""


def _clean_and_validate_query(geom_expr: str) -> str:
    """Return a query adding the normalized ``geom`` and a ring validity flag, ``sound``."""
    return f"""
    WITH tidied AS MATERIALIZED (
        SELECT * EXCLUDE (geom), geom AS stored,
            list_transform({geom_expr}, lambda part: list_transform(part, lambda ring:
                list_filter(ring || ring[:1], lambda v, i: i = 1 OR v != ring[i - 1]))) AS geom
        FROM land_use
    ), edges AS MATERIALIZED ({_edges_query("tidied")}),
    tangled AS (
        SELECT feature_id FROM edges e JOIN edges f USING (feature_id, part_no, ring_no)
        WHERE e.i < f.i AND CASE WHEN f.i - e.i IN (1, e.n - 1)
            THEN {_orientation_expr("e.a", "e.b", "f.a")} = 0 AND {_orientation_expr("e.a", "e.b", "f.b")} = 0
                AND (e.b.x - e.a.x) * (f.b.x - f.a.x) + (e.b.y - e.a.y) * (f.b.y - f.a.y) < 0
            ELSE {_EDGES_INTERSECT} END
    )
    SELECT *, coalesce(len(flatten(flatten(stored))), 0)::INT AS stored_vertices,
        list_min(list_transform(geom, lambda part: len(part))) > 0
        AND list_min(list_transform(flatten(geom), lambda ring: len(list_distinct(ring)))) >= 3
        AND feature_id NOT IN (SELECT feature_id FROM tangled) AS sound
    FROM tidied
    """


VALIDATED_PARCELS = f"""
SELECT feature_id, state_label, CASE
    WHEN stored_vertices = 0 THEN 'empty'
    WHEN sound AND list_bool_and(list_transform(flatten(stored), lambda ring: ring[1] = ring[-1]))
    THEN 'kept' ELSE 'invalid' END AS status,
    stored_vertices AS vertex_count
FROM ({_clean_and_validate_query("geom")})
"""

_GEOM_IN_DEGREES = """
list_transform(geom, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {
    'x': if(srid = 3857, degrees(v.x / 6378137), v.x),
    'y': if(srid = 3857, degrees(2 * atan(exp(v.y / 6378137)) - pi() / 2), v.y)})))
"""

_REPAIRED = f"""
SELECT feature_id, state_label, landuse, geom, CASE
    WHEN stored_vertices = 0 THEN 'empty'
    WHEN coalesce(srid, 0) NOT IN (4326, 3857) THEN 'bad_srid'
    WHEN sound THEN 'kept' ELSE 'invalid' END AS status,
    list_transform(flatten(flatten(geom)), lambda v: v.x) AS xs,
    list_transform(flatten(flatten(geom)), lambda v: v.y) AS ys,
    len(xs)::INT AS vertex_count, list_min(xs) AS min_lon, list_min(ys) AS min_lat,
    list_max(xs) AS max_lon, list_max(ys) AS max_lat
FROM ({_clean_and_validate_query(_GEOM_IN_DEGREES)})
"""

_VALID_PARCELS = f"""
SELECT *, (min_lon + max_lon) / 2 AS centre_lon, (min_lat + max_lat) / 2 AS centre_lat
FROM ({_REPAIRED}) WHERE status = 'kept'
"""

REPAIRED_PARCELS = rf"""
SELECT feature_id, state_label, status,
    CASE WHEN status = 'kept' THEN COLUMNS('vertex_count|min_.*|max_.*') END AS "\0"
FROM ({_REPAIRED})
"""

PARCELS_IN_LAGOS_BOX = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({_VALID_PARCELS}) WHERE state_label = 'lagos'),
box AS (
    SELECT 0 AS feature_id, [[[(3, 6), (3.6, 6), (3.6, 6.8), (3, 6.8), (3, 6)]]]
        ::STRUCT(x DOUBLE, y DOUBLE)[][][] AS geom
), outlines AS ({_edges_query("kept")}),
meeting AS (
    SELECT e.feature_id FROM outlines e, ({_edges_query("box")}) f
    WHERE (e.a.x BETWEEN 3 AND 3.6 AND e.a.y BETWEEN 6 AND 6.8) OR ({_EDGES_INTERSECT})
    UNION
    SELECT feature_id FROM outlines
    WHERE (a.y > 6.4) != (b.y > 6.4)
        AND 3.3 < a.x + (6.4 - a.y) * (b.x - a.x) / nullif(b.y - a.y, 0)
    GROUP BY feature_id, part_no HAVING count(*) % 2 = 1
)
SELECT feature_id, landuse, vertex_count FROM kept JOIN meeting USING (feature_id)
"""

MAP_FEATURES = f"""
WITH wound AS (
    SELECT *, geom[1][1] AS ring, list_sum(list_transform(ring[2:],
        lambda v, i: (ring[i].x - v.x) * (ring[i].y + v.y))) > 0 AS counter_clockwise
    FROM ({_VALID_PARCELS})
)
SELECT feature_id, state_label, landuse,
    if(len(geom) = 1, 'Polygon', 'MultiPolygon') AS geometry_type,
    len(flatten(geom))::INT AS ring_count, vertex_count,
    ring[if(counter_clockwise, 2, -2)].x AS second_lon,
    ring[if(counter_clockwise, 2, -2)].y AS second_lat
FROM wound
"""

# The constants are the published values for the Krueger series on the WGS 84 ellipsoid.
_PARCELS_WITH_AREA = f"""
WITH kept AS MATERIALIZED (
    SELECT *,
        floor(((min(min_lon) OVER s + max(max_lon) OVER s) / 2 + 180) / 6)::INT + 1 AS utm_zone
    FROM ({_VALID_PARCELS}) WINDOW s AS (PARTITION BY state_label)
), conformal AS (
    SELECT feature_id, part_no, ring_no, i, radians(a.x - (6 * utm_zone - 183)) AS lon,
        asin(tanh(atanh(sin(radians(a.y)))
            - 8.18191908426215e-2 * atanh(8.18191908426215e-2 * sin(radians(a.y))))) AS lat
    FROM ({_edges_query("kept")}) JOIN kept USING (feature_id)
), transverse AS (
    SELECT *, atan(tan(lat) / cos(lon)) AS xi, atanh(sin(lon) * cos(lat)) AS eta FROM conformal
), series(k, alpha) AS (
    VALUES (2, 8.377318206244698e-4), (4, 7.608527773572307e-7), (6, 1.197645503329453e-9)
), projected AS (
    SELECT feature_id, part_no, ring_no, i,
        eta + sum(alpha * cos(k * xi) * sinh(k * eta)) AS x,
        xi + sum(alpha * sin(k * xi) * cosh(k * eta)) AS y
    FROM transverse, series GROUP BY feature_id, part_no, ring_no, i, xi, eta
), strips AS (
    SELECT feature_id, part_no, ring_no,
        (x - coalesce(lead(x) OVER ring, first_value(x) OVER ring))
        * (y + coalesce(lead(y) OVER ring, first_value(y) OVER ring)) / 2 AS strip
    FROM projected WINDOW ring AS (PARTITION BY feature_id, part_no, ring_no ORDER BY i)
), ring_areas AS (
    SELECT feature_id, if(ring_no = 1, 1, -1) * abs(sum(strip)) AS area
    FROM strips GROUP BY feature_id, part_no, ring_no
)
SELECT feature_id, state_label, landuse, utm_zone, centre_lon, centre_lat,
    sum(area) * pow(0.9996e0 * 6367449.145823415e0, 2) AS area_sqm
FROM kept JOIN ring_areas USING (feature_id) GROUP BY ALL
"""

PARCEL_AREAS = f"SELECT feature_id, state_label, landuse, utm_zone, area_sqm FROM ({_PARCELS_WITH_AREA})"

TYPE_AREAS = f"""
SELECT state_label, landuse, count(*) AS feature_count, sum(area_sqm) AS area_sqm
FROM ({_PARCELS_WITH_AREA}) WHERE landuse IS NOT NULL GROUP BY ALL
"""

UPDATED_AREAS = f"""
SELECT state_name, landuse_type, coalesce(measured.area_sqm, s.area_sqm) AS area_sqm
FROM socioeconomic s LEFT JOIN ({TYPE_AREAS}) measured
    ON state_label = lower(state_name) AND landuse = landuse_type
"""

_AREA_PIVOT_COLUMNS = ", ".join(
    f"coalesce(max(area_sqm) FILTER (replace(lower(landuse_type), ' ', '_') = '{name}'), 0)"
    f" AS area_{name}"
    for name in (
        "cemetery commercial construction farmland fish_farm forest grass industrial landfill"
        " meadow orchard quarry reservoir residential retail salt_pond village_green vineyard"
    ).split()
)

WIDE_AREAS = f"""
SELECT lower(state_name) AS location, {_AREA_PIVOT_COLUMNS} FROM ({UPDATED_AREAS}) GROUP BY 1
"""

FLOOD_EXPOSURE = f"""
WITH parcels AS MATERIALIZED ({_PARCELS_WITH_AREA}),
near AS (
    SELECT DISTINCT feature_id, true AS exposed
    FROM parcels JOIN flood_archive ON lat BETWEEN centre_lat - 0.01 AND centre_lat + 0.01
    WHERE country ILIKE '%nigeria%' AND {distance_km_expr("centre_lat", "centre_lon", "lat", "lon")} <= 1
)
SELECT state_label, landuse, count(*) AS feature_count, sum(area_sqm) AS area_sqm,
    count(exposed) AS exposed_count, sum(if(exposed, area_sqm, 0)) AS exposed_area_sqm
FROM parcels LEFT JOIN near USING (feature_id) WHERE landuse IS NOT NULL GROUP BY ALL
"""

STATE_MISMATCH_PARCELS = f"""
WITH kept AS MATERIALIZED ({_VALID_PARCELS})
SELECT feature_id, state_label, centre_lon, centre_lat,
    coalesce(min(state_name), 'Unknown') AS actual_state
FROM kept LEFT JOIN ({containing_states_query("kept", "centre_lon", "centre_lat")})
    ON x = centre_lon AND y = centre_lat
GROUP BY ALL HAVING count(*) FILTER (lower(state_name) = state_label) = 0
"""
