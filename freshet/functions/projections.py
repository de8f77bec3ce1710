"""Coordinate reference systems and reprojection."""

from freshet.functions.expressions import literal

SRID_WGS84 = 4326
SRID_WEB_MERCATOR = 3857

# A UTM zone's EPSG code is its hemisphere's base code plus the zone number.
SRID_UTM_NORTH, SRID_UTM_SOUTH = 32600, 32700

# WGS 84 ellipsoid parameters and the scale factor at a UTM zone's central meridian.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996

# The false easting applies to all UTM zones, the false northing only to southern zones.
FALSE_EASTING_M = 500_000
FALSE_NORTHING_M = 10_000_000


def to_wgs84(geom: str, srid: str) -> str:
    """Reproject a geometry to longitude and latitude; null if its SRID is unsupported."""
    radius = literal(EQUATOR_RADIUS_M)
    vertex = f"struct(degrees(v.x / {radius}) AS x, degrees(atan(sinh(v.y / {radius}))) AS y)"
    return (
        f"CASE {srid} WHEN {SRID_WGS84} THEN {geom} WHEN {SRID_WEB_MERCATOR}"
        f" THEN transform({geom}, part -> transform(part, ring -> transform(ring, v -> {vertex})))"
        " END"
    )


def utm_zone(longitude: str) -> str:
    """Return the number of the six-degree UTM zone containing a longitude."""
    return f"CAST(floor(({longitude} + 180) / 6) + 1 AS INT)"


def is_utm(srid: str) -> str:
    """Check whether an EPSG code identifies a WGS 84 UTM zone."""
    conditions = (
        f"{srid} BETWEEN {base + 1} AND {base + 60}"
        for base in (SRID_UTM_NORTH, SRID_UTM_SOUTH)
    )
    return f"({' OR '.join(conditions)})"
