"""Great-circle distances and a 3D grid index for proximity joins.

The grid divides Earth-centred Cartesian space into cubic cells. Unlike a latitude/longitude grid,
it needs no special handling at the poles or the antimeridian.
"""

from itertools import product

from freshet.functions.expressions import literal

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the haversine distance between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({literal(2 * EARTH_RADIUS_KM)} * asin(sqrt(least({haversine}, 1))))"


def to_cartesian(lat: str, lon: str) -> str:
    """Convert a point to an Earth-centred struct of ``x``, ``y`` and ``z`` in kilometres."""
    radius = literal(EARTH_RADIUS_KM)
    return (
        f"struct({radius} * cos(radians({lat})) * cos(radians({lon})) AS x,"
        f" {radius} * cos(radians({lat})) * sin(radians({lon})) AS y,"
        f" {radius} * sin(radians({lat})) AS z)"
    )


def grid_cell_key(
    position: str, cell_size_km: float, offset_km: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> str:
    """Return the join key of the cell containing a position, after an optional per-axis offset."""
    indices = (
        f"floor(({position}.{axis} + {literal(offset)}) / {literal(cell_size_km)})"
        for axis, offset in zip("xyz", offset_km)
    )
    return f"xxhash64({', '.join(indices)})"


def neighbour_cell_keys(position: str, cell_size_km: float, radius_km: float) -> str:
    """Return the keys of up to eight cells covering a radius, which must be under half a cell."""
    corners = product((-radius_km, radius_km), repeat=3)
    keys = ", ".join(
        grid_cell_key(position, cell_size_km, corner) for corner in corners
    )
    return f"array_distinct(array({keys}))"
