"""Arrow UDFs that reproject geometries between WGS 84 degrees and UTM metres.

Uses the Krüger series from Karney, "Transverse Mercator with an accuracy of a few nanometers"
(2011), which stays accurate for outlier parcels far outside the zone. It could be written as an
array expression, but Spark evaluates those in interpreted mode, which is several times slower.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from freshet.functions.edges import Edges, parent_indices
from freshet.functions.geometry import GEOMETRY
from freshet.functions.projections import (
    EQUATOR_RADIUS_M,
    FALSE_EASTING_M,
    FALSE_NORTHING_M,
    FLATTENING,
    SRID_UTM_SOUTH,
    UTM_SCALE,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N = FLATTENING / (2 - FLATTENING)
_E = np.sqrt(FLATTENING * (2 - FLATTENING))
_SCALED_RECTIFYING_RADIUS_M = (
    UTM_SCALE * EQUATOR_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_KRUGER_COEFFICIENTS = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
    8: 49561 * _N**4 / 161280,
}

# The inverse projection undoes two small corrections by fixed-point iteration. Each iteration gains
# more than two digits of precision.
_INVERSE_ITERATIONS = 7


def _kruger_series(spherical: np.ndarray) -> np.ndarray:
    return sum(
        coeff * np.sin(k * spherical) for k, coeff in _KRUGER_COEFFICIENTS.items()
    )


def _project(lon: np.ndarray, lat: np.ndarray, zone: np.ndarray) -> np.ndarray:
    """Project degrees to ``northing + 1j * easting`` in metres, before adding the false origin."""
    delta_lon = np.radians(lon - (6 * zone - 183))
    sin_lat = np.sin(np.radians(lat))
    tan_conformal = np.sinh(np.arctanh(sin_lat) - _E * np.arctanh(_E * sin_lat))
    east = np.arctanh(np.sin(delta_lon) / np.hypot(1, tan_conformal))
    spherical = np.arctan2(tan_conformal, np.cos(delta_lon)) + 1j * east
    return _SCALED_RECTIFYING_RADIUS_M * (spherical + _kruger_series(spherical))


def _unproject(metres: np.ndarray, zone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_project``, returning longitude and latitude in degrees."""
    spherical = metres / _SCALED_RECTIFYING_RADIUS_M
    for _ in range(_INVERSE_ITERATIONS):
        spherical = metres / _SCALED_RECTIFYING_RADIUS_M - _kruger_series(spherical)
    east = np.sinh(spherical.imag)
    north = np.cos(spherical.real)
    mercator_y = isometric_lat = np.arcsinh(
        np.sin(spherical.real) / np.hypot(east, north)
    )
    for _ in range(_INVERSE_ITERATIONS):
        mercator_y = isometric_lat + _E * np.arctanh(_E * np.tanh(mercator_y))
    delta_lon, latitude = np.degrees(
        [np.arctan2(east, north), np.arctan(np.sinh(mercator_y))]
    )
    return 6 * zone - 183 + delta_lon, latitude


def _false_origin(srid: np.ndarray) -> np.ndarray:
    return (srid > SRID_UTM_SOUTH) * FALSE_NORTHING_M + 1j * FALSE_EASTING_M


def _make_vertex_transform(
    transform: Callable,
) -> Callable[[Column | str, Column | str], Column]:
    """Wrap a vectorized ``transform(x, y, srid)`` as a UDF over geometry and SRID columns."""

    def transform_shapes(shapes: pa.Array, srids: pa.Array) -> pa.Array:
        levels = [shapes, shapes.flatten(), shapes.flatten().flatten()]
        srid = srids.fill_null(0).to_numpy()
        for level in levels:
            srid = srid[parent_indices(level)]
        x, y = (
            axis.to_numpy(zero_copy_only=False)
            for axis in levels[-1].flatten().flatten()
        )
        transformed = pa.StructArray.from_arrays(transform(x, y, srid), ["x", "y"])
        for level in reversed(levels):
            offsets = np.append(0, np.cumsum(level.value_lengths().fill_null(0)))
            transformed = pa.ListArray.from_arrays(
                offsets, transformed, mask=level.is_null()
            )
        return transformed

    return arrow_udf(transform_shapes, GEOMETRY)


def to_utm(geom: Column | str, srid: Column | str) -> Column:
    """Project a geometry from degrees to eastings and northings in the UTM zone of ``srid``."""

    def forward(
        lon: np.ndarray, lat: np.ndarray, epsg: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        metres = _project(lon, lat, epsg % 100) + _false_origin(epsg)
        return metres.imag, metres.real

    return _make_vertex_transform(forward)(geom, srid)


def from_utm(geom: Column | str, srid: Column | str) -> Column:
    """Invert ``to_utm``. Identical vertices remain identical, so rings stay closed."""

    def inverse(
        easting: np.ndarray, northing: np.ndarray, epsg: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return _unproject(northing + 1j * easting - _false_origin(epsg), epsg % 100)

    return _make_vertex_transform(inverse)(geom, srid)


@arrow_udf(DoubleType())
def utm_area(shapes: pa.Array, zones: pa.Array) -> pa.Array:
    """Project a geometry from degrees to UTM and return its area in square metres, minus holes."""
    edges = Edges(shapes)
    areas = abs(
        edges.ring_areas(_project(edges.x1, edges.y1, zones.to_numpy()[edges.shape]))
    )
    signed_areas = np.where(edges.ring_is_hole, -areas, areas)
    return pa.array(
        np.bincount(edges.ring_shape, signed_areas, len(shapes)), pa.float64()
    )
