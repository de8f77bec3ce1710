"""Spatial joins implemented as equi-joins on grid cells."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import evaluate_once
from freshet.functions.geometry import Box, point_in_polygon, edges_of
from freshet.operators.sizing import (
    broadcast_if_source_small,
    broadcast_if_within_bytes,
    repartition_by_key,
)

# A point is tested only against the polygon edges in its latitude band, so bands are kept narrow.
BAND_DEGREES = 1 / 64
COLUMN_DEGREES = 0.5
_EDGE_BYTES = 48

# Somewhat larger than a satellite scene, so that most footprints span only a few cells.
BOX_CELL_DEGREES = 2.0


def _cell_index_expr(degrees: str, cell_size: float) -> str:
    """Build SQL for the cell index on one axis. Nulls and values beyond +/-360 are clamped."""
    return f"CAST(floor(greatest(least({degrees}, 360), -360) / {cell_size}D) AS INT)"


def _explode_cells_expr(start: str, end: str, cell_size: float) -> str:
    return f"explode(sequence({_cell_index_expr(start, cell_size)}, {_cell_index_expr(end, cell_size)}))"


def _build_polygon_index(shapes: DataFrame, name: str) -> DataFrame:
    """Return one row per grid cell, listing its candidate polygons and their edges in its band."""
    edges = (
        shapes.selectExpr(f"{name} AS name", "posexplode(geom) AS (polygon, rings)")
        .selectExpr("name", "polygon", f"explode({edges_of('rings')}) AS edge")
        .selectExpr(
            "*", f"{_explode_cells_expr('edge.y1', 'edge.y2', BAND_DEGREES)} AS _band"
        )
    )
    return (
        repartition_by_key(edges, "_band")
        .groupBy("_band", "name", "polygon")
        .agg(
            expr("collect_list(edge) AS edges"),
            expr("min(least(edge.x1, edge.x2)) AS west"),
            expr("max(greatest(edge.x1, edge.x2)) AS east"),
        )
        .selectExpr(
            "*", f"{_explode_cells_expr('west', 'east', COLUMN_DEGREES)} AS _column"
        )
        .groupBy("_band", "_column")
        .agg(expr("collect_list(struct(name, west, east, edges)) AS _polygons"))
    )


@lru_cache(maxsize=8)
def _estimate_max_index_bytes(shapes: DataFrame, name: str) -> int:
    """Estimate the index size, assuming each edge appears in every grid column its polygon spans.

    The result is cached per DataFrame instance, so a reloaded table is measured again.
    """
    band_count = f"abs({_cell_index_expr('v.y', BAND_DEGREES)} - {_cell_index_expr('get(points, i - 1).y', BAND_DEGREES)}) + 1"
    west, east = (
        _cell_index_expr(f"array_{bound}(points.x)", COLUMN_DEGREES)
        for bound in ("min", "max")
    )
    entry_count = f"aggregate(transform(points, (v, i) -> IF(i = 0, 0, {band_count})), 0L, (a, b) -> a + b)"
    size_bytes = (
        f"{entry_count} * ({east} - {west} + 1) * ({_EDGE_BYTES} + octet_length(name))"
    )
    polygons = shapes.selectExpr(
        f"{name} AS name", "explode(transform(geom, rings -> flatten(rings))) AS points"
    )
    return polygons.selectExpr(f"coalesce(sum({size_bytes}), 0)").first()[0]


def with_containing_polygons(
    points: DataFrame, lon: str, lat: str, shapes: DataFrame, name: str
) -> DataFrame:
    """Add ``holders``: the sorted ``name`` values of the shapes whose ``geom`` contains the point.

    Boundaries count as inside and the interiors of holes as outside. The array is empty for a
    point outside all shapes or with a null coordinate. Each point matches at most one index row,
    so the join never duplicates rows.
    """
    contains_point = f"{lon} >= p.west AND {lon} <= p.east AND {point_in_polygon('p.edges', lon, lat)}"
    names = f"sort_array(array_distinct(filter(_polygons, p -> {contains_point}).name))"
    index = broadcast_if_within_bytes(
        _build_polygon_index(shapes, name), _estimate_max_index_bytes(shapes, name)
    )
    return (
        points.selectExpr(
            "*",
            f"{_cell_index_expr(lat, BAND_DEGREES)} AS _band",
            f"{_cell_index_expr(lon, COLUMN_DEGREES)} AS _column",
        )
        .join(index, ["_band", "_column"], "left")
        .selectExpr(
            "* EXCEPT (_band, _column, _polygons)",
            f"{evaluate_once(f'coalesce({names}, array())')} AS holders",
        )
    )


def _explode_to_grid_cells(boxes: DataFrame) -> DataFrame:
    return (
        boxes.filter(" AND ".join(f"{bound} IS NOT NULL" for bound in Box._fields))
        .selectExpr(
            "*",
            f"{_explode_cells_expr('min_lon', 'max_lon', BOX_CELL_DEGREES)} AS _column",
        )
        .selectExpr(
            "*",
            f"{_explode_cells_expr('min_lat', 'max_lat', BOX_CELL_DEGREES)} AS _row",
        )
    )


def join_overlapping_boxes(boxes: DataFrame, regions: DataFrame) -> DataFrame:
    """Join ``boxes`` to the ``regions`` they intersect, including those that only touch.

    Both have ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``; the result keeps those of
    ``boxes``. A pair is emitted only in the cell containing the south-west corner of its
    intersection, so no deduplication is needed.
    """
    column_mapping = {bound: f"_{bound}" for bound in Box._fields}
    region_cells = _explode_to_grid_cells(regions).withColumnsRenamed(column_mapping)
    return (
        _explode_to_grid_cells(boxes)
        .join(broadcast_if_source_small(region_cells, regions), ["_column", "_row"])
        .filter(
            "min_lon <= _max_lon AND _min_lon <= max_lon"
            " AND min_lat <= _max_lat AND _min_lat <= max_lat"
            f" AND {_cell_index_expr('greatest(min_lon, _min_lon)', BOX_CELL_DEGREES)} = _column"
            f" AND {_cell_index_expr('greatest(min_lat, _min_lat)', BOX_CELL_DEGREES)} = _row"
        )
        .drop("_column", "_row", *column_mapping.values())
    )
