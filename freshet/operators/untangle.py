"""Decompose self-intersecting geometries into simple polygons using the even-odd rule.

Each geometry is split into vertical slabs at every vertex and self-intersection. No edges cross
within a slab, so the interior lies between the first and second edge from the south, the third and
fourth, and so on. Adjacent trapezoids bounded by the same two monotone chains are then merged.

All steps are partitioned by geometry key and share one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import evaluate_once
from freshet.functions.geometry import TOLERANCE, edges_of, vertices
from freshet.functions.outlines import crossing_longitudes


def _interpolate_y_expr(x: str) -> str:
    """Build SQL interpolating y at ``x`` from ``west`` to ``east``, exact at both endpoints."""
    slope = "(east.y - west.y) / (east.x - west.x)"
    return f"IF({x} = east.x, east.y, west.y + ({x} - west.x) * {slope})"


def _split_edges_by_slab(shapes: DataFrame, key: str) -> DataFrame:
    """Split edges at slab boundaries. A ``run`` is an x-monotone chain of consecutive edges."""
    slab_boundaries = f"sort_array(array_union({vertices('geom')}.x, crossings))"
    continues_run = (
        "i > 0 AND edges[i - 1].x2 = e.x1 AND edges[i - 1].y2 = e.y1"
        " AND sign(edges[i - 1].x2 - edges[i - 1].x1) = sign(e.x2 - e.x1)"
    )
    run_starts = (
        f"array_compact(transform(edges, (e, i) -> IF({continues_run}, NULL, i)))"
    )
    endpoints = "struct(edge.x1 AS x, edge.y1 AS y), struct(edge.x2 AS x, edge.y2 AS y)"
    slab_indices = (
        "sequence(array_position(cuts, west.x), array_position(cuts, east.x) - 1)"
    )
    return (
        shapes.select(key, "geom", crossing_longitudes("geom").alias("crossings"))
        .repartition(key)
        .selectExpr(key, "geom", f"{evaluate_once(slab_boundaries)} AS cuts")
        .selectExpr(key, "cuts", f"{evaluate_once(edges_of('flatten(geom)'))} AS edges")
        .selectExpr("*", f"{evaluate_once(run_starts)} AS starts")
        .selectExpr("*", "posexplode(starts) AS (run, first_edge)")
        .selectExpr(
            key,
            "cuts",
            "run",
            "explode(slice(edges, first_edge + 1,"
            " coalesce(get(starts, run + 1), size(edges)) - first_edge)) AS edge",
        )
        .filter("edge.x1 != edge.x2")
        .selectExpr(
            key,
            "cuts",
            "run",
            f"least({endpoints}) AS west",
            f"greatest({endpoints}) AS east",
        )
        .selectExpr("*", f"explode({slab_indices}) AS slab")
        .selectExpr("* EXCEPT (cuts)", "cuts[slab - 1] AS x1", "cuts[slab] AS x2")
        .selectExpr(
            key,
            "x1",
            "x2",
            f"struct(run, {_interpolate_y_expr('x1')} AS y1, {_interpolate_y_expr('x2')} AS y2,"
            " x2 = east.x AS bends) AS strand",
        )
    )


def _build_trapezoids(segments: DataFrame, key: str) -> DataFrame:
    """Return each slab's interior trapezoids, bounded by a ``low`` and a ``high`` segment."""
    slab_window = (
        f"OVER (PARTITION BY {key}, x1 ORDER BY strand.y1 + strand.y2, strand.run)"
    )
    return (
        segments.filter(f"x2 - x1 > {TOLERANCE}")
        .selectExpr(
            key,
            "x1",
            "x2",
            "strand AS low",
            f"lead(strand) {slab_window} AS high",
            f"row_number() {slab_window} % 2 = 1 AS inside",
        )
        .selectExpr(
            "*",
            f"high.y1 - low.y1 > {TOLERANCE} AS open_west",
            f"high.y2 - low.y2 > {TOLERANCE} AS open_east",
        )
        .filter("inside AND (open_west OR open_east)")
    )


def _build_rings(trapezoids: DataFrame, key: str) -> DataFrame:
    """Merge each sequence of adjacent trapezoids into one counter-clockwise ``ring``."""
    run_window = f"OVER (PARTITION BY {key}, low.run, high.run ORDER BY x1)"

    def collect_vertices(side: str, include_west: str, include_east: str) -> str:
        west = f"IF({include_west}, struct(x1 AS x, {side}.y1 AS y), NULL)"
        east = f"IF({include_east}, struct(x2 AS x, {side}.y2 AS y), NULL)"
        return f"sort_array(concat(collect_list({west}), collect_list({east})))"

    south = collect_vertices("low", "opens", "closes OR low.bends")
    north = collect_vertices(
        "high", "opens AND open_west", "(closes OR high.bends) AND open_east"
    )
    return (
        trapezoids.selectExpr(
            "*",
            f"NOT (open_west AND lag(x2) {run_window} <=> x1) AS opens",
            f"NOT (open_east AND lead(x1) {run_window} <=> x2) AS closes",
        )
        .withColumn("opened_at", expr(f"max(IF(opens, x1, NULL)) {run_window}"))
        .groupBy(
            key, expr("low.run AS low_run"), expr("high.run AS high_run"), "opened_at"
        )
        .agg(expr(f"{south} AS south"), expr(f"{north} AS north"))
        .selectExpr(key, "concat(south, reverse(north), slice(south, 1, 1)) AS ring")
    )


def rebuild_even_odd(shapes: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a ``geom`` of simple polygons covering each shape's even-odd interior.

    Input rings must be closed. Both lobes of a bow-tie are kept, while spikes and zero-area rings
    are dropped; a shape with no area left yields no row. The polygons may touch but never overlap.
    """
    rings = _build_rings(_build_trapezoids(_split_edges_by_slab(shapes, key), key), key)
    return rings.groupBy(key).agg(expr("sort_array(collect_list(array(ring))) AS geom"))
