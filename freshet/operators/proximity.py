"""Spatial joins by great-circle distance. Both sides have ``latitude`` and ``longitude`` in degrees.

The search uses 3D Euclidean (chord) distance, which is cheap to compute, never exceeds the
great-circle distance, and ranks sites in the same order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal
from freshet.functions.sphere import (
    grid_cell_key,
    neighbour_cell_keys,
    great_circle_km,
    to_cartesian,
)
from freshet.operators.keys import keep_first
from freshet.operators.sizing import (
    broadcast_if_few_rows,
    broadcast_if_source_small,
    repartition_by_key,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

# Grid cubes are subdivided by this factor per axis until none exceeds MAX_SITES_PER_CUBE.
SUBDIVISION_FACTOR = 4
MAX_SITES_PER_CUBE = 128

# One millimetre: well above the floating-point error of a distance. Subdivision stops at this size.
_TOLERANCE_KM = 1e-6

_SEARCH_COLUMNS = ("point_lat", "point_lon", "point", "reach")


def _vector_norm_expr(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm from a template of its component on axis ``{a}``."""
    components = (f"({component_template.format(a=axis)})" for axis in "xyz")
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _prepare_coordinates(df: DataFrame, prefix: str) -> DataFrame:
    """Drop rows with null coordinates, prefix them for joining, and add the Cartesian position."""
    return df.filter("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "* EXCEPT (latitude, longitude)",
        f"latitude AS {prefix}_lat",
        f"longitude AS {prefix}_lon",
        f"{to_cartesian('latitude', 'longitude')} AS {prefix}",
    )


def _build_search_cubes(points: DataFrame, radius_km: float) -> tuple[DataFrame, float]:
    """Return a row per point and ``cube`` within its search radius, and the cube side length."""
    search_radius = radius_km + _TOLERANCE_KM
    side = 2 * search_radius + _TOLERANCE_KM
    search_cubes = _prepare_coordinates(points, "point").selectExpr(
        "*",
        f"{literal(search_radius)} AS reach",
        f"explode({neighbour_cell_keys('point', side, search_radius)}) AS cube",
    )
    return search_cubes, side


def _with_cube_id(sites: DataFrame, side: float) -> DataFrame:
    return sites.withColumn("cube", expr(grid_cell_key("site", side)))


def _filter_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep the point-site pairs within the radius, and add their ``distance_km``."""
    return (
        pairs.filter(f"{_vector_norm_expr('site.{a} - point.{a}')} <= reach")
        .selectExpr(
            f"* EXCEPT ({', '.join(_SEARCH_COLUMNS)}, cube, site, site_lat, site_lon)",
            f"{great_circle_km('point_lat', 'point_lon', 'site_lat', 'site_lon')} AS distance_km",
        )
        .filter(f"distance_km <= {literal(radius_km)}")
    )


def find_k_nearest_sites(
    points: DataFrame,
    point_id: str,
    sites: DataFrame,
    site_id: str,
    k: int,
    radius_km: float,
) -> DataFrame:
    """Find each point's ``k`` nearest sites within the radius.

    ``points`` should be small; ``sites`` can be any size. Adds ``distance_km`` and a 1-based
    ``position``; ties go to the smaller site id. Spark limits each task's rows to ``k`` per point
    before the shuffle.
    """
    search_cubes, side = _build_search_cubes(points, radius_km)
    indexed_sites = _with_cube_id(_prepare_coordinates(sites, "site"), side)
    matches = _filter_within_radius(
        indexed_sites.join(broadcast_if_source_small(search_cubes, points), "cube"),
        radius_km,
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {point_id} ORDER BY distance_km, {site_id})"
    )
    return matches.withColumn("position", expr(rank_expr)).filter(f"position <= {k:d}")


def _subdivide_cubes(sites: DataFrame, side: float) -> tuple[DataFrame, int]:
    """Return each cube's subcubes, ready to join, and the largest site count of any subcube.

    Each subcube has the bounding box of its sites and one arbitrary representative (``one_*``).
    """
    aggregates = ["count(*) AS sites"]
    for axis in "xyz":
        aggregates += [
            f"min(site.{axis}) AS min_{axis}",
            f"max(site.{axis}) AS max_{axis}",
            f"min_by(site.{axis}, xxhash64(site)) AS one_{axis}",
        ]
    subcubes, stats = checkpoint_with_tally(
        _with_cube_id(sites, side)
        .groupBy(
            "cube", expr(f"{grid_cell_key('site', side / SUBDIVISION_FACTOR)} AS part")
        )
        .agg(*map(expr, aggregates)),
        part_count="count(*)",
        fullest="max(sites)",
    )
    return broadcast_if_few_rows(subcubes, stats["part_count"]), stats["fullest"]


def _prune_candidates(
    search_cubes: DataFrame, point_id: str, subcubes: DataFrame
) -> DataFrame:
    """Shrink each point's search radius to the nearest site so far; drop subcubes outside it."""
    box_distance = _vector_norm_expr(
        "greatest(min_{a} - point.{a}, point.{a} - max_{a}, 0)"
    )
    site_distance = f"{_vector_norm_expr('one_{a} - point.{a}')} + {_TOLERANCE_KM}"
    return (
        search_cubes.join(subcubes, "cube")
        .withColumn("to_box", expr(box_distance))
        .filter("to_box <= reach")
        .withColumn(
            "reach",
            expr(f"min(least(reach, {site_distance})) OVER (PARTITION BY {point_id})"),
        )
        .filter("to_box <= reach")
        .selectExpr(point_id, *_SEARCH_COLUMNS, "part AS cube")
    )


def find_nearest_site(
    points: DataFrame, point_id: str, sites: DataFrame, site_id: str, radius_km: float
) -> DataFrame:
    """Return ``point_id``, ``site_id`` and ``distance_km`` of each point's nearest site in range.

    Both sides may be large, and the result is exact; ties go to the smaller site id. Sites are
    deduplicated by location, and dense cubes are subdivided iteratively, so a point is compared
    with the sites of only a few cubes, however many lie within its radius.
    """
    deduplicated = sites.groupBy("latitude", "longitude").agg(
        expr(f"min({site_id}) AS {site_id}")
    )
    unique_sites = checkpoint(_prepare_coordinates(deduplicated, "site"))
    # Shuffle the points before exploding them; all per-point steps then reuse that partitioning.
    partitioned = repartition_by_key(
        points.select(point_id, "latitude", "longitude"), point_id
    )
    search_cubes, side = _build_search_cubes(partitioned, radius_km)
    site_count, max_cube_sites = (
        _with_cube_id(unique_sites, side)
        .groupBy("cube")
        .count()
        .selectExpr("coalesce(sum(count), 0)", "coalesce(max(count), 0)")
        .first()
    )
    while max_cube_sites > MAX_SITES_PER_CUBE and side > _TOLERANCE_KM:
        subcubes, max_cube_sites = _subdivide_cubes(unique_sites, side)
        search_cubes = _prune_candidates(search_cubes, point_id, subcubes)
        side = side / SUBDIVISION_FACTOR
    pairs = search_cubes.join(
        broadcast_if_few_rows(_with_cube_id(unique_sites, side), site_count), "cube"
    )
    return keep_first(
        _filter_within_radius(pairs, radius_km), [point_id], ["distance_km", site_id]
    )
