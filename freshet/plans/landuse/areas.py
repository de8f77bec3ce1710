"""Compute land-use area in square metres: by parcel, by state and type, and near past floods."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.projections import utm_zone
from freshet.functions.text import column_label
from freshet.functions.utm import utm_area
from freshet.operators.keys import require_unique, update_matching
from freshet.operators.proximity import find_nearest_site
from freshet.operators.reshape import pivot_sums
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.plans.floods.archive import IN_COUNTRY
from freshet.plans.landuse.cleaning import (
    load_parcels_by_status,
    load_or_build_parcels,
    recover_invalid_parcels,
)
from freshet.plans.landuse.topology import filter_valid_topology
from freshet.plans.states import with_containing_states
from freshet.reporting import ObservedMetrics
from freshet.sources.keyed import KeyedTable
from freshet.sources.schemas import INPUT_TABLES
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

EXPOSURE_RADIUS_KM = 1.0

STATE_LANDUSE_KEY = ["state_label", "landuse"]

SOCIOECONOMIC = KeyedTable(
    "landuse/socioeconomic",
    INPUT_TABLES["socioeconomic"],
    keys=("state_name", "landuse_type"),
)

# Pivoted column names are this prefix plus the land-use type label, e.g. area_salt_pond.
AREA_PREFIX = "area_"
LANDUSE_TYPES = (
    "cemetery",
    "commercial",
    "construction",
    "farmland",
    "fish_farm",
    "forest",
    "grass",
    "industrial",
    "landfill",
    "meadow",
    "orchard",
    "quarry",
    "reservoir",
    "residential",
    "retail",
    "salt_pond",
    "village_green",
    "vineyard",
)

_CENTRE_EXPRS = (
    "(min_lon + max_lon) / 2 AS longitude",
    "(min_lat + max_lat) / 2 AS latitude",
)


def with_area(parcels: DataFrame) -> DataFrame:
    """Add ``area_sqm``, measured in the ``utm_zone`` at the centre of the state's parcel extent."""
    zones = parcels.groupBy("state_label").agg(
        expr(f"{utm_zone('(min(min_lon) + max(max_lon)) / 2')} AS utm_zone")
    )
    return parcels.join(broadcast_if_few_rows(zones), "state_label").withColumn(
        "area_sqm", utm_area("geom", "utm_zone")
    )


def aggregate_areas_by_type(parcels: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute the parcel count, total area and any ``extra_aggs`` per state and land-use type."""
    agg_exprs = ("count(*) AS feature_count", "sum(area_sqm) AS area_sqm", *extra_aggs)
    classified_parcels = with_area(parcels).filter("landuse IS NOT NULL")
    return classified_parcels.groupBy(*STATE_LANDUSE_KEY).agg(*map(expr, agg_exprs))


def with_parcel_join_keys(socioeconomic: DataFrame) -> DataFrame:
    """Add the ``state_label`` and ``landuse`` join keys used to match rows to parcels."""
    return socioeconomic.selectExpr(
        "*", "lower(state_name) AS state_label", "landuse_type AS landuse"
    )


def with_measured_areas(socioeconomic: DataFrame, totals: DataFrame) -> DataFrame:
    """Update ``area_sqm`` for the rows whose state and land-use type have a match in ``totals``."""
    updated = update_matching(
        with_parcel_join_keys(socioeconomic), totals, STATE_LANDUSE_KEY, "area_sqm"
    )
    return updated.select(*SOCIOECONOMIC.columns)


def load_current_areas(ws: Workspace) -> DataFrame:
    """Load the stored socioeconomic table, falling back to the input if it is stale or missing."""
    if ws.predates(SOCIOECONOMIC, "socioeconomic") or not ws.has(SOCIOECONOMIC):
        return ws.table("socioeconomic")
    return ws.read(SOCIOECONOMIC)


def build_area_pivot_input(socioeconomic: DataFrame) -> DataFrame:
    """Return areas keyed by lower-cased ``location`` and type ``label``, raising on duplicates."""
    pivot_input = socioeconomic.selectExpr(
        "lower(state_name) AS location",
        f"{column_label('landuse_type')} AS label",
        "area_sqm",
    )
    require_unique(pivot_input, ["location", "label"], "land-use areas")
    return pivot_input


def measure_parcels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the area of each valid parcel in square metres, in the UTM zone of its state."""
    parcels = load_parcels_by_status(Workspace(spark, input_dir, output_dir))
    return with_area(parcels).select(
        "feature_id", "state_label", "landuse", "utm_zone", "area_sqm"
    )


def total_areas(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum parcel area by state and type, including pairs missing from the socioeconomic table."""
    return aggregate_areas_by_type(
        load_parcels_by_status(Workspace(spark, input_dir, output_dir))
    )


def update_areas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rescue: bool = False,
    screen_rings: bool = False,
) -> DataFrame:
    """Update the stored socioeconomic table with measured areas in a single write.

    Rows without parcels keep their estimate, and no rows are inserted. With ``rescue``,
    self-intersecting parcels are repaired and included. With ``screen_rings``, parcels that
    ``check_topology`` would reject are excluded, since a misplaced hole or overlapping parts make
    their area incorrect.
    """
    ws = Workspace(
        spark, input_dir, output_dir, rescue=rescue, screen_rings=screen_rings
    )
    parcels = (
        recover_invalid_parcels(load_or_build_parcels(ws))
        if rescue
        else load_parcels_by_status(ws)
    )
    if screen_rings:
        valid_parcels = filter_valid_topology(parcels.filter("status = 'kept'"))
        parcels = valid_parcels.unionByName(parcels.filter("status = 'rebuilt'"))
    mapped_states = parcels.select("state_label").distinct()
    observed = ObservedMetrics(
        with_measured_areas(
            load_current_areas(ws), aggregate_areas_by_type(parcels)
        ).join(mapped_states, expr("lower(state_name) = state_label"), "left"),
        unmapped="sort_array(collect_set(IF(state_label IS NULL, state_name, NULL)))",
    )
    written = ws.write(SOCIOECONOMIC, observed.rows)
    if unmapped_states := observed.values()["unmapped"]:
        log.warning(
            "States without parcels keep their estimates: %s",
            ", ".join(unmapped_states),
        )
    return written


def pivot_areas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    types: Sequence[str] = LANDUSE_TYPES,
) -> DataFrame:
    """Pivot the updated areas to one row per state and one column per type in ``types``."""
    (areas,) = Workspace(spark, input_dir, output_dir).need(
        {SOCIOECONOMIC: update_areas}
    )
    labels = [name.lower().replace(" ", "_") for name in types]
    return pivot_sums(
        build_area_pivot_input(areas),
        "location",
        "label",
        "area_sqm",
        labels,
        AREA_PREFIX,
    )


def measure_flood_exposure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate total and flood-exposed parcel counts and areas by state and land-use type.

    A parcel is exposed if its centre is within ``EXPOSURE_RADIUS_KM`` of a past flood.
    """
    ws = Workspace(spark, input_dir, output_dir)
    parcels = load_parcels_by_status(ws)
    floods = (
        ws.table("flood_archive")
        .filter(IN_COUNTRY)
        .selectExpr("archive_id", "lat AS latitude", "lon AS longitude")
    )
    centres = parcels.selectExpr("feature_id", *_CENTRE_EXPRS)
    exposed = find_nearest_site(
        centres, "feature_id", floods, "archive_id", EXPOSURE_RADIUS_KM
    )
    return (
        with_area(parcels)
        .filter("landuse IS NOT NULL")
        .join(exposed, "feature_id", "left")
        .groupBy("state_label", "landuse")
        .agg(
            expr("count(*) AS feature_count"),
            expr("sum(area_sqm) AS area_sqm"),
            expr("count(archive_id) AS exposed_count"),
            expr("sum(IF(archive_id IS NULL, 0, area_sqm)) AS exposed_area_sqm"),
        )
    )


def find_misfiled_parcels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return parcels whose centre lies outside their labelled state, with the actual state."""
    ws = Workspace(spark, input_dir, output_dir)
    centres = load_parcels_by_status(ws).selectExpr(
        "feature_id", "state_label", *_CENTRE_EXPRS
    )
    return (
        with_containing_states(centres, "longitude", "latitude", ws.table("states"))
        .filter("NOT exists(holders, name -> lower(name) = lower(state_label))")
        .selectExpr(
            "feature_id",
            "state_label",
            "longitude AS centre_lon",
            "latitude AS centre_lat",
            "coalesce(get(holders, 0), 'Unknown') AS actual_state",
        )
    )
