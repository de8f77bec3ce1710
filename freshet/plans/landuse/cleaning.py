"""Validate and repair land-use parcels. Checks are row-level, so they need no shuffle."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions import geometry
from freshet.functions.expressions import literal, evaluate_once
from freshet.functions.geometry import GEOMETRY, Box
from freshet.functions.outlines import rings_are_simple
from freshet.functions.projections import to_wgs84
from freshet.operators.sizing import spread
from freshet.operators.untangle import rebuild_even_odd
from freshet.session import checkpoint
from freshet.sources.outputs import (
    CsvFiles,
    GeoJsonDocuments,
    GeoJsonLayers,
    Output,
    ParquetTable,
)
from freshet.sources.schemas import BOX_COLUMNS, INPUT_TABLES
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Bounding box of Lagos State. Parcels labeled Lagos that fall outside it are outliers.
LAGOS_BOX = Box(min_lon=3.0, min_lat=6.0, max_lon=3.6, max_lat=6.8)

_LAYER_COLUMNS = {
    "feature_id": "bigint",
    "state_label": "string",
    "landuse": "string",
    "geom": GEOMETRY,
}
_COUNT_COLUMNS = {
    "state_label": "string",
    "feature_count": "bigint",
    "kept_count": "bigint",
    "removed_count": "bigint",
}
QUARANTINED_PARCELS = ParquetTable(
    "landuse/set_aside", {**_LAYER_COLUMNS, "given_srid": "int", "status": "string"}
)
PARCELS = ParquetTable(
    "landuse/parcels",
    {**QUARANTINED_PARCELS.columns, "vertex_count": "int", **BOX_COLUMNS},
)
REPAIRED_LAYERS = GeoJsonLayers("landuse/repaired", _LAYER_COLUMNS)
REPAIRED_COUNTS = CsvFiles("landuse/repaired_counts", _COUNT_COLUMNS)
VALIDATED_PARCELS = ParquetTable(
    "landuse/screened_parcels",
    {**INPUT_TABLES["land_use"], "status": "string", "vertex_count": "int"},
)
VALIDATED_LAYERS = GeoJsonLayers("landuse/screened", INPUT_TABLES["land_use"])
VALIDATED_COUNTS = CsvFiles(
    "landuse/screened_counts", {**_COUNT_COLUMNS, "written_count": "bigint"}
)
SELECTED_LAYERS = GeoJsonLayers("landuse/selected", _LAYER_COLUMNS)
REBUILT_SHAPES = ParquetTable("landuse/rebuilt", _LAYER_COLUMNS)
PUBLISHED_LAYERS = GeoJsonLayers("serving/map_layers", _LAYER_COLUMNS)
PUBLISHED_DOCUMENTS = GeoJsonDocuments("serving/map_documents", _LAYER_COLUMNS)


def _with_ring_validity(parcels: DataFrame, geom_expr: str) -> DataFrame:
    """Add the normalized geometry as ``tidy`` and a ring validity flag as ``sound``."""
    is_valid = rings_are_simple("tidy") & expr(geometry.rings_are_complete("tidy"))
    normalized = parcels.selectExpr(
        "*", f"{evaluate_once(geometry.normalize_rings(geom_expr))} AS tidy"
    )
    return normalized.withColumn("sound", is_valid).withColumn(
        "sound", expr(evaluate_once("sound"))
    )


def validate_parcels(land_use: DataFrame) -> DataFrame:
    """Add a ``status`` ('empty', 'invalid' or 'kept') and vertex count without changing geometry."""
    return _with_ring_validity(land_use, "geom").selectExpr(
        "* EXCEPT (tidy, sound)",
        f"CASE WHEN {geometry.vertex_count('geom')} = 0 THEN 'empty'"
        f" WHEN sound AND {geometry.rings_are_closed('geom')} THEN 'kept'"
        " ELSE 'invalid' END AS status",
        f"{geometry.vertex_count('geom')} AS vertex_count",
    )


def repair_parcels(land_use: DataFrame, *extra_columns: str) -> DataFrame:
    """Reproject parcels to WGS 84, normalize their rings, and add bounds and a ``status``.

    The status describes the repaired geometry. ``extra_columns`` are passed through unchanged.
    """
    return _with_ring_validity(land_use, to_wgs84("geom", "srid")).selectExpr(
        "feature_id",
        "state_label",
        "landuse",
        *extra_columns,
        "coalesce(tidy, geom) AS geom",
        "srid AS given_srid",
        f"CASE WHEN {geometry.vertex_count('geom')} = 0 THEN 'empty'"
        " WHEN tidy IS NULL THEN 'bad_srid' WHEN sound THEN 'kept' ELSE 'invalid' END AS status",
        f"{geometry.vertex_count('tidy')} AS vertex_count",
        *geometry.bounds("tidy"),
    )


def recover_invalid_parcels(repaired: DataFrame) -> DataFrame:
    """Return the valid parcels plus the invalid ones that can be rebuilt with a nonzero area.

    Recovered parcels get the status 'rebuilt'. ``repaired`` should already be materialized.
    """
    invalid = repaired.filter("status = 'invalid'")
    rebuilt = rebuild_even_odd(invalid, "feature_id").selectExpr(
        "*",
        "'rebuilt' AS status",
        f"{geometry.vertex_count('geom')} AS vertex_count",
        *geometry.bounds("geom"),
    )
    recovered = invalid.drop(*rebuilt.columns[1:]).join(rebuilt, "feature_id")
    return repaired.filter("status = 'kept'").unionByName(checkpoint(recovered))


def _write_repaired_parcels(ws: Workspace) -> DataFrame:
    return ws.write(PARCELS, repair_parcels(spread(ws.table("land_use"))))


def load_or_build_parcels(ws: Workspace) -> DataFrame:
    """Load all repaired parcels, building the table first if it is missing or stale."""
    return ws.read(PARCELS) if ws.is_current(PARCELS) else _write_repaired_parcels(ws)


def load_parcels_by_status(ws: Workspace, status: str = "kept") -> DataFrame:
    """Return the result of ``load_or_build_parcels`` filtered by ``status``."""
    return load_or_build_parcels(ws).filter(f"status = {literal(status)}")


def load_valid_state_parcels(ws: Workspace, state: str) -> DataFrame:
    """Repair only the parcels labeled with ``state`` and return the valid ones."""
    state_parcels = ws.table("land_use").filter(
        f"state_label = {literal(state.lower())}"
    )
    return repair_parcels(spread(state_parcels)).filter("status = 'kept'")


def count_parcels_by_state(parcels: DataFrame, kept: str = "kept") -> DataFrame:
    """Count total, kept and removed parcels per state. ``kept`` is the status counted as kept."""
    return parcels.groupBy("state_label").agg(
        expr("count(*) AS feature_count"),
        expr(f"count_if(status = {literal(kept)}) AS kept_count"),
        expr(f"count_if(status != {literal(kept)}) AS removed_count"),
    )


def screen_land_use(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parcels that are valid without repair, and reconcile row counts per state."""
    ws = Workspace(spark, input_dir, output_dir)
    parcels = ws.write(
        VALIDATED_PARCELS, validate_parcels(spread(ws.table("land_use")))
    )
    written_counts = (
        ws.write(VALIDATED_LAYERS, parcels.filter("status = 'kept'"))
        .groupBy("state_label")
        .agg(expr("count(*) AS written_count"))
    )
    counts = (
        count_parcels_by_state(parcels)
        .join(written_counts, "state_label", "full")
        .fillna(0)
    )
    mismatch = (
        ws.write(VALIDATED_COUNTS, counts).filter("written_count != kept_count").first()
    )
    if mismatch is not None:
        raise RuntimeError(f"the written parcels don't match the kept ones: {mismatch}")
    log.info(
        "Parcel counts before and after screening are in %s", ws.path(VALIDATED_COUNTS)
    )
    return parcels.select("feature_id", "state_label", "status", "vertex_count")


def repair_land_use(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject and repair parcels, write the valid ones, and quarantine the rest."""
    ws = Workspace(spark, input_dir, output_dir)
    parcels = _write_repaired_parcels(ws)
    ws.write_all(
        {
            REPAIRED_LAYERS: parcels.filter("status = 'kept'"),
            QUARANTINED_PARCELS: parcels.filter("status != 'kept'"),
            REPAIRED_COUNTS: count_parcels_by_state(parcels),
        }
    )
    log.info("Counts of kept and removed parcels are in %s", ws.path(REPAIRED_COUNTS))
    metric_columns = ("vertex_count", *BOX_COLUMNS)
    return parcels.selectExpr(
        "feature_id",
        "state_label",
        "status",
        *(f"IF(status = 'kept', {name}, NULL) AS {name}" for name in metric_columns),
    )


def select_parcels_in_box(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state: str = "lagos",
    box: Sequence[float] = LAGOS_BOX,
) -> DataFrame:
    """Write a state's valid parcels that intersect a bounding box (west, south, east, north)."""
    ws = Workspace(spark, input_dir, output_dir)
    selected = checkpoint(
        load_valid_state_parcels(ws, state).filter(
            geometry.intersects_box("geom", Box(*box))
        )
    )
    if selected.isEmpty():
        log.error("No parcel of %s meets %s; nothing was written", state, Box(*box))
    else:
        ws.write(SELECTED_LAYERS, selected)
    return selected.select("feature_id", "landuse", "vertex_count")


def untangle_invalid_parcels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild self-intersecting parcels as valid geometries so that their area isn't lost."""
    ws = Workspace(spark, input_dir, output_dir)
    invalid = load_parcels_by_status(ws, "invalid").select(*_LAYER_COLUMNS)
    rebuilt = ws.write(
        REBUILT_SHAPES,
        invalid.drop("geom").join(
            rebuild_even_odd(invalid, "feature_id"), "feature_id"
        ),
    )
    return (
        invalid.select("feature_id")
        .join(rebuilt, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "IF(geom IS NULL, 'collapsed', 'rebuilt') AS status",
            f"coalesce({geometry.planar_area('geom')}, 0) AS area_sq_deg",
            *geometry.bounds("geom"),
            f"{geometry.polygon_count('geom')} AS polygon_count",
        )
    )


def _publish_parcels(ws: Workspace, output: Output) -> DataFrame:
    """Write valid parcels in the winding order map renderers expect, and summarize the output.

    The summary is read back from the written files. It includes the first ring's second vertex,
    which shows the winding order.
    """
    oriented = load_parcels_by_status(ws).withColumn(
        "geom", expr(geometry.orient_rings("geom"))
    )
    return ws.write(output, oriented).selectExpr(
        "feature_id",
        "state_label",
        "landuse",
        "geometry_type",
        f"{geometry.ring_count('geom')} AS ring_count",
        f"{geometry.vertex_count('geom')} AS vertex_count",
        "geom[0][0][1].x AS second_lon",
        "geom[0][0][1].y AS second_lat",
    )


def export_map_layers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the valid parcels as GeoJSON features partitioned by state, for tile builders."""
    return _publish_parcels(Workspace(spark, input_dir, output_dir), PUBLISHED_LAYERS)


def export_map_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the valid parcels as size-limited FeatureCollections for a web map to fetch."""
    return _publish_parcels(
        Workspace(spark, input_dir, output_dir), PUBLISHED_DOCUMENTS
    )
