"""Ingest a provider's raw files (one or more per state) and update land-use areas in one job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.plans.landuse.areas import (
    SOCIOECONOMIC,
    STATE_LANDUSE_KEY,
    aggregate_areas_by_type,
    load_current_areas,
    with_measured_areas,
    with_parcel_join_keys,
)
from freshet.plans.landuse.cleaning import (
    PARCELS,
    REPAIRED_LAYERS,
    repair_parcels,
    recover_invalid_parcels,
)
from freshet.session import checkpoint
from freshet.sources.geojson import read_parcels
from freshet.sources.outputs import CsvFiles, GeoJsonLayers, ParquetTable
from freshet.sources.schemas import INPUT_TABLES
from freshet.sources.tables import require_table_path
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

STATE_FILE_PARCELS = ParquetTable(
    "landuse/filed_parcels", {**PARCELS.columns, "source_id": "string"}
)
USABLE_LAYERS = GeoJsonLayers(
    "landuse/usable", {**REPAIRED_LAYERS.columns, "feature_id": "string"}
)
USABLE_COUNTS = CsvFiles(
    "landuse/usable_counts",
    {
        "state_label": "string",
        "removed_count": "bigint",
        "kept_count": "bigint",
        "rescued_count": "bigint",
    },
)

_RECOVERED_COUNT_EXPR = "count_if(status = 'rebuilt') AS rescued_count"


def _summarize_state_counts(parcels: DataFrame, usable: DataFrame) -> DataFrame:
    usable_counts = usable.groupBy("state_label").agg(
        expr("count_if(status = 'kept') AS kept_count"), expr(_RECOVERED_COUNT_EXPR)
    )
    counts = (
        parcels.groupBy("state_label")
        .count()
        .join(usable_counts, "state_label", "left")
        .fillna(0)
    )
    return counts.selectExpr("*", "count - kept_count - rescued_count AS removed_count")


def refresh_areas_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, rescue and measure the files in ``land_use.geojson``, and update the stored areas.

    A file named ``<state>_landuse.geojson`` gives its features their state, and its ``crs`` their
    coordinate system. The kept and rescued parcels are written by state under the provider's ids.
    Returns each socioeconomic row with the number of parcels behind its area.
    """
    ws = Workspace(spark, input_dir, output_dir, rescue=True)
    ws.watch("land_use")
    path = require_table_path(spark, input_dir, "land_use", "geojson", "geojsonl")
    features = read_parcels(
        spark, path, {**INPUT_TABLES["land_use"], "source_id": "string"}
    )
    parcels = ws.write(STATE_FILE_PARCELS, repair_parcels(features, "source_id"))
    usable = recover_invalid_parcels(parcels)
    totals = checkpoint(aggregate_areas_by_type(usable, _RECOVERED_COUNT_EXPR))
    ws.write_all(
        {
            USABLE_LAYERS: usable.withColumn("feature_id", expr("source_id")),
            USABLE_COUNTS: _summarize_state_counts(parcels, usable),
            SOCIOECONOMIC: with_measured_areas(load_current_areas(ws), totals),
        }
    )
    log.info(
        "Counts of removed, kept and rescued parcels are in %s", ws.path(USABLE_COUNTS)
    )
    areas = with_parcel_join_keys(ws.read(SOCIOECONOMIC))
    unmatched = areas.join(ws.read(USABLE_COUNTS), "state_label", "left_anti")
    if missing_states := unmatched.selectExpr(
        "sort_array(collect_set(state_name))"
    ).first()[0]:
        log.warning(
            "States without a file keep their estimates: %s", ", ".join(missing_states)
        )
    count_columns = ["feature_count", "rescued_count"]
    return (
        areas.join(totals.drop("area_sqm"), STATE_LANDUSE_KEY, "left")
        .select("state_name", "landuse_type", *count_columns, "area_sqm")
        .fillna(0, count_columns)
    )
