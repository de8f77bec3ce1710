"""Check parcels for topology errors between rings, which would make their areas incorrect."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.geometry import ring_count
from freshet.functions.topology import ring_fault
from freshet.plans.landuse.cleaning import (
    REPAIRED_COUNTS,
    REPAIRED_LAYERS,
    count_parcels_by_state,
    load_parcels_by_status,
)
from freshet.reporting import checkpoint_with_tally
from freshet.sources.outputs import CsvFiles, GeoJsonLayers, ParquetTable
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

TOPOLOGY_RESULTS = ParquetTable(
    "landuse/topology", {**REPAIRED_LAYERS.columns, "status": "string"}
)
TOPOLOGY_ERRORS = ParquetTable("landuse/topology_faults", TOPOLOGY_RESULTS.columns)
VALID_LAYERS = GeoJsonLayers("landuse/topology_valid", REPAIRED_LAYERS.columns)
VALID_COUNTS = CsvFiles("landuse/topology_counts", REPAIRED_COUNTS.columns)


def with_topology_status(parcels: DataFrame) -> DataFrame:
    """Set the ``status`` of repaired parcels to the result of ``ring_fault``, without a shuffle.

    Single-ring geometries can't have these errors, so most geometries never leave the JVM.
    """
    multi_ring_geom = expr(f"IF({ring_count('geom')} > 1, geom, NULL)")
    return parcels.withColumn("status", ring_fault(multi_ring_geom))


def filter_valid_topology(parcels: DataFrame) -> DataFrame:
    """Checkpoint repaired parcels with their topology status and return the valid ones."""
    checked, metrics = checkpoint_with_tally(
        with_topology_status(parcels), faulty="count_if(status != 'valid')"
    )
    if metrics["faulty"]:
        log.warning(
            "Parcels left out for faults between their rings: %d", metrics["faulty"]
        )
    return checked.filter("status = 'valid'")


def validate_topology(
    ws: Workspace, parcels: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write repaired parcels with valid topology by state, quarantine the rest, and count both.

    Returns each parcel's ``status``. ``extra_columns`` are passed through unchanged.
    """
    extra_schema = dict(parcels.select(*extra_columns).dtypes)
    results_output, errors_output, valid_output = (
        type(output)(output.name, {**output.columns, **extra_schema})
        for output in (TOPOLOGY_RESULTS, TOPOLOGY_ERRORS, VALID_LAYERS)
    )
    checked = ws.write(results_output, with_topology_status(parcels))
    ws.write_all(
        {
            valid_output: checked.filter("status = 'valid'"),
            errors_output: checked.filter("status != 'valid'"),
            VALID_COUNTS: count_parcels_by_state(checked, kept="valid"),
        }
    )
    log.info("Counts of kept and removed parcels are in %s", ws.path(VALID_COUNTS))
    return checked.select("feature_id", *extra_columns, "state_label", "status")


def check_topology(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine repaired parcels with a hole outside its shell, overlapping parts or similar."""
    ws = Workspace(spark, input_dir, output_dir)
    return validate_topology(ws, load_parcels_by_status(ws))
