"""Land-use jobs: cleaning mapped parcels and measuring their area."""

from freshet.plans.landuse.areas import (
    find_misfiled_parcels,
    measure_flood_exposure,
    measure_parcels,
    pivot_areas,
    total_areas,
    update_areas,
)
from freshet.plans.landuse.cleaning import (
    export_map_documents,
    export_map_layers,
    repair_land_use,
    screen_land_use,
    select_parcels_in_box,
    untangle_invalid_parcels,
)
from freshet.plans.landuse.state_files import refresh_areas_from_files
from freshet.plans.landuse.topology import check_topology

__all__ = [
    "check_topology",
    "export_map_documents",
    "export_map_layers",
    "find_misfiled_parcels",
    "measure_flood_exposure",
    "measure_parcels",
    "pivot_areas",
    "refresh_areas_from_files",
    "repair_land_use",
    "screen_land_use",
    "select_parcels_in_box",
    "total_areas",
    "untangle_invalid_parcels",
    "update_areas",
]
