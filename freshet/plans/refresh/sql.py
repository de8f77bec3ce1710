"""DuckDB reference query that computes the full refresh's result from the input tables."""

from freshet.plans.floods.sql import ARCHIVE_FLOODS, EVENTS, REPORT_FLOODS
from freshet.plans.imagery.sql import IMAGE_METADATA, WEEKLY_FEATURES
from freshet.plans.landuse.sql import REPAIRED_PARCELS, UPDATED_AREAS
from freshet.plans.serving.sql import SERVING_MEASURES
from freshet.plans.training.sql import FEATURE_ROWS, TRAINING_ROWS
from freshet.plans.weather.sql import WINDOW_FEATURES

_STAGE_QUERIES = {
    "flood_archive_extract": ARCHIVE_FLOODS,
    "flood_reports_extract": REPORT_FLOODS,
    "flood_events_merge": EVENTS,
    "landuse_clean_repair": f"SELECT * FROM ({REPAIRED_PARCELS}) WHERE status = 'kept'",
    "image_metadata_init": IMAGE_METADATA,
    "image_weekly_features": WEEKLY_FEATURES,
    "weather_window_features": WINDOW_FEATURES,
    "landuse_area_update": UPDATED_AREAS,
    "training_table_build": TRAINING_ROWS,
    "training_feature_merge": FEATURE_ROWS,
    "serving_tables_publish": f"SELECT DISTINCT table_name, place, item FROM ({SERVING_MEASURES})",
}

STAGE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM ({query})"
    for stage, query in _STAGE_QUERIES.items()
)
