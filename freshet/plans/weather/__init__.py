"""Weather: ingestion of readings from four sources, and feature engineering."""

from freshet.plans.weather.daily import summarise_days
from freshet.plans.weather.features import (
    average_city_features,
    rebuild_window_features,
    refresh_recent_windows,
    update_window_features,
)
from freshet.plans.weather.grid import (
    average_state_rainfall,
    collect_grid_series,
    compare_grid_with_observed,
    link_places_to_grid,
)
from freshet.plans.weather.observations import (
    deduplicate_readings,
    fill_and_scale_readings,
    load_observations,
    store_collected_readings,
    window_collected_weather,
)
from freshet.plans.weather.polls import (
    append_polls,
    backfill_poll_log,
    collect_snapshot,
    report_poll_outcomes,
)
from freshet.plans.weather.quality import (
    count_missing_values,
    find_window_gaps,
    profile_measures,
    reconcile_windows,
)
from freshet.plans.weather.stations import (
    assign_stations,
    collect_station_history,
    link_places_to_stations,
    list_nearest_stations,
)

__all__ = [
    "append_polls",
    "assign_stations",
    "average_city_features",
    "average_state_rainfall",
    "backfill_poll_log",
    "collect_grid_series",
    "collect_snapshot",
    "collect_station_history",
    "compare_grid_with_observed",
    "count_missing_values",
    "deduplicate_readings",
    "fill_and_scale_readings",
    "find_window_gaps",
    "link_places_to_grid",
    "link_places_to_stations",
    "list_nearest_stations",
    "load_observations",
    "profile_measures",
    "rebuild_window_features",
    "reconcile_windows",
    "refresh_recent_windows",
    "report_poll_outcomes",
    "store_collected_readings",
    "summarise_days",
    "update_window_features",
    "window_collected_weather",
]
