"""Flood jobs: geocode, classify and merge two catalogues, then enrich and cluster their events."""

from freshet.plans.floods.archive import (
    clean_located_floods,
    extract_archive_floods,
    inspect_archive,
    locate_archive_floods,
    trace_archive_filters,
)
from freshet.plans.floods.clusters import cluster_events
from freshet.plans.floods.context import (
    attach_daily_weather,
    compare_source_ranges,
    find_event_imagery,
    measure_antecedent_rain,
    summarise_state_months,
)
from freshet.plans.floods.events import (
    count_events,
    match_catalogues,
    merge_flood_events,
)
from freshet.plans.floods.places import audit_admin_codes, locate_places
from freshet.plans.floods.reports import (
    estimate_flooded_places,
    extract_report_floods,
    geocode_reports,
    merge_reports_into_episodes,
    trace_report_filters,
)

__all__ = [
    "attach_daily_weather",
    "audit_admin_codes",
    "clean_located_floods",
    "cluster_events",
    "compare_source_ranges",
    "count_events",
    "estimate_flooded_places",
    "extract_archive_floods",
    "extract_report_floods",
    "find_event_imagery",
    "geocode_reports",
    "inspect_archive",
    "locate_archive_floods",
    "locate_places",
    "match_catalogues",
    "measure_antecedent_rain",
    "merge_flood_events",
    "merge_reports_into_episodes",
    "summarise_state_months",
    "trace_archive_filters",
    "trace_report_filters",
]
