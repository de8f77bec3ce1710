"""Radar imagery jobs: scene coverage by region and weekly counts of fetched images."""

from freshet.plans.imagery.counts import (
    count_shared_coverage,
    pivot_image_counts,
    update_image_features,
)
from freshet.plans.imagery.metadata import (
    init_image_metadata,
    screen_image_log,
    verify_metadata_init,
)
from freshet.plans.imagery.scenes import backfill_weekly_scenes, find_first_scenes

__all__ = [
    "backfill_weekly_scenes",
    "count_shared_coverage",
    "find_first_scenes",
    "init_image_metadata",
    "pivot_image_counts",
    "screen_image_log",
    "update_image_features",
    "verify_metadata_init",
]
