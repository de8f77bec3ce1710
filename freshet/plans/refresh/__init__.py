"""Resumable end-to-end pipeline from the inputs to the feature and serving tables."""

from freshet.plans.refresh.changes import refresh_and_compare
from freshet.plans.refresh.collected import refresh_collected
from freshet.plans.refresh.stages import refresh_all, rehearse_restart
from freshet.plans.refresh.upkeep import list_outdated_outputs, list_superseded_folders

__all__ = [
    "list_outdated_outputs",
    "list_superseded_folders",
    "refresh_all",
    "refresh_and_compare",
    "refresh_collected",
    "rehearse_restart",
]
