"""Stages of the full refresh, their dependencies, and the completion markers used to resume."""

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from freshet.plans.floods.archive import ARCHIVE_FLOODS, extract_archive_floods
from freshet.plans.floods.events import EVENTS, merge_flood_events
from freshet.plans.floods.reports import REPORT_FLOODS, extract_report_floods
from freshet.plans.imagery.counts import IMAGE_FEATURES, update_image_features
from freshet.plans.imagery.metadata import IMAGE_METADATA, init_image_metadata
from freshet.plans.landuse.areas import SOCIOECONOMIC, update_areas
from freshet.plans.landuse.cleaning import PARCELS, repair_land_use
from freshet.plans.serving.dashboard import SERVING_TABLES, publish_serving_tables
from freshet.plans.training.features import FEATURE_TABLE, merge_features
from freshet.plans.training.table import TRAINING_TABLE, build_training_table
from freshet.plans.weather.features import WINDOW_FEATURES, update_window_features
from freshet.settings import DEFAULT_RUN_DATE
from freshet.sources import files
from freshet.sources.outputs import Output
from freshet.workspace import Job, Workspace

log = logging.getLogger(__name__)

INPUTS = (
    "flood_archive",
    "flood_reports",
    "gazetteer",
    "states",
    "weather",
    "land_use",
    "socioeconomic",
    "image_log",
)

# Upstream dependencies of each stage. All of them lead to the feature table, so an upstream failure
# leaves the feature and serving tables unchanged.
_STAGE_DEPENDENCIES = {
    "flood_events_merge": ("flood_archive_extract", "flood_reports_extract"),
    "landuse_area_update": ("landuse_clean_repair",),
    "training_table_build": ("flood_events_merge",),
    # Not a data dependency: waiting lets the window features use the cores that the training table
    # build leaves idle between passes, instead of delaying its start.
    "weather_window_features": ("flood_events_merge",),
    "training_feature_merge": (
        "training_table_build",
        "landuse_area_update",
        "image_metadata_init",
        "image_weekly_features",
        "weather_window_features",
    ),
    "serving_tables_publish": ("training_feature_merge",),
}


class Stage(NamedTuple):
    """A job, the outputs that downstream stages read, and a SQL filter for its row count."""

    name: str
    job: Job
    outputs: Sequence[Output]
    counted: str = "true"


def _build_stage_groups(run_date: date) -> list[list[Stage]]:
    """Return the stage groups in dependency order. Stages within a group are independent."""
    image_features_job = partial(
        update_image_features, run_date=run_date, retire_outdated=True
    )
    window_features_job = partial(
        update_window_features, run_date=run_date, retire_outdated=True
    )
    return [
        [
            Stage("flood_archive_extract", extract_archive_floods, [ARCHIVE_FLOODS]),
            Stage("flood_reports_extract", extract_report_floods, [REPORT_FLOODS]),
        ],
        [Stage("flood_events_merge", merge_flood_events, [EVENTS])],
        [
            Stage(
                "landuse_clean_repair", repair_land_use, [PARCELS], "status = 'kept'"
            ),
            Stage("image_metadata_init", init_image_metadata, [IMAGE_METADATA]),
            Stage("image_weekly_features", image_features_job, [IMAGE_FEATURES]),
            Stage("weather_window_features", window_features_job, [WINDOW_FEATURES]),
        ],
        [
            Stage("landuse_area_update", update_areas, [SOCIOECONOMIC]),
            Stage("training_table_build", build_training_table, [TRAINING_TABLE]),
        ],
        [Stage("training_feature_merge", merge_features, [FEATURE_TABLE])],
        [
            Stage(
                "serving_tables_publish",
                publish_serving_tables,
                list(SERVING_TABLES.values()),
            )
        ],
    ]


def _get_marker_path(ws: Workspace, stage: Stage, run_date: date) -> str:
    return f"{ws.output_dir}/_finished/{run_date.isoformat()}/{stage.name}"


def _is_finished(ws: Workspace, stage: Stage, run_date: date) -> bool:
    has_marker = files.exists(ws.spark, _get_marker_path(ws, stage, run_date))
    return has_marker and all(map(ws.is_current, stage.outputs))


def _run_stage(ws: Workspace, stage: Stage, run_date: date) -> None:
    log.info("Running %s", stage.name)
    stage.job(ws.spark, ws.input_dir, ws.output_dir)
    files.touch(ws.spark, _get_marker_path(ws, stage, run_date))


def _run_pending_stages(ws: Workspace, stages: Sequence[Stage], run_date: date) -> None:
    """Run unfinished stages concurrently, each as soon as its dependencies complete.

    Waits for all stages, then raises the first error in stage order, if any.
    """

    def run_when_ready(stage: Stage, dependencies: Sequence[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        if not _is_finished(ws, stage, run_date):
            _run_stage(ws, stage, run_date)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(stages)) as pool:
        for stage in stages:
            dependencies = [
                futures[name] for name in _STAGE_DEPENDENCIES.get(stage.name, ())
            ]
            thread_target = inheritable_thread_target(ws.spark)(run_when_ready)
            futures[stage.name] = pool.submit(thread_target, stage, dependencies)
    for future in futures.values():
        future.result()


def _count_stage_rows(ws: Workspace, stage: Stage) -> DataFrame:
    output_dfs = (
        ws.read(output).filter(stage.counted).selectExpr("1")
        for output in stage.outputs
    )
    rows = reduce(DataFrame.union, output_dfs)
    return rows.selectExpr(f"'{stage.name}' AS stage", "count(*) AS row_count")


def refresh_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stop_after: str = "serving_tables_publish",
) -> DataFrame:
    """Run all stages for ``run_date`` and return the stored row count of each.

    A stage gets a completion marker once all its writes finish. A rerun with the same output
    directory and date skips completed stages whose inputs are unchanged and reruns the others, so
    partial output is replaced. Any stage failure fails the run. The run stops after the group that
    contains ``stop_after``. Stages wait only for their own dependencies, so groups can overlap.

    Running on a populated directory invalidates windows and counts made stale by late data.
    """
    groups = _build_stage_groups(run_date)
    group_by_stage = {
        stage.name: index for index, group in enumerate(groups) for stage in group
    }
    if stop_after not in group_by_stage:
        raise ValueError(
            f"there is no stage {stop_after}; choose from {', '.join(group_by_stage)}"
        )
    stages = [
        stage for group in groups[: group_by_stage[stop_after] + 1] for stage in group
    ]
    ws = Workspace(spark, input_dir, output_dir)
    ws.check_tables(*INPUTS)
    _run_pending_stages(ws, stages, run_date)
    return reduce(DataFrame.union, (_count_stage_rows(ws, stage) for stage in stages))


def rehearse_restart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stop_after: str = "flood_events_merge",
) -> DataFrame:
    """Run a full refresh with one planned stop, to verify that it can resume in these directories."""
    output_dir = Workspace(spark, input_dir, output_dir).output_dir
    refresh_all(spark, input_dir, output_dir, run_date, stop_after)
    return refresh_all(spark, input_dir, output_dir, run_date)
