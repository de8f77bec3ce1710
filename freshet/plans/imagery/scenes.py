"""Match radar scenes from the provider's catalogue to the bounding boxes around state capitals."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.geometry import Box
from freshet.functions.times import MILLIS_PER_DAY, millis_to_week_start
from freshet.operators.spatial import join_overlapping_boxes
from freshet.plans.states import select_monitored_states
from freshet.reporting import checkpoint_with_tally
from freshet.sources.outputs import CsvFiles
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Interferometric wide swath, the acquisition mode used over land.
INSTRUMENT_MODE = "IW"
LOOKBACK_DAYS = 7

FIRST_SCENES = CsvFiles(
    "imagery/first_scenes",
    {"region": "string", "image_id": "string", "time_start": "bigint"},
)

FIRST_SCENE_EXPR = "min(struct(time_start, image_id))"
_FIRST_SCENE_COLUMNS = (
    f"{FIRST_SCENE_EXPR}.image_id AS image_id",
    "min(time_start) AS time_start",
)


def find_covering_scenes(catalogue: DataFrame, states: DataFrame) -> DataFrame:
    """Join wide-swath scenes to each monitored ``state_name`` and ``region`` they intersect."""
    scenes = catalogue.filter(f"instrument_mode = '{INSTRUMENT_MODE}'")
    regions = select_monitored_states(
        states, "state_name", "capital AS region", *Box._fields
    )
    return join_overlapping_boxes(scenes, regions)


def find_distinct_scenes(catalogue: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate the result of ``find_covering_scenes``, so only matching scenes are shuffled."""
    covering_scenes = find_covering_scenes(catalogue, states)
    return covering_scenes.select(
        "state_name", "region", "image_id", "time_start"
    ).distinct()


def find_first_scenes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2025, 6, 9),
) -> DataFrame:
    """Write the scenes to fetch: each region's earliest in the week before ``run_date``.

    If no region has a scene, any existing output is left unchanged.
    """
    ws = Workspace(spark, input_dir, output_dir)
    end_millis = (run_date - date(1970, 1, 1)).days * MILLIS_PER_DAY
    recent_scenes = ws.table("image_catalogue").filter(
        f"time_start >= {end_millis - LOOKBACK_DAYS * MILLIS_PER_DAY} AND time_start < {end_millis}"
    )
    first_scenes = (
        find_covering_scenes(recent_scenes, ws.table("states"))
        .groupBy("region")
        .agg(*map(expr, _FIRST_SCENE_COLUMNS))
    )
    regions, metrics = checkpoint_with_tally(
        select_monitored_states(ws.table("states"), "capital AS region").join(
            first_scenes, "region", "left"
        ),
        covered="count(image_id)",
        uncovered="sort_array(collect_set(IF(image_id IS NULL, region, NULL)))",
    )
    scenes = regions.filter("image_id IS NOT NULL")
    if metrics["uncovered"]:
        log.warning("Regions without a scene: %s", ", ".join(metrics["uncovered"]))
    return ws.write(FIRST_SCENES, scenes) if metrics["covered"] else scenes


def backfill_weekly_scenes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest scene and the scene count for each region and calendar week."""
    ws = Workspace(spark, input_dir)
    return (
        find_distinct_scenes(ws.table("image_catalogue"), ws.table("states"))
        .groupBy(
            "region", expr(f"{millis_to_week_start('time_start')} AS week_start_date")
        )
        .agg(expr("count(*) AS scene_count"), *map(expr, _FIRST_SCENE_COLUMNS))
    )
