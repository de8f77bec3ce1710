"""Find superseded table versions and stale outputs left by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from freshet.origins import list_tracked_outputs
from freshet.plans.training.features import FEATURE_SOURCES
from freshet.streaming.flood_events import LIVE_EVENTS
from freshet.streaming.image_counts import COUNTED_IMAGES, RUNNING_COUNTS
from freshet.streaming.polls import (
    HOURLY_DEDUPLICATOR,
    HOURLY_CONDITIONS,
    INGESTION_DEDUPLICATOR,
)
from freshet.streaming.window_features import CITY_SPANS, DAILY_TOTALS
from freshet.workspace import Workspace

VERSIONED_TABLES = (
    *FEATURE_SOURCES,
    HOURLY_DEDUPLICATOR.seen,
    CITY_SPANS,
    COUNTED_IMAGES,
    DAILY_TOTALS,
    HOURLY_CONDITIONS,
    INGESTION_DEDUPLICATOR.seen,
    LIVE_EVENTS,
    RUNNING_COUNTS,
)


def list_superseded_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the superseded versions of upserted tables, which are safe to delete.

    Deletion is left to the directory's owner, who knows when no reader still has them open.
    """
    ws = Workspace(spark, input_dir, output_dir)
    folders = [
        (table.name, folder)
        for table in VERSIONED_TABLES
        for folder in table.superseded(spark, ws.path(table))
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")


def list_outdated_outputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stored outputs that are stale relative to their inputs, with the reason for each.

    Reads only file metadata (names, sizes and modification times) and writes nothing.
    """
    ws = Workspace(spark, input_dir, output_dir)
    audit = ws.audit()
    reasons = (
        (name, audit.change(name))
        for name in list_tracked_outputs(spark, ws.output_dir)
    )
    outdated = [(name, reason) for name, reason in reasons if reason]
    return spark.createDataFrame(outdated, "output string, reason string")
