"""The weekly image counts, kept current from the lines added to the log.

Spark's state holds each image's lowest line, so lines may land in any order. The images that count
are stored by week, and a batch counts anew only the weeks that its images were ever listed under.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.keys import diff_by_key
from freshet.plans.imagery.counts import (
    COUNT_COLUMNS,
    REGION_WEEK_KEY,
    with_week_start_date,
)
from freshet.plans.imagery.metadata import parse_log
from freshet.reporting import ObservedMetrics
from freshet.sources.keyed import KeyedTable
from freshet.sources.tables import stream_table
from freshet.streaming.runner import run_stream
from freshet.workspace import Workspace

_WEEK_PARTITION_EXPR = "unix_date(week_start_date)"

COUNTED_IMAGES = KeyedTable(
    "imagery/counted_images",
    {"image_id": "string", "week_start_date": "date", "region": "string"},
    keys=("image_id", "week_start_date"),
    period=_WEEK_PARTITION_EXPR,
)
RUNNING_COUNTS = KeyedTable(
    "imagery/running_counts",
    COUNT_COLUMNS,
    REGION_WEEK_KEY,
    period=_WEEK_PARTITION_EXPR,
)


def get_image_weeks(lines: DataFrame) -> DataFrame:
    """Return one row per image and week, with ``region`` set only for its first line's week."""
    return (
        with_week_start_date(parse_log(lines).filter("image_id IS NOT NULL"))
        .groupBy("image_id")
        .agg(
            expr("min_by(struct(week_start_date AS week, region), line_no) AS first"),
            expr("collect_set(week_start_date) AS weeks"),
        )
        .selectExpr("image_id", "first", "explode(weeks) AS week_start_date")
        .selectExpr(
            "* EXCEPT (first)",
            "IF(first.week = week_start_date, first.region, NULL) AS region",
        )
    )


def follow_image_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the distinct image count per region and week as the log grows."""
    ws = Workspace(spark, input_dir, output_dir)
    lines = stream_table(spark, landing_dir or input_dir, "image_log")

    def write_batch(image_weeks: DataFrame, _batch_id: int) -> None:
        observed = ObservedMetrics(
            image_weeks, weeks=f"collect_set({_WEEK_PARTITION_EXPR})"
        )
        ws.upsert(COUNTED_IMAGES, observed.rows, delete_where="region IS NULL")
        weeks = observed.values()["weeks"]
        images = ws.read_periods(COUNTED_IMAGES, weeks)
        counts = images.groupBy(*REGION_WEEK_KEY).agg(expr("count(*) AS image_count"))
        changes = diff_by_key(
            ws.read_periods(RUNNING_COUNTS, weeks), counts, REGION_WEEK_KEY
        )
        ws.upsert(RUNNING_COUNTS, changes, delete_where="removed")

    run_stream(ws, get_image_weeks(lines), RUNNING_COUNTS, write_batch, interval)
    return ws.read(RUNNING_COUNTS)
