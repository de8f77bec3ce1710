"""Aggregate image counts by region and calendar week."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal
from freshet.functions.times import millis_to_week_start
from freshet.operators.keys import keep_first, require_unique
from freshet.operators.reshape import pivot_sums
from freshet.operators.sizing import enable_skew_join
from freshet.plans.imagery.metadata import deduplicate_image_records, parse_log
from freshet.session import checkpoint
from freshet.settings import DEFAULT_RUN_DATE
from freshet.sources.keyed import KeyedTable
from freshet.workspace import Workspace

REGION_WEEK_KEY = ("region", "week_start_date")
COUNT_COLUMNS = {"region": "string", "week_start_date": "date", "image_count": "bigint"}
IMAGE_FEATURES = KeyedTable(
    "imagery/weekly_features",
    {**COUNT_COLUMNS, "feature_date": "date"},
    keys=REGION_WEEK_KEY,
)

# Pivoted column names are this prefix plus the week label, e.g. images_2025_06_02.
IMAGES_PREFIX = "images_"
WEEK_LABEL_EXPR = "replace(string(week_start_date), '-', '_')"

Q2_2025_WEEK_STARTS = tuple(date(2025, 3, 31) + timedelta(weeks=n) for n in range(13))


def with_week_start_date(images: DataFrame) -> DataFrame:
    """Add ``week_start_date``, the Monday of the week in which the image was taken."""
    return images.withColumn(
        "week_start_date", expr(millis_to_week_start("time_start"))
    )


def count_weekly_images(log_lines: DataFrame) -> DataFrame:
    """Count images per region and week, using only the first log record for each image."""
    images = with_week_start_date(deduplicate_image_records(parse_log(log_lines)))
    return images.groupBy(*REGION_WEEK_KEY).agg(expr("count(*) AS image_count"))


def update_image_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retire_outdated: bool = False,
) -> DataFrame:
    """Count distinct images per region and week, and upsert the counts into the feature table.

    A late-arriving log line can move an image to another region or week. With ``retire_outdated``,
    the table is overwritten instead, which removes stale counts.
    """
    ws = Workspace(spark, input_dir, output_dir, run_date=run_date)
    counts = count_weekly_images(ws.table("image_log"))
    write_fn = ws.write if retire_outdated else ws.merge
    return write_fn(
        IMAGE_FEATURES, counts.withColumn("feature_date", expr(literal(run_date)))
    )


def count_shared_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and shared images per region and week.

    An image logged for multiple regions is shared, and counts once in each of them.
    """
    valid = parse_log(Workspace(spark, input_dir).table("image_log")).filter(
        "status = 'good'"
    )
    deduplicated = keep_first(
        valid.drop("csv_line", "status"), ["image_id", "region"], ["line_no"]
    )
    image_regions = checkpoint(deduplicated.drop("line_no"))
    shared = (
        image_regions.groupBy("image_id")
        .agg(expr("count(*) AS regions"))
        .filter("regions > 1")
    )
    return (
        with_week_start_date(image_regions)
        .join(enable_skew_join(shared), "image_id", "left")
        .groupBy(*REGION_WEEK_KEY)
        .agg(expr("count(*) AS image_count"), expr("count(regions) AS shared_count"))
    )


def pivot_image_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weeks: Sequence[date] = Q2_2025_WEEK_STARTS,
) -> DataFrame:
    """Pivot the counts to one row per lower-cased region and one column per Monday in ``weeks``."""
    ws = Workspace(spark, input_dir, output_dir)
    (counts,) = ws.need(
        {IMAGE_FEATURES: partial(update_image_features, retire_outdated=True)}
    )
    require_unique(counts, REGION_WEEK_KEY, "weekly image counts")
    pivot_input = counts.selectExpr(
        "lower(region) AS region", f"{WEEK_LABEL_EXPR} AS week", "image_count"
    )
    labels = [f"{week_start:%Y_%m_%d}" for week_start in weeks]
    return pivot_sums(
        pivot_input, "region", "week", "image_count", labels, IMAGES_PREFIX
    )
