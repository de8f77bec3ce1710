"""Schema validation, profiling and sampling of the stored tables before model training."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.profiles import compare_schema, profile_columns
from freshet.plans.imagery.metadata import IMAGE_METADATA, init_image_metadata
from freshet.plans.training.features import (
    FEATURE_TABLE,
    merge_features,
    load_or_build_features,
)
from freshet.plans.training.table import TRAINING_TABLE
from freshet.plans.weather.features import MEAN_COLUMNS
from freshet.sources.outputs import Output
from freshet.workspace import Workspace

SAMPLE_ROWS = 5

# Expected model input schema. Hard-coded so that schema drift in the tables is detected.
MODEL_SCHEMA = {
    "event_date": "date",
    "location": "string",
    "obs_id": "bigint",
    "country": "string",
    "severity": "string",
    "temperature": "double",
    "humidity": "double",
    "precipitation": "double",
    "flood_risk": "int",
    "area_residential": "double",
    "area_farmland": "double",
    "images_2025_06_02": "bigint",
    "avg_precipitation_7d": "double",
    "avg_temperature_7d": "double",
    "avg_humidity_7d": "double",
    "avg_precipitation_30d": "double",
}


def _read_with_file_schema(ws: Workspace, table: Output) -> DataFrame:
    """Read a table with the schema of its files, or its declared schema if it has no files."""
    declared_df = ws.read(table)
    return (
        ws.spark.read.parquet(ws.path(table))
        if declared_df.inputFiles()
        else declared_df
    )


def check_training_schema(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the schemas of both stored training tables with ``MODEL_SCHEMA``."""
    ws = Workspace(spark, input_dir, output_dir)
    load_or_build_features(ws)
    base_report, features_report = (
        compare_schema(_read_with_file_schema(ws, table), MODEL_SCHEMA)
        for table in (TRAINING_TABLE, FEATURE_TABLE)
    )
    return base_report.selectExpr("'base' AS table_name", "*").unionByName(
        features_report.selectExpr("'features' AS table_name", "*")
    )


def profile_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the weather features and the label."""
    (features,) = Workspace(spark, input_dir, output_dir).need(
        {FEATURE_TABLE: merge_features}
    )
    return profile_columns(features, [*MEAN_COLUMNS, "flood_risk"])


def _sample_with_row_count(
    df: DataFrame, table_name: str, order_col: str, id_col: str, label_col: str
) -> DataFrame:
    """Return the first rows by ``order_col`` with the total count; a placeholder row if empty."""
    sample_expr = f"struct({order_col}, string({id_col}) AS sample_id, {label_col} AS sample_label)"
    return (
        df.orderBy(order_col)
        .limit(SAMPLE_ROWS)
        .selectExpr(f"sort_array(collect_list({sample_expr})) AS samples")
        .selectExpr("posexplode_outer(samples) AS (place, sample)")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(place + 1, 0) AS sample_no",
            f"{df.count()}L AS row_count",
            "sample.sample_id",
            "sample.sample_label",
        )
    )


def sample_stores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and first five rows of the land-use and image metadata tables."""
    ws = Workspace(spark, input_dir, output_dir)
    parcels = ws.table("land_use")
    (images,) = ws.need({IMAGE_METADATA: init_image_metadata})
    return _sample_with_row_count(
        parcels, "land_use", "feature_id", "feature_id", "landuse"
    ).unionByName(
        _sample_with_row_count(
            images, "image_metadata", "line_no", "image_id", "region"
        )
    )
