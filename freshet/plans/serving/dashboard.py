"""Dashboard datasets: three narrow serving tables, JSON exports and per-state chart series."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import literal
from freshet.operators.reshape import unpivot_map
from freshet.plans.imagery.counts import IMAGE_FEATURES, count_weekly_images
from freshet.plans.landuse.areas import (
    SOCIOECONOMIC,
    aggregate_areas_by_type,
    with_measured_areas,
)
from freshet.plans.landuse.cleaning import load_valid_state_parcels
from freshet.plans.training.features import FEATURE_SOURCES, load_or_build_features
from freshet.plans.weather.features import (
    MEAN_COLUMNS,
    WINDOW_FEATURES,
    build_window_features,
)
from freshet.session import checkpoint
from freshet.sources.outputs import JsonRecords, Output, ParquetTable
from freshet.workspace import Workspace

SERVING_AREAS = ParquetTable(
    "serving/socioeconomic",
    {"location": "string", "landuse_type": "string", "area_sqm": "double"},
)
SERVING_IMAGES = ParquetTable(
    "serving/image_features",
    {"location": "string", "week_start_date": "date", "image_count": "bigint"},
)
SERVING_WEATHER = ParquetTable(
    "serving/weather_features",
    {
        "location": "string",
        "event_date": "date",
        **dict.fromkeys(MEAN_COLUMNS, "double"),
    },
)

# In each of these tables, the first column is a location and the second is an item key (a land-use
# type or a date).
SERVING_TABLES = {
    "socioeconomic": SERVING_AREAS,
    "image_features": SERVING_IMAGES,
    "weather_features": SERVING_WEATHER,
}
EXPORTED_TABLES = {
    "socioeconomic": SOCIOECONOMIC,
    "image_features": IMAGE_FEATURES,
    "weather_features": WINDOW_FEATURES,
}


def _unpivot_measures(df: DataFrame, table_name: str) -> DataFrame:
    location_col, item_col, *measures = df.columns
    map_entries = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{location_col} AS place",
        f"string({item_col}) AS item",
        f"explode(map({map_entries})) AS (measure, amount)",
    )


def publish_serving_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three serving tables from the wide feature table and return them unpivoted."""
    ws = Workspace(spark, input_dir, output_dir)
    features, feature_maps = load_or_build_features(ws)
    areas = unpivot_map(feature_maps, "location", "landuse_type", "area_sqm")
    weekly_counts = unpivot_map(feature_maps, "location", "week", "image_count")
    ws.write_all(
        {
            SERVING_AREAS: areas,
            SERVING_IMAGES: weekly_counts.selectExpr(
                "*", "replace(week, '_', '-') AS week_start_date"
            ),
            SERVING_WEATHER: features.select(*SERVING_WEATHER.columns).distinct(),
        }
    )
    unpivoted = (
        _unpivot_measures(ws.read(table), name)
        for name, table in SERVING_TABLES.items()
    )
    return reduce(DataFrame.unionByName, unpivoted)


def _build_json_output(name: str, table: Output) -> JsonRecords:
    columns = {
        column: dtype
        for column, dtype in table.columns.items()
        if column != "feature_date"
    }
    return JsonRecords(f"serving/json/{name}", columns)


def export_json_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three feature tables as JSON, then read the records back and return them."""
    ws = Workspace(spark, input_dir, output_dir)
    source_dfs = dict(zip(FEATURE_SOURCES, ws.need(FEATURE_SOURCES)))
    exports = {
        name: _build_json_output(name, table) for name, table in EXPORTED_TABLES.items()
    }
    ws.write_all(
        {exports[name]: source_dfs[table] for name, table in EXPORTED_TABLES.items()}
    )

    def read_export(name: str) -> DataFrame:
        location_col, item_col, *value_cols = exports[name].columns
        return ws.read(exports[name]).selectExpr(
            f"'{name}' AS dataset",
            f"{location_col} AS place",
            f"string({item_col}) AS item",
            *value_cols,
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_export, exports),
    )


def build_chart_points(
    areas: DataFrame, image_counts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the data points for the three charts, excluding land-use types with no area."""

    def select_points(df: DataFrame, chart: str, value_col: str) -> DataFrame:
        location_col, item_col = df.columns[:2]
        return df.selectExpr(
            f"'{chart}' AS chart",
            f"{location_col} AS place",
            f"string({item_col}) AS label",
            f"double({value_col}) AS amount",
        )

    return (
        select_points(areas.filter("area_sqm != 0"), "landuse", "area_sqm")
        .union(select_points(image_counts, "images", "image_count"))
        .union(select_points(windows, "precipitation", "avg_precipitation_7d"))
    )


def chart_state(spark: SparkSession, input_dir: str, state: str = "lagos") -> DataFrame:
    """Recompute one state's chart series: area by type, weekly image counts and precipitation.

    Only that state's parcels and readings are processed.
    """
    ws = Workspace(spark, input_dir)

    def filter_by_state(df: DataFrame, state_col: str) -> DataFrame:
        return df.filter(f"lower({state_col}) = {literal(state.lower())}")

    totals = aggregate_areas_by_type(checkpoint(load_valid_state_parcels(ws, state)))
    return build_chart_points(
        with_measured_areas(
            filter_by_state(ws.table("socioeconomic"), "state_name"), totals
        ),
        filter_by_state(count_weekly_images(ws.table("image_log")), "region"),
        build_window_features(filter_by_state(ws.table("weather"), "city")),
    )
