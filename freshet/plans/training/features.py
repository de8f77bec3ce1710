"""The main feature table: training rows enriched with land-use, imagery and weather features.

The table has a pivot column per land-use type and per week of image counts, but these are constant
within a state. It is therefore normalized into two tables: the training rows, and one row of
features per state. Only the CSV exports are denormalized, from a string serialized once per state.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.keys import require_unique
from freshet.operators.reshape import (
    collect_distinct_labels,
    sorted_map_values_expr,
    pivot_to_map,
    array_to_column_exprs,
    zero_fill_map_expr,
)
from freshet.operators.sizing import (
    broadcast_if_few_rows,
    broadcast_if_source_small,
    materialize_lookup,
)
from freshet.plans.floods.events import EVENT_KEY
from freshet.plans.floods.reports import geocode_reports
from freshet.plans.imagery.counts import (
    IMAGE_FEATURES,
    IMAGES_PREFIX,
    WEEK_LABEL_EXPR,
    update_image_features,
)
from freshet.plans.landuse.areas import (
    AREA_PREFIX,
    SOCIOECONOMIC,
    build_area_pivot_input,
    update_areas,
)
from freshet.plans.training.table import (
    ROW_KEY,
    TRAINING_TABLE,
    build_training_table,
    build_split_exports,
)
from freshet.plans.weather.features import (
    MEAN_COLUMNS,
    WINDOW_FEATURES,
    compute_city_means,
    rebuild_window_features,
    update_window_features,
    build_window_features,
    with_mean_features,
    with_nearest_window,
)
from freshet.plans.weather.observations import (
    COLLECTED_READINGS,
    store_collected_readings,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint, run_concurrently
from freshet.settings import DEFAULT_RUN_DATE
from freshet.sources.delimited import format_csv_field
from freshet.sources.outputs import Output, ParquetTable, WideCsvFiles
from freshet.workspace import Workspace

# The three upstream feature tables, mapped to the jobs that maintain them.
FEATURE_SOURCES = {
    SOCIOECONOMIC: update_areas,
    IMAGE_FEATURES: partial(update_image_features, retire_outdated=True),
    WINDOW_FEATURES: partial(update_window_features, retire_outdated=True),
}

# Pivot columns that models can rely on. These are also stored with the training rows.
_REQUIRED_PIVOT_COLUMNS = {
    "area_residential": "double",
    "area_farmland": "double",
    "images_2025_06_02": "bigint",
}
FEATURE_TABLE = replace(
    TRAINING_TABLE,
    name="training/features",
    columns={
        **TRAINING_TABLE.columns,
        **_REQUIRED_PIVOT_COLUMNS,
        **dict.fromkeys(MEAN_COLUMNS, "double"),
    },
)
STATE_FEATURES = ParquetTable(
    "training/feature_cells",
    {
        "location": "string",
        "area_sqm": "map<string,double>",
        "image_count": "map<string,bigint>",
    },
)
CLIMATE_FEATURE_TABLE = replace(FEATURE_TABLE, name="training/climate_features")
CLIMATE_STATE_FEATURES = replace(STATE_FEATURES, name="training/climate_feature_cells")

_TOTAL_ROWS_EXPR = "coalesce(sum(row_count), 0)"


def _pivot_areas_by_state(areas: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return a map of land-use type to area per ``location``, and the list of all types."""
    pivot_input = build_area_pivot_input(areas)
    return pivot_to_map(
        pivot_input, "location", "label", "area_sqm"
    ), collect_distinct_labels(pivot_input, "label")


def _pivot_images_by_state(
    counts: DataFrame, states: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return a map of week to image count per ``location``, and the list of all weeks.

    Counts recorded under a state's name and under its capital's name are summed.
    """
    require_unique(counts, IMAGE_FEATURES.keys, "weekly image counts")
    region_lookup = states.selectExpr(
        "lower(state_name) AS location",
        "explode(array_distinct(array(lower(state_name), lower(capital)))) AS region",
    )
    weekly = counts.selectExpr(
        "lower(region) AS region", f"{WEEK_LABEL_EXPR} AS label", "image_count"
    )
    pivot_input = weekly.join(
        broadcast_if_source_small(region_lookup, states), "region"
    )
    return pivot_to_map(
        pivot_input, "location", "label", "image_count"
    ), collect_distinct_labels(weekly, "label")


def _filter_known_locations(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose ``city`` is a possible flood location: a state name or ``unknown``."""
    locations = states.selectExpr(
        "explode(array(lower(state_name), 'unknown')) AS name"
    )
    return df.join(
        broadcast_if_source_small(locations, states),
        expr("lower(city) = name"),
        "left_semi",
    )


def _summarize_events(rows: DataFrame) -> tuple[DataFrame, int, bool]:
    """Compute in one pass each event's ``row_count``, the total, and if all text is CSV-safe."""
    csv_unsafe_expr = WideCsvFiles.awkward(
        [name for name, dtype in rows.dtypes if dtype == "string"]
    )
    events, metrics = checkpoint_with_tally(
        rows.groupBy(*EVENT_KEY).agg(
            expr("count(*) AS row_count"), expr(f"any({csv_unsafe_expr}) AS awkward")
        ),
        size=_TOTAL_ROWS_EXPR,
        plain="count_if(awkward) = 0",
    )
    return events.drop("awkward"), metrics["size"], metrics["plain"]


def _join_weather_features(rows: DataFrame, size: int, events: DataFrame) -> DataFrame:
    """Join the weather features of ``events`` to ``rows``, checking the row count stays ``size``.

    An event has one training row per reading on its date, so its features are serialized to the
    CSV string ``mean_fields`` and materialized only once. Each lookup row matches ``row_count``
    training rows, so the sum of ``row_count`` is the row count of the join.
    """
    csv_fields = ", ".join(format_csv_field(name, "double") for name in MEAN_COLUMNS)
    event_features = events.selectExpr(
        "location AS _place",
        "event_date AS _day",
        "row_count",
        *MEAN_COLUMNS,
        f"concat_ws(',', {csv_fields}) AS mean_fields",
    )
    lookup, metrics = materialize_lookup(event_features, size=_TOTAL_ROWS_EXPR)
    if metrics["size"] != size:
        raise RuntimeError(
            f"merging features turned {size} training rows into {metrics['size']}"
        )
    join_condition = expr("location = _place AND event_date <=> _day")
    joined = rows.join(lookup, join_condition, "left").drop(
        "_place", "_day", "row_count"
    )
    return joined.withColumn("location", expr("lower(location)"))


def _build_state_features(
    events: DataFrame, areas: DataFrame, counts: DataFrame, states: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Return the pivoted features per event ``location``, and a select expression per feature."""
    (areas_by_type, landuse_types), (images_by_week, weeks) = run_concurrently(
        events.sparkSession,
        partial(_pivot_areas_by_state, areas),
        partial(_pivot_images_by_state, counts, states),
    )
    csv_fields = "CAST(areas AS ARRAY<STRING>), CAST(images AS ARRAY<STRING>)"
    state_features = (
        events.selectExpr("lower(location) AS location")
        .distinct()
        .join(areas_by_type, "location", "left")
        .join(images_by_week, "location", "left")
        .selectExpr(
            "location",
            f"{zero_fill_map_expr('area_sqm', landuse_types)} AS area_sqm",
            f"{zero_fill_map_expr('image_count', weeks)} AS image_count",
        )
        .selectExpr(
            "*",
            f"{sorted_map_values_expr('area_sqm')} AS areas",
            f"{sorted_map_values_expr('image_count')} AS images",
        )
        .selectExpr("*", f"concat_ws(',', {csv_fields}) AS cell_fields")
    )
    pivot_exprs = array_to_column_exprs(
        "areas", landuse_types, AREA_PREFIX
    ) | array_to_column_exprs("images", weeks, IMAGES_PREFIX)
    return broadcast_if_few_rows(state_features), pivot_exprs


def _write_feature_tables(
    ws: Workspace,
    feature_table: Output,
    state_table: Output,
    add_weather: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Write both tables and the CSV exports. Duplicate keys or lost rows abort before the write."""
    dependencies = {TRAINING_TABLE: build_training_table, **FEATURE_SOURCES}
    rows, areas, counts, windows = ws.need(dependencies)
    states = ws.table("states")
    events, row_count, is_csv_safe = _summarize_events(rows)
    state_windows = _filter_known_locations(windows, states)
    _, (state_features, pivot_exprs), rows_with_weather = run_concurrently(
        ws.spark,
        partial(require_unique, windows, WINDOW_FEATURES.keys, "weather features"),
        partial(_build_state_features, events, areas, counts, states),
        lambda: _join_weather_features(
            rows, row_count, add_weather(events, state_windows)
        ),
    )
    wide_df = rows_with_weather.join(state_features, "location", "left")
    required_exprs = (
        pivot_exprs[name] for name in _REQUIRED_PIVOT_COLUMNS if name in pivot_exprs
    )
    narrow_df = wide_df.selectExpr(*rows.columns, *required_exprs, *MEAN_COLUMNS)
    column_groups = {
        "cell_fields": list(pivot_exprs),
        "mean_fields": list(MEAN_COLUMNS),
    }
    export_df = wide_df.selectExpr(
        *rows.columns, *pivot_exprs.values(), *MEAN_COLUMNS, *column_groups
    )
    ws.write_all(
        {
            replace(feature_table, columns=dict(narrow_df.dtypes)): narrow_df,
            state_table: state_features,
            **build_split_exports(
                feature_table.name, export_df, is_csv_safe, **column_groups
            ),
        }
    )
    return ws.read(feature_table).fillna(0, list(_REQUIRED_PIVOT_COLUMNS))


def merge_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the training table with land-use areas, image counts and the nearest weather window.

    The stored tables and CSV exports cover every land-use type and week; the returned DataFrame
    has only the required pivot columns.
    """
    ws = Workspace(spark, input_dir, output_dir)
    return _write_feature_tables(ws, FEATURE_TABLE, STATE_FEATURES, with_nearest_window)


def merge_climate_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the training table with each state's long-term weather means, constant across dates.

    A model trained on this table is a baseline for how much the dated windows add over climate.
    """
    ws = Workspace(spark, input_dir, output_dir)
    return _write_feature_tables(
        ws, CLIMATE_FEATURE_TABLE, CLIMATE_STATE_FEATURES, with_mean_features
    )


def load_or_build_features(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and the per-state features, building them first if needed."""
    features, state_features = ws.need(
        dict.fromkeys((FEATURE_TABLE, STATE_FEATURES), merge_features)
    )
    return features, state_features


def refresh_collected_features(
    parent_ws: Workspace, run_date: date
) -> tuple[Workspace, DataFrame]:
    """Refresh the collected readings and the feature table derived from them.

    Returns a workspace that uses those readings as its ``weather`` table, and the readings.
    """
    (readings,) = parent_ws.need({COLLECTED_READINGS: store_collected_readings})
    collected_dir = parent_ws.path(COLLECTED_READINGS).rpartition("/")[0]
    ws = Workspace(
        parent_ws.spark, f"{collected_dir},{parent_ws.input_dir}", collected_dir
    )
    ws.update(
        {
            WINDOW_FEATURES: partial(rebuild_window_features, run_date=run_date),
            IMAGE_FEATURES: partial(FEATURE_SOURCES[IMAGE_FEATURES], run_date=run_date),
            SOCIOECONOMIC: update_areas,
            TRAINING_TABLE: build_training_table,
        }
    )
    load_or_build_features(ws)
    return ws, readings


def merge_collected_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the windows and feature table from collected readings instead of the ``weather`` input.

    They are written under ``collected`` in the output directory, separate from the main tables.
    Each result row includes the ``source`` and ``obs_time`` of its reading. Later runs are
    incremental: they ingest newly landed files and recompute only what those files affect.
    """
    ws, readings = refresh_collected_features(
        Workspace(spark, input_dir, output_dir), run_date
    )
    features = ws.read(FEATURE_TABLE).fillna(0, list(_REQUIRED_PIVOT_COLUMNS))
    provenance = readings.selectExpr(
        "obs_id", "source", "CAST(obs_time AS TIMESTAMP_NTZ) AS obs_time"
    )
    return features.join(provenance, "obs_id", "left").select(
        *ROW_KEY, "source", "obs_time", *features.drop(*ROW_KEY).columns
    )


def attach_windows_to_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each flood report to its state's nearest weather window, or state means if undated."""
    ws = Workspace(spark, input_dir)
    states = ws.table("states")
    windows = checkpoint(
        build_window_features(_filter_known_locations(ws.table("weather"), states))
    )
    means = compute_city_means(windows).selectExpr(
        "city", f"struct({', '.join(MEAN_COLUMNS)}) AS means"
    )
    return (
        with_nearest_window(geocode_reports(spark, input_dir), windows)
        .join(
            broadcast_if_source_small(means, states),
            expr("lower(location) = city"),
            "left",
        )
        .selectExpr(
            "report_id",
            "location",
            "event_date",
            "CASE WHEN means IS NULL THEN 'none' WHEN event_date IS NULL THEN 'mean'"
            " ELSE 'nearest' END AS method",
            "window_start_date",
            *(
                f"coalesce({column}, means.{column}) AS {column}"
                for column in MEAN_COLUMNS
            ),
        )
    )
