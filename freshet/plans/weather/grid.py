"""Extract gridded reanalysis weather for capitals, gazetteer places and whole states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.meteo import (
    kelvin_to_celsius,
    metres_to_millimetres,
    relative_humidity,
)
from freshet.operators.asof import NearestLookup
from freshet.operators.sizing import (
    broadcast_if_few_rows,
    broadcast_if_source_small,
    enable_skew_join,
)
from freshet.plans.states import select_monitored_states, with_containing_states
from freshet.plans.weather.daily import aggregate_daily_weather, select_state_readings
from freshet.plans.weather.polls import READING_COLUMNS
from freshet.settings import MEASURES
from freshet.sources.outputs import CsvFiles
from freshet.workspace import Workspace

GRID_SERIES = CsvFiles("weather/grid_series", READING_COLUMNS)

_NODE_KEY = ["node_lat", "node_lon"]


def _rename_node_columns(grid: DataFrame) -> DataFrame:
    return grid.withColumnsRenamed({"latitude": "node_lat", "longitude": "node_lon"})


def with_nearest_node(
    points: DataFrame, lat_col: str, lon_col: str, grid: DataFrame
) -> DataFrame:
    """Add ``node_lat`` and ``node_lon`` by snapping to the nearest grid lines, rounding ties up."""
    grid_lines = grid.selectExpr(
        "stack(2, 'lat', latitude, 'lon', longitude) AS (axis, line)"
    )
    lookup = NearestLookup(grid_lines.distinct(), "axis", "line")
    for axis, coord_col in (("lat", lat_col), ("lon", lon_col)):
        snapped = lookup.attach(points, f"'{axis}'", coord_col, ties="higher")
        points = snapped.withColumnRenamed("line", f"node_{axis}")
    return points


def _build_hourly_readings(grid: DataFrame, *keys: str) -> DataFrame:
    """Pivot 'instant' and 'accum' grid rows into one deduplicated row per key and hour."""
    return grid.groupBy(*keys, "valid_time").agg(
        expr("any(step_type = 'instant') AS has_instant"),
        expr(
            f"max({kelvin_to_celsius('t2m')}) FILTER (WHERE step_type = 'instant') AS temperature"
        ),
        expr(
            f"max({kelvin_to_celsius('d2m')}) FILTER (WHERE step_type = 'instant') AS dew_point"
        ),
        expr(
            f"max({metres_to_millimetres('tp')}) FILTER (WHERE step_type = 'accum') AS precipitation"
        ),
    )


def extract_capital_series(grid: DataFrame, states: DataFrame) -> DataFrame:
    """Return hourly readings at each monitored capital's nearest node, with the state as ``city``."""
    capitals = select_monitored_states(
        states, "state_name AS city", "capital_lat", "capital_lon"
    )
    nodes = with_nearest_node(capitals, "capital_lat", "capital_lon", grid)
    capital_grid = _rename_node_columns(grid).join(
        broadcast_if_source_small(nodes, states), _NODE_KEY
    )
    return (
        _build_hourly_readings(capital_grid, "city")
        .filter("has_instant")
        .selectExpr(
            "city",
            "valid_time AS obs_time",
            "temperature",
            f"{relative_humidity('temperature', 'dew_point')} AS humidity",
            "precipitation",
        )
    )


def collect_grid_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each monitored state's reanalysis history in the same units as the other collectors."""
    ws = Workspace(spark, input_dir, output_dir)
    ws.check_tables("weather_grid")
    return ws.write(
        GRID_SERIES,
        extract_capital_series(ws.table("weather_grid"), ws.table("states")),
    )


def link_places_to_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each place with coordinates to its nearest grid node and that node's long-term means."""
    ws = Workspace(spark, input_dir)
    grid = ws.table("weather_grid")
    node_means = (
        _build_hourly_readings(_rename_node_columns(grid), *_NODE_KEY)
        .groupBy(*_NODE_KEY)
        .agg(
            expr("avg(temperature) AS mean_temperature"),
            expr("avg(precipitation) AS mean_precipitation"),
        )
    )
    places = ws.table("gazetteer").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    return (
        with_nearest_node(places, "latitude", "longitude", grid)
        .join(enable_skew_join(node_means), _NODE_KEY, "left")
        .select("place_id", *_NODE_KEY, "mean_temperature", "mean_precipitation")
    )


def average_state_rainfall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each day's hourly precipitation over all grid nodes within each state's borders."""
    ws = Workspace(spark, input_dir)
    grid = _rename_node_columns(ws.table("weather_grid"))
    state_nodes = with_containing_states(
        grid.select(*_NODE_KEY).distinct(), "node_lon", "node_lat", ws.table("states")
    ).selectExpr(*_NODE_KEY, "explode(holders) AS state_name")
    return (
        grid.filter("step_type = 'accum' AND tp IS NOT NULL")
        .join(broadcast_if_few_rows(state_nodes), _NODE_KEY)
        .groupBy("state_name", *_NODE_KEY, "valid_time")
        .agg(expr(f"max({metres_to_millimetres('tp')}) AS rain"))
        .groupBy("state_name", expr("CAST(valid_time AS DATE) AS obs_date"))
        .agg(
            expr("count(DISTINCT node_lat, node_lon) AS node_count"),
            expr("count(*) AS value_count"),
            expr("avg(rain) AS avg_precipitation"),
            expr("max(rain) AS max_precipitation"),
        )
    )


def compare_grid_with_observed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute means and RMSE of daily reanalysis versus observed values per monitored state."""
    ws = Workspace(spark, input_dir)
    states = ws.table("states")
    modelled = (
        extract_capital_series(ws.table("weather_grid"), states)
        .groupBy(expr("city AS place"), expr("CAST(obs_time AS DATE) AS obs_date"))
        .agg(*(expr(f"avg({measure}) AS grid_{measure}") for measure in MEASURES))
    )
    observed = aggregate_daily_weather(
        select_state_readings(ws.table("weather"), states)
    )
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, grid_{name} AS grid, {name} AS observed)"
        for name in MEASURES
    )
    error_metrics = (
        modelled.join(observed, ["place", "obs_date"])
        .selectExpr("place AS state_name", f"inline(array({measure_structs}))")
        .filter("grid IS NOT NULL AND observed IS NOT NULL")
        .groupBy("state_name", "measure")
        .agg(
            expr("count(*) AS day_count"),
            expr("avg(grid) AS grid_mean"),
            expr("avg(observed) AS observed_mean"),
            expr("sqrt(avg(pow(grid - observed, 2))) AS rmse"),
        )
    )
    expected_keys = select_monitored_states(
        states, "state_name", f"explode(array{MEASURES}) AS measure"
    )
    return expected_keys.join(error_metrics, ["state_name", "measure"], "left").fillna(
        {"day_count": 0}
    )
