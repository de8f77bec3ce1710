"""Load weather readings from the collectors, and deduplicate, impute and scale readings."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import evaluate_once
from freshet.functions.times import parse_timestamp
from freshet.operators.keys import keep_first
from freshet.operators.scaling import min_max_scale
from freshet.plans.weather.daily import FILL_VALUES
from freshet.plans.weather.features import compute_daily_totals, compute_window_means
from freshet.plans.weather.grid import GRID_SERIES, collect_grid_series
from freshet.plans.weather.polls import (
    POLL_LOG,
    READING_COLUMNS,
    SNAPSHOT,
    append_polls,
    collect_snapshot,
)
from freshet.plans.weather.stations import STATION_HISTORY, collect_station_history
from freshet.settings import DEFAULT_RUN_DATE, MEASURES
from freshet.sources.outputs import ParquetTable
from freshet.sources.schemas import INPUT_TABLES
from freshet.workspace import Workspace

OBSERVATIONS = ParquetTable(
    "weather/observations",
    {"source": "string", **READING_COLUMNS, "station_id": "string"},
)

# Mirrors the input table's name and schema, so the weather jobs can read it as their input.
COLLECTED_READINGS = ParquetTable(
    "collected/weather.parquet", {**INPUT_TABLES["weather"], "source": "string"}
)
_ID_BUCKETS = 2**20

COLLECTORS = {
    "snapshot": (SNAPSHOT, collect_snapshot),
    "realtime": (POLL_LOG, append_polls),
    "grid": (GRID_SERIES, collect_grid_series),
    "station": (STATION_HISTORY, collect_station_history),
}


def _to_observations(df: DataFrame, source: str) -> DataFrame:
    is_station_data = "station_id" in df.columns
    return df.selectExpr(
        f"'{source}' AS source",
        "city",
        (
            "CAST(obs_date AS TIMESTAMP_NTZ) AS obs_time"
            if is_station_data
            else "obs_time"
        ),
        *MEASURES,
        "station_id" if is_station_data else "string(NULL) AS station_id",
    )


def load_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the four collectors' outputs into one typed table, tagging each row with its source.

    Each collector is run first unless it has already processed its current inputs.
    """
    ws = Workspace(spark, input_dir, output_dir)
    # Track stations directly: until a state has one, there is no history output to detect changes.
    ws.watch("stations")
    ws.update(dict(COLLECTORS.values()))
    source_dfs = [
        _to_observations(ws.read(output), source)
        for source, (output, _) in COLLECTORS.items()
        if ws.is_current(output)
    ]
    return ws.write(OBSERVATIONS, reduce(DataFrame.unionByName, source_dfs))


def store_collected_readings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the collectors' readings as a ``weather`` table with a unique ``obs_id`` per row.

    Rows are numbered within hash buckets, so IDs are deterministic regardless of input order and
    don't require a global sort.
    """
    ws = Workspace(spark, input_dir, output_dir)
    (observations,) = ws.need({OBSERVATIONS: load_observations})
    columns_sql = ", ".join(observations.columns)
    row_number_expr = f"row_number() OVER (PARTITION BY bucket ORDER BY {columns_sql})"
    bucketed = observations.selectExpr(
        "*", f"pmod(xxhash64({columns_sql}), {_ID_BUCKETS}) AS bucket"
    )
    with_ids = bucketed.selectExpr(
        "*", f"{row_number_expr} * {_ID_BUCKETS}L + bucket AS obs_id"
    )
    return ws.write(COLLECTED_READINGS, with_ids)


def window_collected_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute 7-day and 30-day means from the collectors' readings instead of the input table."""
    (observations,) = Workspace(spark, input_dir, output_dir).need(
        {OBSERVATIONS: load_observations}
    )
    readings = observations.selectExpr("*", "CAST(obs_time AS DATE) AS obs_date")
    return compute_window_means(compute_daily_totals(readings), run_date)


def deduplicate_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate readings by city and parsed timestamp, keeping the first one loaded."""
    weather = Workspace(spark, input_dir).table("weather")
    readings = weather.selectExpr(
        "city",
        f"{evaluate_once(parse_timestamp('obs_time'))} AS observed_at",
        "obs_id",
        *MEASURES,
    ).filter("observed_at IS NOT NULL")
    return keep_first(
        readings, ["city", "observed_at"], ["obs_id"], count_as="copy_count"
    )


def fill_and_scale_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing measures with typical values, then min-max scale each measure to [0, 1]."""
    weather = Workspace(spark, input_dir).table("weather")
    null_count_expr = " + ".join(f"int({measure} IS NULL)" for measure in MEASURES)
    readings = weather.selectExpr(
        "obs_id", *MEASURES, f"{null_count_expr} AS filled_count"
    )
    return min_max_scale(readings.fillna(FILL_VALUES), MEASURES)
