"""Weather readings by place and date, the grain at which they are joined to flood events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import evaluate_once
from freshet.functions.times import parse_date
from freshet.plans.states import build_monitored_lookup, with_place
from freshet.settings import MEASURES
from freshet.workspace import Workspace

# Imputation defaults for missing measures, representing a warm, humid day without rain.
FILL_VALUES = {"temperature": 25.0, "humidity": 80.0, "precipitation": 0.0}


def with_obs_date(weather: DataFrame) -> DataFrame:
    """Add ``obs_date``, which is null where ``obs_time`` cannot be parsed."""
    return weather.selectExpr(
        "*", f"{evaluate_once(parse_date('obs_time'))} AS obs_date"
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``city`` and ``obs_date``."""
    return readings.filter("city IS NOT NULL AND obs_date IS NOT NULL")


def select_state_readings(weather: DataFrame, states: DataFrame) -> DataFrame:
    """Return valid readings for monitored states or their capitals, with the state as ``place``."""
    place_lookup = build_monitored_lookup(
        states,
        "explode(array_distinct(array(state_name, capital))) AS city",
        "state_name AS place",
    )
    return filter_valid_readings(
        with_obs_date(weather.join(place_lookup, "city"))
    ).drop("city")


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean measures per ``place`` and ``obs_date``."""
    return readings.groupBy("place", "obs_date").agg(
        expr("count(*) AS reading_count"),
        *(expr(f"avg({measure}) AS {measure}") for measure in MEASURES),
    )


def summarise_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average readings by place and date, mapping each monitored capital to its state."""
    ws = Workspace(spark, input_dir)
    readings = filter_valid_readings(with_obs_date(ws.table("weather")))
    return aggregate_daily_weather(with_place(readings, ws.table("states")))
