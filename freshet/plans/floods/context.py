"""Enrich flood events with weather and radar imagery by date and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal
from freshet.functions.times import MILLIS_PER_DAY, MILLIS_PER_HOUR, millis_to_date
from freshet.plans.floods.events import EVENT_KEY, load_flood_events, load_study_events
from freshet.plans.imagery.scenes import FIRST_SCENE_EXPR, find_distinct_scenes
from freshet.plans.states import select_monitored_states
from freshet.plans.weather.daily import (
    FILL_VALUES,
    aggregate_daily_weather,
    select_state_readings,
    with_obs_date,
)
from freshet.settings import MEASURES, STUDY_END, STUDY_START
from freshet.workspace import Workspace

# A scene matches a flood if it was acquired within this many days from the start of the event date.
IMAGERY_WINDOW_DAYS = 7


def attach_daily_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each event to its state's daily mean weather, returning one row per event."""
    ws = Workspace(spark, input_dir, output_dir)
    daily_weather = aggregate_daily_weather(
        select_state_readings(ws.table("weather"), ws.table("states"))
    )
    return (
        load_study_events(ws)
        .join(daily_weather, expr("location = place AND event_date = obs_date"), "left")
        .select(*EVENT_KEY, "severity", "reading_count", *MEASURES)
        .fillna({"reading_count": 0, **FILL_VALUES})
    )


def measure_antecedent_rain(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rainfall over the 7 and 30 days before each event, excluding the event date.

    Events are unioned with daily totals, then aggregated over a sliding window per state.
    """
    ws = Workspace(spark, input_dir, output_dir)
    daily_rain = (
        select_state_readings(
            ws.table("weather").filter("precipitation IS NOT NULL"), ws.table("states")
        )
        .groupBy(expr("place AS location"), expr("obs_date AS event_date"))
        .agg(
            expr("count(*) AS readings"),
            expr("sum(precipitation) AS total"),
            expr("max(precipitation) AS peak"),
        )
    )

    def lookback_window(days: int) -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY location ORDER BY event_date {frame})"

    def rainfall_exprs(days: int) -> list[str]:
        reading_count = f"sum(readings) {lookback_window(days)}"
        return [
            f"coalesce({reading_count}, 0) AS readings_{days}d",
            f"sum(total) {lookback_window(days)} / {reading_count} AS avg_precipitation_{days}d",
        ]

    return (
        load_flood_events(ws)
        .filter("event_date IS NOT NULL")
        .unionByName(daily_rain, allowMissingColumns=True)
        .selectExpr(
            *EVENT_KEY,
            "severity",
            *rainfall_exprs(7),
            *rainfall_exprs(30),
            f"max(peak) {lookback_window(30)} AS max_precipitation_30d",
        )
        .filter("severity IS NOT NULL")
    )


def find_event_imagery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the radar scenes in each event's first week and compute the delay to the earliest."""
    ws = Workspace(spark, input_dir, output_dir)
    daily_scenes = (
        find_distinct_scenes(ws.table("image_catalogue"), ws.table("states"))
        .groupBy(
            expr("state_name AS location"),
            expr(f"{millis_to_date('time_start')} AS day"),
        )
        .agg(expr("count(*) AS scenes"), expr(f"{FIRST_SCENE_EXPR} AS earliest"))
    )
    window_dates = (
        f"sequence(event_date, date_add(event_date, {IMAGERY_WINDOW_DAYS - 1}))"
    )
    delay_millis = (
        f"min(earliest).time_start - bigint(unix_date(event_date)) * {MILLIS_PER_DAY}"
    )
    return (
        load_flood_events(ws)
        .selectExpr(*EVENT_KEY, f"explode({window_dates}) AS day")
        .join(daily_scenes, ["location", "day"], "left")
        .groupBy(*EVENT_KEY)
        .agg(
            expr("coalesce(sum(scenes), 0) AS scene_count"),
            expr("min(earliest).image_id AS first_image_id"),
            expr(f"({delay_millis}) / {MILLIS_PER_HOUR} AS delay_hours"),
        )
    )


def summarise_state_months(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate floods, rainfall and radar scenes by monitored state and month of the study."""
    ws = Workspace(spark, input_dir, output_dir)
    states = ws.table("states")

    def aggregate_monthly(
        df: DataFrame, state_col: str, date_expr: str, *aggregates: str
    ) -> DataFrame:
        keys = expr(f"{state_col} AS state_name"), expr(
            f"trunc({date_expr}, 'month') AS month_start"
        )
        return df.groupBy(*keys).agg(*map(expr, aggregates))

    monthly_floods = aggregate_monthly(
        load_flood_events(ws),
        "location",
        "event_date",
        "count(*) AS flood_count",
        "count_if(severity = 'High') AS high_count",
    )
    monthly_rain = aggregate_monthly(
        select_state_readings(ws.table("weather"), states),
        "place",
        "obs_date",
        "count(*) AS reading_count",
        "avg(precipitation) AS avg_precipitation",
    )
    monthly_scenes = aggregate_monthly(
        find_distinct_scenes(ws.table("image_catalogue"), states),
        "state_name",
        millis_to_date("time_start"),
        "count(*) AS scene_count",
    )
    months = f"sequence({literal(STUDY_START)}, {literal(STUDY_END)}, INTERVAL 1 MONTH)"
    summary = select_monitored_states(
        states, "state_name", f"explode({months}) AS month_start"
    )
    for monthly_stats in (monthly_floods, monthly_rain, monthly_scenes):
        summary = summary.join(monthly_stats, ["state_name", "month_start"], "left")
    return summary.fillna(
        0, ["flood_count", "high_count", "reading_count", "scene_count"]
    )


def compare_source_ranges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the place and date coverage of readings and events to check join key overlap."""
    ws = Workspace(spark, input_dir, output_dir)
    readings = with_obs_date(ws.table("weather")).selectExpr(
        "'weather' AS source", "city AS place", "obs_date AS day"
    )
    events = load_flood_events(ws).selectExpr(
        "'floods' AS source", "location AS place", "event_date AS day"
    )
    return (
        readings.unionByName(events)
        .groupBy("source", "place")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT day) AS day_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
        )
    )
