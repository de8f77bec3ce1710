"""Compute 7-day and 30-day weather means that describe the conditions around a flood.

Each city's windows are anchored at its first observation date, which Spark's time windows can't
express. Readings are first pre-aggregated to daily totals within each task, so the work per city
is bounded by the number of days rather than the number of readings.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal
from freshet.operators.asof import NearestLookup
from freshet.operators.keys import keep_first
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.plans.weather.daily import filter_valid_readings, with_obs_date
from freshet.reporting import ObservedMetrics
from freshet.session import checkpoint
from freshet.settings import DEFAULT_RUN_DATE, MEASURES
from freshet.sources.keyed import KeyedTable
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Windows start every WEEK_DAYS days; the long window spans MONTH_DAYS days.
WEEK_DAYS = 7
MONTH_DAYS = 30

MEAN_COLUMNS = {
    "avg_precipitation_7d": "double",
    "avg_temperature_7d": "double",
    "avg_humidity_7d": "int",
    "avg_precipitation_30d": "double",
}
WINDOW_FEATURES = KeyedTable(
    "weather/window_features",
    {
        "city": "string",
        "window_start_date": "date",
        **MEAN_COLUMNS,
        "feature_date": "date",
    },
    keys=("city", "window_start_date"),
    period="year(window_start_date)",
)

_FIRST_DAY_EXPR = "min(obs_date) OVER (PARTITION BY city)"


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Count readings and sum each measure per ``city`` and ``obs_date``, treating nulls as 0."""
    return readings.groupBy("city", "obs_date").agg(
        expr("count(*) AS reading_count"),
        *(expr(f"sum(coalesce({measure}, 0)) AS {measure}") for measure in MEASURES),
    )


def with_week_start(
    daily_df: DataFrame, first_day_expr: str = _FIRST_DAY_EXPR
) -> DataFrame:
    """Add ``week_start``, the start date of the city's 7-day window containing ``obs_date``."""
    day_offset = f"datediff(obs_date, {first_day_expr})"
    return daily_df.withColumn(
        "week_start", expr(f"date_sub(obs_date, {day_offset} % {WEEK_DAYS})")
    )


def compute_window_means(
    daily_totals: DataFrame,
    run_date: date = DEFAULT_RUN_DATE,
    first_day_expr: str = _FIRST_DAY_EXPR,
    affected_condition: str = "true",
) -> DataFrame:
    """Compute window features from daily totals, omitting windows with an empty first week.

    If ``daily_totals`` excludes a city's earliest days, ``first_day_expr`` must name a column with
    its first date. Only windows with at least one day matching ``affected_condition`` are returned.
    """
    max_weeks_back = (
        f"({MONTH_DAYS - 1} - datediff(obs_date, week_start)) DIV {WEEK_DAYS}"
    )

    def mean_expr(measure: str, condition: str = "weeks_back = 0") -> str:
        return f"sum({measure}) FILTER (WHERE {condition}) / sum(reading_count) FILTER (WHERE {condition})"

    return (
        with_week_start(filter_valid_readings(daily_totals), first_day_expr)
        .withColumn("weeks_back", expr(f"explode(sequence(0, int({max_weeks_back})))"))
        .groupBy(
            "city",
            expr(
                f"date_sub(week_start, {WEEK_DAYS} * weeks_back) AS window_start_date"
            ),
        )
        .agg(
            expr(f"{mean_expr('precipitation')} AS avg_precipitation_7d"),
            expr(f"{mean_expr('temperature')} AS avg_temperature_7d"),
            # Round to 9 decimals first, or summation order could truncate a mean of 80 to 79.
            expr(f"int(round({mean_expr('humidity')}, 9)) AS avg_humidity_7d"),
            expr(f"{mean_expr('precipitation', 'true')} AS avg_precipitation_30d"),
            expr(f"any({affected_condition}) AS touched"),
        )
        .filter("touched AND avg_precipitation_7d IS NOT NULL")
        .drop("touched")
        .withColumn("feature_date", expr(literal(run_date)))
    )


def build_window_features(weather: DataFrame) -> DataFrame:
    """Compute window features from raw readings."""
    return compute_window_means(compute_daily_totals(with_obs_date(weather)))


def compute_city_means(windows: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each window feature, grouped by lowercased city name."""
    return windows.groupBy(expr("lower(city) AS city")).agg(
        expr("count(*) AS window_count"),
        *(expr(f"avg({column}) AS {column}") for column in MEAN_COLUMNS),
    )


def with_nearest_window(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Add the start date and means of the ``location``'s window starting nearest to ``event_date``.

    Names are matched case-insensitively. Ties are broken by the earlier start date, then by the
    spelling of the city name that sorts first.
    """
    candidates = windows.selectExpr(
        "lower(city) AS place",
        "window_start_date",
        "city",
        *(f"double({column}) AS {column}" for column in MEAN_COLUMNS),
    )
    deduplicated = keep_first(
        candidates, ["place", "window_start_date"], ["city"]
    ).drop("city")
    lookup = NearestLookup(deduplicated, "place", "unix_date(window_start_date)")
    return lookup.attach(events, "lower(location)", "unix_date(event_date)")


def with_mean_features(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Left join the per-city feature means on ``location``, ignoring case and the event date."""
    city_means = broadcast_if_few_rows(compute_city_means(windows).drop("window_count"))
    return events.join(city_means, expr("lower(location) = city"), "left").drop("city")


def update_window_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retire_outdated: bool = False,
) -> DataFrame:
    """Compute every city's 7-day and 30-day means and upsert them into the feature table.

    A late-arriving reading dated before a city's first day shifts its windows. With
    ``retire_outdated``, cities that have readings keep only their newly computed windows. Rows for
    other cities are always preserved.
    """
    ws = Workspace(spark, input_dir, output_dir, run_date=run_date)
    metrics = ObservedMetrics(
        compute_daily_totals(with_obs_date(ws.table("weather"))),
        unreadable="coalesce(sum(IF(obs_date IS NULL, reading_count, 0)), 0)",
    )
    merge_keys = ["city"] if retire_outdated else WINDOW_FEATURES.keys
    merged = ws.merge(
        WINDOW_FEATURES, compute_window_means(metrics.rows, run_date), by=merge_keys
    )
    log.info("Readings with an unreadable time: %d", metrics.values()["unreadable"])
    return merged


def rebuild_window_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite the feature table with windows recomputed from the current input readings."""
    ws = Workspace(spark, input_dir, output_dir, run_date=run_date)
    daily_totals = compute_daily_totals(with_obs_date(ws.table("weather")))
    return ws.write(WINDOW_FEATURES, compute_window_means(daily_totals, run_date))


def refresh_recent_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = date(2022, 1, 1),
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert only the windows that readings on or after ``since`` could have affected.

    If the table doesn't exist yet, it is first backfilled as of that date.
    """
    ws = Workspace(spark, input_dir, output_dir, run_date=run_date)
    daily_totals = compute_daily_totals(with_obs_date(ws.table("weather")))
    if not ws.has(WINDOW_FEATURES):
        daily_totals = checkpoint(daily_totals)
        historical_totals = daily_totals.filter(f"obs_date < {literal(since)}")
        ws.upsert(
            WINDOW_FEATURES, compute_window_means(historical_totals, run_date=since)
        )
    first_affected = literal(since - timedelta(days=MONTH_DAYS - 1))
    recent_windows = compute_window_means(daily_totals, run_date).filter(
        f"window_start_date >= {first_affected}"
    )
    ws.upsert(WINDOW_FEATURES, recent_windows)
    return ws.read(WINDOW_FEATURES)


def average_city_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each city's window features to get fallback values for events without a date."""
    return compute_city_means(
        build_window_features(Workspace(spark, input_dir).table("weather"))
    )
