"""Data quality reports for the weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.profiles import QUARTILES
from freshet.plans.weather.daily import filter_valid_readings, with_obs_date
from freshet.plans.weather.features import WEEK_DAYS, with_week_start
from freshet.settings import MEASURES
from freshet.workspace import Workspace

# The relative rank error of an approximate quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def count_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per column and unparseable timestamps in the weather table."""
    invalid_conditions = {"obs_time": "obs_time IS NOT NULL AND obs_date IS NULL"}
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count_if({name} IS NULL) AS null_count,"
        f" count_if({invalid_conditions.get(name, 'false')}) AS invalid_count)"
        for name in ("city", "obs_time", *MEASURES)
    )
    readings = with_obs_date(Workspace(spark, input_dir).table("weather"))
    return readings.selectExpr(f"array({count_structs}) AS findings").selectExpr(
        "inline(findings)"
    )


def reconcile_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each city's reading counts alongside its feature window count and date range."""
    readings = with_obs_date(Workspace(spark, input_dir).table("weather"))
    return (
        with_week_start(readings.groupBy("city", "obs_date").count())
        .withColumn("week_start", expr("IF(city IS NULL, NULL, week_start)"))
        .groupBy("city")
        .agg(
            expr("sum(count) AS reading_count"),
            expr("sum(IF(obs_date IS NULL, count, 0)) AS unreadable_count"),
            expr("count(DISTINCT week_start) AS window_count"),
            expr("min(week_start) AS first_window"),
            expr("max(week_start) AS last_window"),
        )
    )


def find_window_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps of consecutive 7-day windows where a city has no readings, and so no features."""
    readings = filter_valid_readings(
        with_obs_date(Workspace(spark, input_dir).table("weather"))
    )
    previous_week_expr = "lag(week_start) OVER (PARTITION BY city ORDER BY obs_date)"
    return (
        with_week_start(readings.select("city", "obs_date").distinct())
        .withColumn("gap_start", expr(f"date_add({previous_week_expr}, {WEEK_DAYS})"))
        .filter("gap_start < week_start")
        .selectExpr(
            "city",
            "gap_start",
            f"int(datediff(week_start, gap_start) DIV {WEEK_DAYS}) AS window_count",
            "obs_date AS resumed_on",
        )
    )


def profile_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each city's measures, approximating quartiles with sketches merged across tasks."""
    percentiles = ", ".join(map(str, QUARTILES.values()))
    profile_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count, min({name}) AS min_value,"
        f" max({name}) AS max_value, avg({name}) AS mean_value,"
        f" approx_percentile({name}, array({percentiles}), {QUANTILE_ACCURACY}) AS quartiles)"
        for name in MEASURES
    )
    quartile_exprs = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return (
        Workspace(spark, input_dir)
        .table("weather")
        .filter("city IS NOT NULL")
        .groupBy("city")
        .agg(expr(f"array({profile_structs}) AS profiles"))
        .selectExpr("city", "inline(profiles)")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (quartiles)", *quartile_exprs)
    )
