"""Incremental refresh from the four weather collectors to the serving tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.plans.serving.views import register_views
from freshet.plans.training.features import FEATURE_TABLE, refresh_collected_features
from freshet.plans.weather.features import WINDOW_FEATURES
from freshet.plans.weather.observations import COLLECTORS
from freshet.settings import DEFAULT_RUN_DATE
from freshet.workspace import Workspace


def refresh_collected(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Propagate newly landed weather data to the training tables and the serving views.

    The stored outputs then match those of a full rebuild. New polls are appended to the log; every
    other step runs only if its upstream data has changed.

    Returns a summary of the stored data per city: reading counts by collector, window statistics,
    the training row count, and the mean 30-day precipitation queried from the serving table.
    """
    ws, readings = refresh_collected_features(
        Workspace(spark, input_dir, output_dir), run_date
    )
    register_views(spark, ws.input_dir, ws.output_dir)
    source_counts = readings.groupBy("city").agg(
        *(
            expr(f"count_if(source = '{source}') AS {source}_count")
            for source in COLLECTORS
        )
    )
    windows_by_city = ws.read(WINDOW_FEATURES).groupBy("city")
    window_stats = windows_by_city.agg(
        expr("count(*) AS window_count"),
        expr("min(window_start_date) AS first_window"),
        expr("avg(avg_temperature_7d) AS window_temperature"),
    )
    training_counts = (
        ws.read(FEATURE_TABLE)
        .groupBy("location")
        .agg(expr("count(*) AS training_count"))
    )
    serving_stats = spark.sql(
        "SELECT location, avg(avg_precipitation_30d) AS served_precipitation"
        " FROM serving_weather_features GROUP BY location"
    )
    summary = (
        source_counts.join(window_stats, "city", "full")
        .withColumn("location", expr("lower(city)"))
        .join(training_counts, "location", "left")
        .join(serving_stats, "location", "left")
        .drop("location")
    )
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_count")]
    )
