"""Spark SQL views over the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import quoted
from freshet.plans.serving.dashboard import (
    EXPORTED_TABLES,
    SERVING_TABLES,
    publish_serving_tables,
)
from freshet.plans.training.features import FEATURE_SOURCES
from freshet.workspace import Workspace


def register_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the dashboard tables, register them as SQL views, and return the list of views.

    Each of ``socioeconomic``, ``image_features`` and ``weather_features`` gets two views.
    ``serving_<name>`` reads the serving table. It lists the files again on every query, so it
    reflects later runs from any session. ``records_<name>`` holds the records that the dashboard
    fetches from that feature table, as of registration.

    The views are session-scoped. If ``database`` is given, the serving views are also persisted in
    the catalog for other sessions and SQL clients.
    """
    ws = Workspace(spark, input_dir, output_dir)
    ws.update(dict.fromkeys(SERVING_TABLES.values(), publish_serving_tables))
    feature_dfs = dict(zip(FEATURE_SOURCES, ws.need(FEATURE_SOURCES), strict=True))
    view_paths = {}
    for name, table in SERVING_TABLES.items():
        query = (
            f"SELECT {', '.join(table.columns)} FROM parquet.{quoted(ws.path(table))}"
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW serving_{name} AS {query}")
        if database:
            spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.serving_{name} AS {query}"
            )
        view_paths[f"serving_{name}"] = ws.path(table)
    for name, table in EXPORTED_TABLES.items():
        feature_dfs[table].drop("feature_date").createOrReplaceTempView(
            f"records_{name}"
        )
        view_paths[f"records_{name}"] = ws.path(table)
    return spark.createDataFrame(
        list(view_paths.items()), "view_name string, folder string"
    )


def query_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sql: str = "SELECT * FROM serving_weather_features",
) -> DataFrame:
    """Run a SQL query against the views created by ``register_views``."""
    register_views(spark, input_dir, output_dir)
    return spark.sql(sql)
