"""Validate gazetteer places against state boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.sizing import broadcast_if_source_small, spread
from freshet.plans.states import with_containing_states
from freshet.workspace import Workspace


def _load_places_with_states(ws: Workspace) -> DataFrame:
    places = spread(ws.table("gazetteer"))
    return with_containing_states(places, "longitude", "latitude", ws.table("states"))


def locate_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per place and containing state.

    A place on a shared border matches several states. An unmatched place gets a null state.
    """
    return _load_places_with_states(Workspace(spark, input_dir)).selectExpr(
        "place_id",
        "explode_outer(holders) AS state_name",
        "size(holders) AS match_count",
    )


def audit_admin_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per admin code, how often the code agrees with the state boundaries.

    Geocoding gives admin codes precedence over boundaries.
    """
    ws = Workspace(spark, input_dir)
    states = ws.table("states")
    code_lookup = broadcast_if_source_small(
        states.select("admin1_code", "state_name"), states
    )
    conditions = {
        "no_coordinates": "latitude IS NULL OR longitude IS NULL",
        "agree_count": "array_contains(holders, state_name)",
        "elsewhere_count": "size(holders) > 0",
        "outside_count": "true",
    }
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in conditions.items()
    )
    return (
        _load_places_with_states(ws)
        .join(code_lookup, "admin1_code", "left")
        .withColumn("finding", expr(f"CASE {when_clauses} END"))
        .groupBy("admin1_code", "state_name")
        .agg(
            expr("count(*) AS place_count"),
            *(expr(f"count_if(finding = '{name}') AS {name}") for name in conditions),
        )
    )
