"""Lookups against the states reference table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.operators.sizing import broadcast_if_source_small
from freshet.operators.spatial import with_containing_polygons


def select_monitored_states(states: DataFrame, *exprs: str) -> DataFrame:
    """Filter to the monitored states and select ``exprs``."""
    return states.filter("monitored").selectExpr(*exprs)


def build_monitored_lookup(states: DataFrame, *exprs: str) -> DataFrame:
    """Return ``select_monitored_states`` as a join lookup, broadcast if ``states`` is small."""
    return broadcast_if_source_small(select_monitored_states(states, *exprs), states)


def with_containing_states(
    points: DataFrame, lon: str, lat: str, states: DataFrame
) -> DataFrame:
    """Add ``holders``: the sorted names of all states whose polygons contain the point."""
    return with_containing_polygons(points, lon, lat, states, "state_name")


def with_place(df: DataFrame, states: DataFrame) -> DataFrame:
    """Replace ``city`` with ``place``, mapping each monitored capital to its state name."""
    capitals = build_monitored_lookup(states, "capital AS city", "state_name")
    return (
        df.join(capitals, "city", "left")
        .withColumn("place", expr("coalesce(state_name, city)"))
        .drop("city", "state_name")
    )
