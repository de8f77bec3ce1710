"""Cluster flood events on the same or consecutive days in the same or adjacent states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.geometry import vertices
from freshet.operators.components import connected_components
from freshet.operators.sizing import broadcast_if_source_small, enable_skew_join
from freshet.plans.floods.events import EVENT_KEY, load_flood_events
from freshet.session import checkpoint
from freshet.workspace import Workspace

# Graph edges are grouped into blocks of this many days. One event per state and day bounds their size.
DAYS_PER_BLOCK = 128


def _node_id_expr(day: str, state_index: str) -> str:
    return f"shiftleft(bigint({day}), 32) + {state_index}"


def _build_state_adjacency(states: DataFrame) -> DataFrame:
    """Return ``(list_pos, neighbour)`` pairs of states sharing a vertex, including self-pairs."""
    return (
        states.selectExpr("list_pos", f"inline({vertices('geom')})")
        .groupBy("x", "y")
        .agg(expr("collect_set(list_pos) AS meeting"))
        .selectExpr("meeting", "explode(meeting) AS list_pos")
        .selectExpr("list_pos", "explode(meeting) AS neighbour")
        .distinct()
    )


def event_clusters(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return each dated event with its cluster's first event, event count and state count."""
    state_indices = broadcast_if_source_small(
        states.selectExpr("state_name AS location", "list_pos"), states
    )
    nodes = checkpoint(
        events.filter("event_date IS NOT NULL")
        .join(state_indices, "location")
        .selectExpr(
            *EVENT_KEY, "list_pos", "datediff(event_date, DATE '0001-01-01') AS day"
        )
        .withColumn("node", expr(_node_id_expr("day", "list_pos")))
    )
    same_or_next_day = f"array({_node_id_expr('day', 'neighbour')}, {_node_id_expr('day + 1', 'neighbour')})"
    edges = (
        nodes.join(
            broadcast_if_source_small(_build_state_adjacency(states), states),
            "list_pos",
        )
        .selectExpr(
            "node AS source",
            f"explode({same_or_next_day}) AS target",
            f"day DIV {DAYS_PER_BLOCK} AS block",
        )
        .filter("source < target")
        .join(nodes.selectExpr("node AS target"), "target", "left_semi")
    )
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        *EVENT_KEY, "coalesce(component, node) AS cluster"
    )
    cluster_stats = (
        members.groupBy("cluster", "location")
        .agg(expr("min(event_date) AS first_date"), expr("count(*) AS events"))
        .groupBy("cluster")
        .agg(
            expr("min(first_date) AS cluster_date"),
            expr("min(struct(first_date, location)).location AS cluster_location"),
            expr("sum(events) AS cluster_events"),
            expr("count(*) AS cluster_states"),
        )
    )
    return members.join(enable_skew_join(cluster_stats), "cluster").drop("cluster")


def cluster_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster events at most one day apart in the same or adjacent states."""
    ws = Workspace(spark, input_dir, output_dir)
    return event_clusters(load_flood_events(ws), ws.table("states"))
