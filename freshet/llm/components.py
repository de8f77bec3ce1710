"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from freshet.operators.components import find_component_roots
from freshet.operators.sizing import enable_skew_join
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

LINKS_PER_TASK = 100_000


def reduce_to_stars(sources: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce each component to a star graph, with an edge from each node to its smallest node."""
    nodes, roots = find_component_roots(sources, targets)
    is_non_root = nodes != roots
    return {"source": nodes[is_non_root], "target": roots[is_non_root]}


def _label_locally(links: pa.Table) -> pa.Table:
    return pa.table(
        reduce_to_stars(links["source"].to_numpy(), links["target"].to_numpy())
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(enable_skew_join(labels.toDF(column, "_label")), column, "left")
    return joined.withColumn(column, expr(f"coalesce(_label, {column})")).drop("_label")


def label_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return a component ``label`` per ``node``, given bigint ``source`` and ``target`` edges.

    The label is a representative node of the component, which itself has no output row.

    Each pass rehashes the nodes and merges each into its lowest-hash neighbour, using only partial
    aggregates and joins whose hot keys can be split. This removes a constant fraction of the nodes
    for any graph topology. Once at most ``links_per_task`` edges remain, one task solves the rest.
    """
    links, stats = checkpoint_with_tally(
        links.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct(),
        links="count(*)",
    )
    if stats["links"] <= links_per_task:
        stars = links.groupBy(lit(True)).applyInArrow(
            _label_locally, "source bigint, target bigint"
        )
        return checkpoint(stars.toDF("node", "label"))
    adjacency = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    merges = checkpoint(
        adjacency.filter(f"xxhash64({seed}, other) < xxhash64({seed}, node)")
        .groupBy("node")
        .agg(expr(f"min_by(other, xxhash64({seed}, other)) AS label"))
    )
    contracted_links = relabel(relabel(links, "source", merges), "target", merges)
    contracted_labels = label_components(contracted_links, links_per_task, seed + 1)
    nodes = adjacency.selectExpr("node", "node AS label").distinct()
    labels = relabel(relabel(nodes, "label", merges), "label", contracted_labels)
    return checkpoint(labels.filter("node != label").select("node", "label"))
