"""Connected components of a graph with local edges, such as those between events close in time."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from freshet.operators.sizing import broadcast_if_few_rows
from freshet.reporting import checkpoint_with_tally

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_PER_MERGE = 256


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list, and the smallest node connected to each."""
    nodes, indices = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    src, dst = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _find_block_roots(links: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(
        links["source"].to_numpy(), links["target"].to_numpy()
    )
    block = np.full(len(nodes), links["block"][0].as_py())
    return pa.table({"node": nodes, "root": roots, "block": block})


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest connected node.

    ``links`` has the bigint columns ``source``, ``target`` and ``block``. Blocks must be numbered
    from zero, contain a bounded number of edges, and share nodes only with adjacent blocks.

    Each block is solved independently. The remaining edges, between roots of adjacent blocks, form
    a much smaller graph, which is solved recursively with wider blocks. The number of passes
    therefore doesn't depend on the size or diameter of a component.
    """
    window = "OVER (PARTITION BY node ORDER BY root)"
    block_roots, stats = checkpoint_with_tally(
        links.groupBy("block")
        .applyInArrow(_find_block_roots, "node bigint, root bigint, block bigint")
        .selectExpr(
            "*", f"first(root) {window} AS component", f"row_number() {window} AS copy"
        ),
        seams="count_if(root != component)",
    )
    labels = block_roots.filter("copy = 1").select("node", "component")
    if not stats["seams"]:
        return labels
    boundary_edges = block_roots.filter("root != component").selectExpr(
        "root AS source",
        "component AS target",
        f"block DIV {BLOCKS_PER_MERGE} AS block",
    )
    merged = connected_components(boundary_edges.distinct()).toDF("component", "merged")
    joined = labels.join(
        broadcast_if_few_rows(merged, 2 * stats["seams"]), "component", "left"
    )
    return joined.selectExpr("node", "coalesce(merged, component) AS component")
