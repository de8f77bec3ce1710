"""Collect DataFrame metrics during an existing action to avoid a separate pass over the data."""

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from freshet.session import checkpoint


class ObservedMetrics:
    """Named SQL aggregates collected with ``DataFrame.observe``.

    Use ``rows`` in place of the original DataFrame, run an action that consumes every row, then
    call ``values()``.
    """

    def __init__(self, df: DataFrame, **aggregates: str):
        self._source = df
        self._aggregates = [
            expr(f"{sql} AS {name}") for name, sql in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def values(self) -> dict[str, Any]:
        """Return the metrics by name, recomputing them if the observation is unavailable."""
        try:
            observed = self._observation.get
        except Py4JJavaError:
            # Spark drops the observation when it prunes an empty branch of the query plan.
            observed = None
        return observed or self._source.agg(*self._aggregates).first().asDict()


def checkpoint_with_tally(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the named SQL aggregates in the same pass."""
    metrics = ObservedMetrics(df, **aggregates)
    checkpointed = checkpoint(metrics.rows)
    return checkpointed, metrics.values()
