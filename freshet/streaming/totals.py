"""Running totals persisted in a table instead of in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def merge_batch_totals(
    stored_totals: DataFrame,
    batch_totals: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Idempotently add a micro-batch's totals to the stored totals.

    Both inputs have one row per key, and all non-key columns of ``batch_totals`` are sums. Each
    stored row also records the last ``batch`` applied to it, and ignores that batch or an earlier
    one. The result covers the keys of both inputs and flags rows to be written as ``changed``.
    """
    combined = stored_totals.selectExpr("*", "false AS _added").unionByName(
        batch_totals.selectExpr("*", f"{batch_id:d}L AS batch", "true AS _added")
    )
    already_applied = f"any(NOT _added AND batch >= {batch_id})"
    sum_exprs = (
        f"IF({already_applied}, sum({name}) FILTER (WHERE NOT _added), sum({name})) AS {name}"
        for name in batch_totals.drop(*keys).columns
    )
    agg_exprs = (
        *sum_exprs,
        "max(batch) AS batch",
        f"any(_added) AND NOT {already_applied} AS changed",
    )
    return combined.groupBy(*keys).agg(*map(expr, agg_exprs))
