"""Globally ordered row numbers for tables of any size."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame

from freshet.session import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Checkpoint ``df`` sorted by ``order_by`` and add a 0-based row number as ``output_col``.

    An unpartitioned window would run in a single task. Instead, each task sorts one range
    partition, and only the partition sizes are collected to the driver to compute offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    with_partition_id = sorted_df.selectExpr(
        "*", f"int(shiftright(_place, {_ROW_BITS})) AS _range"
    )
    sizes = dict(with_partition_id.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return with_partition_id.selectExpr(
        "* EXCEPT (_place, _range)",
        f"{offset_expr} + _place % {2**_ROW_BITS} AS {output_col}",
    )
