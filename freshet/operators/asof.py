"""Nearest-match (as-of) joins along a single axis, such as time or latitude."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.reporting import checkpoint_with_tally

BUCKETS = 128


class NearestLookup:
    """A lookup table with a ``key`` column and a numeric ``position``, for nearest-match joins.

    Expects at most one row per key and position, and coarse positions such as days or grid lines.
    Each row covers the interval between the midpoints to its neighbours, and is replicated to
    every bucket of the axis that the interval overlaps. The other side of the join is therefore
    read once, is never sorted by key, and is matched in an equi-join that spreads a hot key across
    the buckets.
    """

    def __init__(self, lookup_df: DataFrame, key: str, position: str):
        window = "OVER (PARTITION BY _key ORDER BY _at)"
        intervals, stats = checkpoint_with_tally(
            lookup_df.selectExpr(
                f"* EXCEPT ({key})", f"{key} AS _key", f"double({position}) AS _at"
            )
            .filter("_at IS NOT NULL")
            .selectExpr(
                "*",
                f"coalesce((lag(_at) {window} + _at) / 2, double('-inf')) AS _from",
                f"coalesce((lead(_at) {window} + _at) / 2, double('inf')) AS _to",
            ),
            low="coalesce(min(_at), 0)",
            high="coalesce(max(_at), 0) + 1",
            max_filed=f"count(*) + {BUCKETS + 1} * count_if(_to = double('inf'))",
        )
        self._extent = f"{literal(stats['low'])}, {literal(stats['high'])}"
        buckets = f"explode(sequence({self._bucket('_from')}, {self._bucket('_to')})) AS _bucket"
        self._filed = broadcast_if_few_rows(
            intervals.selectExpr("*", buckets), stats["max_filed"]
        )

    def _bucket(self, position: str) -> str:
        return f"width_bucket({position}, {self._extent}, {BUCKETS})"

    def attach(
        self,
        df: DataFrame,
        key: str,
        position: str,
        ties: Literal["lower", "higher"] = "lower",
    ) -> DataFrame:
        """Left-join each row to the nearest lookup row with the same key, at any distance.

        ``key`` and ``position`` are SQL expressions over ``df``. Nulls never match, and unmatched
        rows get nulls in the lookup columns.
        """
        lower_op, upper_op = (">", "<=") if ties == "lower" else (">=", "<")
        join_condition = (
            f"{key} = _key AND {self._bucket(position)} = _bucket"
            f" AND {position} {lower_op} _from AND {position} {upper_op} _to"
        )
        joined = df.join(self._filed, expr(join_condition), "left")
        return joined.drop("_key", "_at", "_from", "_to", "_bucket")
