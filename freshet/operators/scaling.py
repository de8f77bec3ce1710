"""Min-max scaling of scalar columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal

Ranges = dict[str, Sequence[float | None]]


def compute_count_and_ranges(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, Ranges]:
    """Compute the row count and each column's minimum and maximum in a single pass."""
    min_max_exprs = (f"array(min({name}), max({name}))" for name in columns)
    row_count, *bounds = df.selectExpr("count(*)", *min_max_exprs).first()
    return row_count, dict(zip(columns, bounds))


def scale_by_ranges(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Scale columns so that their ``ranges`` map to [0, 1].

    Out-of-range values aren't clipped. A column with a constant or null range becomes 0, whereas
    Spark ML's ``MinMaxScaler`` would give 0.5. Nulls stay null.
    """

    def scale_expr(name: str, low: float | None, high: float | None) -> str:
        if low == high:
            return f"IF({name} IS NULL, NULL, 0D)"
        return f"({name} - {literal(low)}) / {literal(high - low)}"

    return df.withColumns(
        {name: expr(scale_expr(name, *bounds)) for name, bounds in ranges.items()}
    )


def min_max_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Min-max scale columns using their ranges in ``fit_on``, which defaults to ``df``."""
    return scale_by_ranges(
        df, compute_count_and_ranges(df if fit_on is None else fit_on, columns)[1]
    )
