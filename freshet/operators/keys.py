"""Key-based operations: deduplication, uniqueness checks, anti-joins, updates and diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import quoted


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    count_as: str | None,
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    aggregates = [f"{agg_func}({name}, {sort_key}) AS {name}" for name in value_cols]
    if count_as:
        aggregates.append(f"count(*) AS {count_as}")
    return df.groupBy(*keys).agg(*map(expr, aggregates))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by the non-null ``order_by`` columns.

    If set, ``count_as`` names a column for each key's row count. Null keys compare equal. Partial
    aggregation leaves one row per key and task before the shuffle, however many duplicates a key
    has.
    """
    return _deduplicate(df, keys, order_by, "min_by", count_as)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate like ``keep_first``, but keep the last row by ``order_by``."""
    return _deduplicate(df, keys, order_by, "max_by", None)


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` with an example key if ``df`` has duplicate keys."""
    duplicate_key = df.groupBy(*keys).count().filter("count > 1").drop("count").first()
    if duplicate_key is not None:
        raise ValueError(f"{what}: more than one row for {duplicate_key.asDict()}")


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key doesn't occur in ``other``. Null keys compare equal."""
    other_keys = other.selectExpr(*(f"{key} AS _listed_{key}" for key in keys))
    join_condition = " AND ".join(f"{key} <=> _listed_{key}" for key in keys)
    return df.join(other_keys, expr(join_condition), "left_anti")


def update_matching(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Update ``column`` in the rows that match ``updates``, adding the column if it is missing.

    A null in an update overwrites the old value. Unmatched updates are ignored, not inserted.
    """
    old_value = column if column in target.columns else "NULL"
    new_values = updates.selectExpr(*keys, f"struct({column} AS value) AS _update")
    return (
        target.join(new_values, list(keys), "left")
        .withColumn(column, expr(f"IF(_update IS NULL, {old_value}, _update.value)"))
        .drop("_update")
    )


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from ``old`` to ``new``, with deleted keys flagged as ``removed``."""
    value_struct = (
        f"struct({', '.join(quoted(name) for name in new.columns if name not in keys)})"
    )
    return (
        old.selectExpr(*keys, f"{value_struct} AS _old")
        .join(new.selectExpr(*keys, f"{value_struct} AS _new"), list(keys), "full")
        .filter("NOT _old <=> _new")
        .selectExpr(*keys, "_new.*", "_new IS NULL AS removed")
    )
