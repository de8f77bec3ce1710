"""Pivot and unpivot between long format and wide format, stored as columns or map entries.

Spark's planning time doesn't depend on the size of a map, so a table with thousands of labels is
best kept as maps and expanded into columns only on write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal, quoted


def collect_distinct_labels(df: DataFrame, label_col: str) -> list[str]:
    """Collect the sorted, distinct, non-null values of a column, for use as pivot column names."""
    return sorted(row[0] for row in df.select(label_col).dropna().distinct().collect())


def pivot_sums(
    df: DataFrame,
    key: str,
    label_col: str,
    value_col: str,
    labels: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Pivot to one row per key, with the sum of ``value_col`` (0 if none) in a column per label."""
    if not labels:
        return df.select(key).distinct()
    column_names = [prefix + label for label in labels]
    prefixed = df.selectExpr(
        key, f"concat({literal(prefix)}, {label_col}) AS {label_col}", value_col
    )
    return prefixed.groupBy(key).pivot(label_col, column_names).sum(value_col).fillna(0)


def pivot_to_map(df: DataFrame, key: str, label_col: str, value_col: str) -> DataFrame:
    """Pivot to one row per key, with ``value_col`` as a map from each of its labels to the sum."""
    sums = (
        df.dropna(subset=label_col)
        .groupBy(key, label_col)
        .agg(expr(f"sum({value_col}) AS {value_col}"))
    )
    map_expr = f"map_from_entries(collect_list(struct({label_col}, {value_col})))"
    return sums.groupBy(key).agg(expr(f"{map_expr} AS {value_col}"))


def zero_fill_map_expr(map_expr: str, labels: Sequence[str]) -> str:
    """Build SQL that fills a nullable map of sums with 0 for each of ``labels`` without a value."""
    label_array = f"CAST(array({', '.join(map(literal, labels))}) AS ARRAY<STRING>)"
    zeros = f"map_from_arrays({label_array}, array_repeat(0, {len(labels)}))"
    return f"map_zip_with({zeros}, coalesce({map_expr}, map()), (k, zero, sum) -> coalesce(sum, zero))"


def sorted_map_values_expr(map_expr: str) -> str:
    """Build SQL for the values of a map as an array, sorted by map key."""
    return f"sort_array(map_entries({map_expr})).value"


def array_to_column_exprs(
    array_expr: str, labels: Sequence[str], prefix: str
) -> dict[str, str]:
    """Return select expressions, by column name, that expand an array into a column per label."""
    names = (prefix + label for label in labels)
    return {
        name: f"{array_expr}[{i}] AS {quoted(name)}" for i, name in enumerate(names)
    }


def unpivot_map(df: DataFrame, key: str, label_col: str, value_col: str) -> DataFrame:
    """Explode a map column into one row per key and label; the inverse of ``pivot_to_map``."""
    return df.selectExpr(key, f"explode({value_col}) AS ({label_col}, {value_col})")
