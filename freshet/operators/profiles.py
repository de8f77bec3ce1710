"""Data profiling: column types, null counts and numeric distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from freshet.functions.expressions import literal, quoted
from freshet.session import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A few times the rank error of ``approx_percentile`` at its default accuracy.
_QUANTILE_MARGIN = 0.0003


def compare_schema(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Report each expected column's actual type and null count, both null if it is missing."""
    actual = dict(df.dtypes)

    def column_check_expr(name: str) -> str:
        actual_type = literal(actual[name]) if name in actual else "NULL"
        null_count = f"count_if({quoted(name)} IS NULL)" if name in actual else "NULL"
        return (
            f"struct({literal(name)} AS column_name, {literal(expected[name])} AS expected_type,"
            f" string({actual_type}) AS actual_type, {actual.get(name) == expected[name]} AS ok,"
            f" count(*) AS row_count, bigint({null_count}) AS null_count)"
        )

    checks = df.selectExpr(
        f"array({', '.join(map(column_check_expr, expected))}) AS findings"
    )
    return checks.selectExpr("inline(findings)")


def _summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return summary statistics per column, with ``cuts`` just below and above each quartile."""
    quantiles = ", ".join(
        f"{q - _QUANTILE_MARGIN}D, {q + _QUANTILE_MARGIN}D" for q in QUARTILES.values()
    )
    summaries = ", ".join(
        f"struct({literal(name)} AS column_name, count({name}) AS value_count,"
        f" count_if({name} IS NULL) AS null_count, avg({name}) AS mean_value,"
        f" stddev_samp({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value,"
        f" approx_percentile({name}, array({quantiles})) AS cuts)"
        for name in columns
    )
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def _compute_exact_quartiles(values: DataFrame, summary: DataFrame) -> DataFrame:
    """Bucket values by the cut points, then rank only the buckets that contain a quartile.

    Both broadcasts are bounded by the schema: one row per column, and a few buckets per column.
    """
    positions = {name: f"({q}D * (value_count - 1))" for name, q in QUARTILES.items()}
    bucket_expr = " + ".join(
        f"int(value > cuts[{i}])" for i in range(2 * len(QUARTILES))
    )
    bucketed = values.join(broadcast(summary), "column_name").selectExpr(
        "column_name", "value_count", f"{bucket_expr} AS bracket", "value"
    )

    def contains_rank(rank: str) -> str:
        return f"{rank} >= below AND {rank} < below + count"

    def value_at(rank: str) -> str:
        return f"max(IF({contains_rank(rank)}, value, NULL))"

    def interpolate(position: str) -> str:
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return f"{low} + ({high} - {low}) * ({position} % 1)"

    ranks = [
        f"{func}({position})"
        for position in positions.values()
        for func in ("floor", "ceil")
    ]
    bucket_offset = (
        "sum(count) OVER (PARTITION BY column_name ORDER BY bracket) - count"
    )
    quartile_buckets = (
        bucketed.groupBy("column_name", "value_count", "bracket")
        .count()
        .withColumn("below", expr(bucket_offset))
        .filter(" OR ".join(map(contains_rank, ranks)))
        .select("column_name", "bracket", "below")
    )
    offset_in_bucket = (
        "sum(count) OVER (PARTITION BY column_name, bracket ORDER BY value) - count"
    )
    return (
        bucketed.join(broadcast(quartile_buckets), ["column_name", "bracket"])
        .groupBy("column_name", "value_count", "bracket", "below", "value")
        .count()
        .withColumn("below", expr(f"below + {offset_in_bucket}"))
        .groupBy("column_name", "value_count")
        .agg(*(expr(f"{interpolate(p)} AS {name}") for name, p in positions.items()))
        .drop("value_count")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample stddev, range and exact interpolated quartiles.

    Spark's ``percentile`` collects all distinct values in one task. Here a sketch is used only to
    narrow the search for the quartiles; the result doesn't depend on its accuracy. ``df`` is
    scanned three times and should be cached or checkpointed.
    """
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    summary = checkpoint(_summarize_columns(numeric_df, columns))
    values = numeric_df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return summary.join(
        _compute_exact_quartiles(values, summary), "column_name", "left"
    ).select(
        "column_name",
        "value_count",
        "null_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
