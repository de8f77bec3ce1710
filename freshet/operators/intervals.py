"""Merge overlapping time spans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.times import truncate_to_hour
from freshet.session import checkpoint

_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _merge_spans_by_partition(
    spans: DataFrame, key: str, partition_expr: str
) -> DataFrame:
    """Merge overlapping spans within each group of ``key`` and ``partition_expr``."""
    window = f"PARTITION BY {key}, part ORDER BY span_start"
    island_start = "IF(span_start <= reach, NULL, span_start)"
    return (
        spans.withColumn("part", expr(partition_expr))
        .withColumn("reach", expr(f"max(span_end) OVER ({window} {_PRECEDING_ROWS})"))
        .withColumn("opened", expr(f"max({island_start}) OVER ({window})"))
        .groupBy(key, "part", "opened")
        .agg(expr("max(span_end) AS span_end"), expr("sum(weight) AS weight"))
        .selectExpr(key, "opened AS span_start", "span_end", "weight")
    )


def merge_overlapping_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge each key's spans that overlap or touch, directly or transitively.

    Rows have ``key``, the timestamps ``span_start`` and ``span_end``, and a ``weight`` that is
    summed. To avoid sending all of a key's spans to one task, they are first merged per start
    hour, together with a zero-weight span for any carryover from earlier hours. Only the merged
    spans that touch an hour boundary, at most two per hour, are then merged by key.
    """
    spans = checkpoint(spans)
    hour = truncate_to_hour("span_start")
    carryover_spans = (
        spans.groupBy(key, expr(f"{hour} AS hour"))
        .agg(expr("max(span_end) AS last_end"))
        .selectExpr(
            key,
            "hour AS span_start",
            f"max(last_end) OVER (PARTITION BY {key} ORDER BY hour {_PRECEDING_ROWS}) AS span_end",
            "0L AS weight",
        )
        .filter("span_end >= span_start")
    )
    hourly_spans = _merge_spans_by_partition(
        spans.unionByName(carryover_spans), key, hour
    )
    inside_hour = f"span_start > {hour} AND span_end < {hour} + INTERVAL 1 HOUR"
    return _merge_spans_by_partition(
        hourly_spans, key, f"IF({inside_hour}, {hour}, NULL)"
    )
