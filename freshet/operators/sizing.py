"""Size-based join and partitioning strategies."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from freshet.functions.expressions import literal, quoted
from freshet.reporting import checkpoint_with_tally

# Broadcast thresholds: compressed size on disk, size in memory, and row count.
BROADCAST_LIMIT_BYTES = 16 * 2**20
BROADCAST_LIMIT_MEMORY = 64 * 2**20
BROADCAST_LIMIT_ROWS = 1_000_000

# Keys with at least this fraction of the rows are salted. Adaptive execution handles milder skew.
HOT_KEY_FRACTION = 0.01

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

# Input below the minimum isn't worth its own task; above the maximum, a scan is parallel enough.
_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 2**25


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the file size of ``df``, scaled to its selected columns. Very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is within the broadcast size limit."""
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def enable_skew_join(lookup: DataFrame) -> DataFrame:
    """Let adaptive execution split skewed partitions of the table that ``lookup`` is joined to.

    Skew join optimization applies only when both sides come directly from a shuffle, which a
    lookup that was just grouped by the join key would otherwise skip.
    """
    return lookup.hint("rebalance")


def broadcast_if_source_small(lookup: DataFrame, source: DataFrame) -> DataFrame:
    """Broadcast ``lookup`` if the stored table ``source``, which bounds its size, is small.

    Otherwise, fall back to a shuffle join with skew handling.
    """
    return broadcast(lookup) if is_broadcastable(source) else enable_skew_join(lookup)


def _memory_size_expr(value: str, kind: DataType) -> str:
    """Build SQL estimating a value's size: eight bytes per scalar, plus string or binary length."""
    match kind:
        case StructType():
            field_sizes = (
                _memory_size_expr(f"{value}.{quoted(f.name)}", f.dataType) for f in kind
            )
            return f"({' + '.join(field_sizes)})"
        case ArrayType():
            element_size = _memory_size_expr("element", kind.elementType)
            return f"coalesce(aggregate({value}, 8L, (total, element) -> total + {element_size}), 8L)"
        case MapType():
            keys_size = _memory_size_expr(f"map_keys({value})", ArrayType(kind.keyType))
            values_size = _memory_size_expr(
                f"map_values({value})", ArrayType(kind.valueType)
            )
            return f"({keys_size} + {values_size})"
        case StringType() | BinaryType():
            return f"(8L + coalesce(octet_length({value}), 0))"
    return "8L"


def broadcast_if_within_bytes(lookup: DataFrame, max_bytes: int) -> DataFrame:
    """Broadcast ``lookup`` if its size bound fits the memory limit; otherwise use a skew join."""
    return (
        broadcast(lookup)
        if max_bytes <= BROADCAST_LIMIT_MEMORY
        else enable_skew_join(lookup)
    )


def materialize_lookup(
    lookup: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``lookup`` and return it with its metrics, including ``aggregates``.

    It is broadcast if within the row and memory limits, or else shuffled with skew handling.
    """
    column_sizes = (
        _memory_size_expr(quoted(column.name), column.dataType)
        for column in lookup.schema
    )
    checkpointed, metrics = checkpoint_with_tally(
        lookup,
        _rows="count(*)",
        _bytes=f"coalesce(sum({' + '.join(column_sizes)}), 0)",
        **aggregates,
    )
    within_limits = (
        metrics["_rows"] <= BROADCAST_LIMIT_ROWS
        and metrics["_bytes"] <= BROADCAST_LIMIT_MEMORY
    )
    return (
        broadcast(checkpointed) if within_limits else enable_skew_join(checkpointed)
    ), metrics


def broadcast_if_few_rows(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``lookup`` if it is small, measuring it eagerly unless ``max_rows`` is given.

    Use this for a lookup aggregated from a large table, whose size Spark would learn only after
    starting to shuffle the other side. ``max_rows`` is an upper bound and assumes narrow rows.
    Above the limit, fall back to a shuffle join with skew handling.
    """
    if max_rows is None:
        return materialize_lookup(lookup)[0]
    return (
        broadcast(lookup)
        if max_rows <= BROADCAST_LIMIT_ROWS
        else enable_skew_join(lookup)
    )


def find_hot_keys(keys: DataFrame) -> list[str]:
    """Return up to 100 frequent values of a single string column. May include false positives."""
    return keys.dropna().freqItems(keys.columns, HOT_KEY_FRACTION).first()[0]


def salted_left_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot_keys: list[str]
) -> DataFrame:
    """Left-join two large tables, salting null keys and ``hot_keys`` by a hash of the fact row.

    Only the lookup rows for those keys are replicated, once per salt.
    """
    is_hot = (
        f"{key} IS NULL OR {key} IN ({', '.join(map(literal, hot_keys)) or 'NULL'})"
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = f"IF({is_hot}, {SALTS_PER_TASK * num_partitions}, 1)"
    salted_facts = facts.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by an unskewed key before compute-heavy work.

    Adaptive execution only considers size, and would coalesce a small table into one partition.
    """
    return (
        df.repartition(_get_default_parallelism(df), key)
        if is_broadcastable(df)
        else df.repartition(key)
    )


def repartition_for_write(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Repartition for a partitioned write: one file per small partition, many per large one.

    A small table uses all cores, since creating its directories takes longer than writing its data.
    """
    if is_broadcastable(df):
        return df.repartitionByRange(_get_default_parallelism(df), column, row_id)
    return df.hint("rebalance", column)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work; leave a large one unchanged."""
    size_bytes = estimate_size_bytes(df)
    parallelism = _get_default_parallelism(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _MAX_TASK_BYTES * parallelism
        else df
    )
