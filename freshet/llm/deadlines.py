"""Earliest-deadline-first scheduling of any number of blocks, using bounded window partitions.

Blocks are ranked by deadline, and each slot is assigned the lowest rank pending at its time. That
rank is resolved one digit at a time. Within a group of blocks and slots that share a rank prefix,
blocks whose next digit is below ``d`` take every slot unless none of them is pending. That happens
exactly when their release count minus the slot count reaches a new minimum. A running sum and a
running minimum for each ``d`` therefore determine every slot's next digit.

Large groups are scanned in chunks, identified by the ``stretch`` column. The only state a chunk
needs from earlier chunks is the backlog of pending blocks, which is derived from their totals and
minimums. Slots are never replayed, so it doesn't matter how long a block stays pending.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.operators.numbering import add_global_row_number
from freshet.session import checkpoint

_DIGIT_BITS = 3

# A window partition holds at most this many blocks and as many slots. Must be a power of eight.
WINDOW_BLOCKS = 8**4

_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_STRETCH_WINDOW = "PARTITION BY stretch, prefix ORDER BY time, is_slot"
_PREFIX_WINDOW = "PARTITION BY prefix ORDER BY stretch"


def _with_balances(events: DataFrame, shift: int, digits: range) -> DataFrame:
    """Add a running balance per digit within each chunk: releases below that digit minus slots."""
    digit = f"shiftright(rank, {shift}) % {1 << _DIGIT_BITS}"
    window = f"OVER ({_STRETCH_WINDOW} {_THROUGH_CURRENT_ROW})"
    return events.selectExpr(
        "*", f"shiftright(rank, {shift + _DIGIT_BITS}) AS prefix"
    ).selectExpr(
        "*",
        *(
            f"sum(IF(is_slot, -1, int({digit} < {d}))) {window} AS balance{d}"
            for d in digits
        ),
    )


def _compute_backlogs(balances: DataFrame, digits: range) -> DataFrame:
    """Count the blocks below each digit that are still ``waiting`` at the start of each chunk."""
    chunk_stats = balances.groupBy("stretch", "prefix").agg(
        *(expr(f"min(balance{d}) AS low{d}") for d in digits),
        *(
            expr(f"max(struct(time, is_slot, balance{d})).balance{d} AS total{d}")
            for d in digits
        ),
    )
    window = f"OVER ({_PREFIX_WINDOW} {_PRECEDING_ROWS})"
    backlogs = ", ".join(
        f"start{d} - least(0, min(start{d} + low{d}) {window})" for d in digits
    )
    return chunk_stats.selectExpr(
        "*", *(f"coalesce(sum(total{d}) {window}, 0) AS start{d}" for d in digits)
    ).selectExpr("stretch", "prefix", f"array({backlogs}) AS waiting")


def _with_next_digit(
    balances: DataFrame, shift: int, digits: range, backlogs: str
) -> DataFrame:
    """Add the next digit to each slot's rank: the number of balances at a new minimum there."""
    prior_min = f"least(-{backlogs}[{{d}} - 1], min(balance{{d}}) OVER ({_STRETCH_WINDOW} {_PRECEDING_ROWS}))"
    digit = " + ".join(f"bigint(balance{d} < {prior_min.format(d=d)})" for d in digits)
    rank = f"IF(is_slot, rank + shiftleft({digit}, {shift}), rank) AS rank"
    return balances.selectExpr("stretch", "time", "is_slot", rank)


def earliest_deadline_first(
    blocks: DataFrame, num_blocks: int, *ties: str
) -> DataFrame:
    """Assign a ``slot`` to each of ``num_blocks`` blocks with a ``release`` and a ``deadline``.

    Slots are numbered from 0. Each goes to the released block with the earliest deadline, with the
    ``ties`` columns as tie-breakers. The release times must not leave any slot idle.
    """
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Spark would size partitions by bytes, but these rows are small relative to their compute cost.
    num_partitions = min(num_blocks // WINDOW_BLOCKS + 1, shuffle_partitions)
    ranked = add_global_row_number(blocks, "rank", "deadline", *ties)
    # Each block emits two events: its own release, and one of the slots.
    events = ranked.selectExpr(
        "stack(2, release, false, rank, rank, true, 0L) AS (time, is_slot, rank)"
    )
    digit_passes = [
        (shift, range(1, min((num_blocks - 1 >> shift) + 1, 1 << _DIGIT_BITS)))
        for shift in reversed(
            range(0, max(num_blocks - 1, 0).bit_length(), _DIGIT_BITS)
        )
    ]
    if num_blocks > WINDOW_BLOCKS:
        events = add_global_row_number(
            events, "turn", "time", "is_slot", "rank"
        ).selectExpr("* EXCEPT (turn)", f"turn DIV {2 * WINDOW_BLOCKS} AS stretch")
    while digit_passes and 1 << digit_passes[0][0] >= WINDOW_BLOCKS:
        shift, digits = digit_passes.pop(0)
        balances = _with_balances(
            events.repartition(num_partitions, "stretch"), shift, digits
        )
        with_backlogs = balances.join(
            _compute_backlogs(balances, digits), ["stretch", "prefix"]
        )
        events = checkpoint(_with_next_digit(with_backlogs, shift, digits, "waiting"))

    # From here on, each group fits in a single chunk.
    events = events.withColumn("stretch", expr(f"rank DIV {WINDOW_BLOCKS}"))
    events = events.repartition(num_partitions, "stretch")
    for shift, digits in digit_passes:
        zero_backlogs = f"array_repeat(0, {len(digits)})"
        events = _with_next_digit(
            _with_balances(events, shift, digits), shift, digits, zero_backlogs
        )
    slots = events.filter("is_slot").selectExpr("rank", "time AS slot")
    return ranked.join(slots, "rank").drop("rank")
