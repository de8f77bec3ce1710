"""Interleave sources in proportion to target weights, using only built-in Spark functions.

A mix has a document budget. Each source contributes its weighted share of the budget, capped at the
documents it has, so a shortfall in one source does not reduce the others' quotas. These quotas
determine each source's share throughout the mix.

Each source is split into blocks, and each slot in the mix holds one block. Under Pfair scheduling
(Baruah et al., 1996), block ``k`` of a source with share ``w`` is released at slot ``floor(k / w)``
and is due before ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline. After any number of slots, every source deviates from its share by less than one block.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from freshet.functions.expressions import literal
from freshet.llm.deadlines import WINDOW_BLOCKS, earliest_deadline_first
from freshet.operators.keys import require_unique
from freshet.operators.sizing import broadcast_if_few_rows, materialize_lookup
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

BLOCK_DOCUMENTS = 4
_RANGES_PER_TASK = 4
_MIN_PLACES_PER_TASK = 2**12

# With weights at least this large, rounding changes each share by at most 0.1% of its value.
_MIN_WEIGHT = 1000


@dataclass(frozen=True)
class Mixture:
    """Integer ``weights`` by source, such as parts per thousand; ``None`` is a valid source.

    Unlisted sources are grouped into a single source with weight ``others``. For many sources, pass
    a DataFrame instead, with one row per ``source`` and an integer ``weight`` column.
    """

    weights: Mapping[str | None, int]
    others: int = 0


def tempered_mixture(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Return each ``source`` with a ``weight`` proportional to its row count raised to ``exponent``.

    An exponent below one downweights the largest sources. Null is treated as its own source, and
    duplicate rows are counted. Other columns are ignored, and empty input returns no rows.
    """
    tempered_counts, metrics = checkpoint_with_tally(
        docs.groupBy(expr("string(source) AS source")).agg(
            expr(f"pow(count(*), {literal(float(exponent))}) AS tempered")
        ),
        least="coalesce(min(tempered), 1D)",
    )
    weight_sql = (
        f"bigint(round({_MIN_WEIGHT} * tempered / {literal(metrics['least'])}))"
    )
    return tempered_counts.selectExpr("source", f"{weight_sql} AS weight")


def _assign_streams_from_mixture(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``stream`` and ``weight`` columns, numbering streams in the order sources are listed."""
    when_clauses = " ".join(
        f"WHEN source <=> {'NULL' if source is None else literal(source)} THEN {stream_id}"
        for stream_id, source in enumerate(mixture.weights)
    )
    weights = (*mixture.weights.values(), mixture.others)
    if min(weights) < 0:
        raise ValueError("weights can't be negative")
    return rows.selectExpr(
        "*",
        f"CASE {when_clauses} WHEN true THEN {len(mixture.weights)} END AS stream",
        f"array({', '.join(f'{weight:d}L' for weight in weights)})[stream] AS weight",
    )


def _assign_streams_by_join(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``stream`` and ``weight`` columns by a join, numbering streams by descending weight."""
    streams, metrics = materialize_lookup(
        weights.selectExpr("string(source) AS name", "bigint(weight) AS weight")
        .orderBy(desc("weight"), asc_nulls_last("name"))
        .selectExpr("*", "monotonically_increasing_id() AS stream"),
        negative="count_if(weight < 0)",
    )
    if metrics["negative"]:
        raise ValueError("weights can't be negative")
    require_unique(weights, ["source"], "the weights")
    return rows.join(streams, expr("string(source) <=> name"), "left").drop("name")


def _compute_quotas(
    rows: DataFrame, block_documents: int, budget: int | None
) -> tuple[DataFrame, dict]:
    """Compute the row ``count``, row offset (``before``) and quota per ``stream`` and hash ``range``.

    ``quota`` is per stream and measured in blocks. Also returns the total ``ranges`` and ``slots``.
    """
    counts, metrics = checkpoint_with_tally(
        rows.filter("weight > 0")
        .groupBy("stream", "weight", "range")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY stream ORDER BY range) - count AS before",
            "sum(count) OVER (PARTITION BY stream) AS held",
        ),
        rows="coalesce(sum(count), 0)",
        weight="coalesce(sum(IF(before = 0, weight, 0)), 1)",
    )
    budget = metrics["rows"] if budget is None else budget
    total_weight = metrics["weight"]
    target_rows = f"({budget:d}BD * weight + {total_weight - 1}) DIV {total_weight}"
    return checkpoint_with_tally(
        counts.selectExpr(
            "* EXCEPT (weight, held)",
            f"weight / {total_weight} AS weight_share",
            f"(least(held, {target_rows}) + {block_documents - 1}) DIV {block_documents:d} AS quota",
        ),
        ranges="count(*)",
        slots="coalesce(sum(IF(before = 0, quota, 0)), 0)",
    )


def _build_pfair_blocks(
    quotas: DataFrame, block_documents: int, slots: int
) -> DataFrame:
    """Expand each range into the blocks that start in it, with their Pfair release and deadline."""
    start_block, end_block = (
        f"least(({rank} + {block_documents - 1}) DIV {block_documents}, quota)"
        for rank in ("before", "before + count")
    )
    return (
        quotas.filter(f"{start_block} < {end_block}")
        .selectExpr(
            "stream",
            "quota",
            f"explode(sequence({start_block}, {end_block} - 1)) AS block",
        )
        .selectExpr(
            "stream",
            "block",
            f"(block * {slots}BD) DIV quota AS release",
            f"((block + 1) * {slots}BD + quota - 1) DIV quota AS deadline",
        )
    )


def schedule_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
    budget: int | None = None,
) -> DataFrame:
    """Compute the position in the mix for each row of ``doc_id`` and ``source``.

    Each source's rows are ordered by a hash of their id and ``seed``, then split into blocks of
    ``block_documents``; the last block may be partial. A source contributes enough blocks to cover
    its ``weight_share`` of the ``budget``, or all of its blocks if it has too few. The budget
    defaults to the number of rows with a positive weight. A source's ``target_share`` is its
    fraction of all scheduled blocks. This equals ``weight_share``, up to rounding, when every
    source can fill its share of the budget.

    Returns ``doc_id``, ``source`` and both shares; the row's ``block`` with its ``release``,
    ``deadline`` and ``slot``; the row's ``position``; and the ``in_mix`` flag. Rows beyond a
    source's quota have a null slot, and rows from a source with no weight have null shares and
    scheduling columns.

    Sources with no rows are excluded from the weights, and listing a source twice is an error.
    Deadline ties are broken by listing order or, for a weights DataFrame, by descending weight and
    then name. Rows with duplicate or null ids are all counted and get adjacent ranks within their
    source. Other columns are ignored, and empty input returns no rows.
    """
    if budget is not None and budget < 0:
        raise ValueError("the budget can't be negative")
    # Rank each stream within hash ranges, so a large stream is spread across all tasks.
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_TASK * shuffle_partitions).bit_length()
    hashed_df = docs.selectExpr(
        "doc_id", "source", f"xxhash64({seed:d}, doc_id) AS draw"
    )
    assign_streams = (
        _assign_streams_from_mixture
        if isinstance(mixture, Mixture)
        else _assign_streams_by_join
    )
    rows = assign_streams(
        hashed_df.selectExpr("*", f"shiftright(draw, {64 - range_bits}) AS range"),
        mixture,
    )

    quotas, metrics = _compute_quotas(rows, block_documents, budget)
    slots = metrics["slots"]
    partitioned_quotas = quotas.repartition(
        min(slots // WINDOW_BLOCKS + 1, shuffle_partitions), "stream", "range"
    )
    schedule = earliest_deadline_first(
        _build_pfair_blocks(partitioned_quotas, block_documents, slots), slots, "stream"
    )

    rank_in_range = (
        "row_number() OVER (PARTITION BY stream, range ORDER BY draw, doc_id, source)"
    )
    return (
        rows.join(
            broadcast_if_few_rows(quotas, metrics["ranges"]),
            ["stream", "range"],
            "left",
        )
        .selectExpr("*", f"before + {rank_in_range} - 1 AS rank")
        .selectExpr("*", f"rank DIV {block_documents} AS block")
        .join(
            broadcast_if_few_rows(checkpoint(schedule), slots),
            ["stream", "block"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "source",
            "weight_share",
            f"try_divide(quota, {slots}) AS target_share",
            "block",
            "release",
            "deadline",
            "slot",
            f"slot * {block_documents} + rank % {block_documents} AS position",
            "slot IS NOT NULL AS in_mix",
        )
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
    budget: int | None = None,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in schedule order, with all their columns.

    Positions are computed from ids and sources only, and each row is then sent directly to the
    partition for its position. Text is never inspected, so null, empty and long texts pass through
    unchanged, as do additional columns of any name. Rows with the same id and source are assigned
    their positions in row hash order. Empty input returns no rows.
    """
    join_key_sql = "struct(doc_id, source) AS identity"
    row_number_sql = (
        "row_number() OVER (PARTITION BY identity ORDER BY {}) AS copy".format
    )
    positions, metrics = materialize_lookup(
        schedule_sources(docs, mixture, block_documents, seed, budget)
        .selectExpr(join_key_sql, "position")
        .selectExpr("*", row_number_sql("position NULLS LAST"))
        .filter("position IS NOT NULL OR copy = 2"),
        repeats="count_if(copy = 2)",
        end="coalesce(max(position), 0) + 1",
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(shuffle_partitions, metrics["end"] // _MIN_PLACES_PER_TASK + 1)
    return (
        docs.selectExpr(join_key_sql, "struct(*) AS row")
        .selectExpr(
            "*",
            (
                row_number_sql("xxhash64(string(row))")
                if metrics["repeats"]
                else "1 AS copy"
            ),
        )
        .join(positions.filter("position IS NOT NULL"), ["identity", "copy"])
        .repartitionById(
            num_partitions,
            expr(f"int(position * {num_partitions}BD DIV {metrics['end']})"),
        )
        .sortWithinPartitions("position")
        .select("row.*")
    )
