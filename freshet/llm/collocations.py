"""Find collocations: phrases whose words co-occur far more often than expected by chance.

Texts are read once and tokenised into blocks, each holding a dictionary-encoded word stream.
Frequent words are ranked by count, and the streams are re-encoded with those ranks as ids. Adjacent
ids are then counted as pairs, in tiles. Frequent pairs are ranked in turn, and each replaces its
first element. Adjacent phrases overlap in all but one word, so each pass finds phrases one word
longer, and only considers those whose two subphrases are frequent. Streams shrink with every pass.

Counts are pre-aggregated within each block before the shuffle, so even a very frequent phrase
contributes at most one row per block. A larger corpus has more frequent words, and therefore more
pairs per word of text, so each pair is encoded as a single integer: its index in the square matrix
of all pairs. Ranks are broadcast to the blocks if their measured size is within the limit, and
joined otherwise.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from freshet.llm.arrays import bounds_of, run_starts
from freshet.llm.binary import pack_varints, unpack_varints
from freshet.llm.pair_tiles import count_pairs, encode_pair_keys, decode_pair_keys
from freshet.llm.texts import slice_by_bytes, utf8_bytes
from freshet.operators.numbering import add_global_row_number
from freshet.operators.sizing import (
    BROADCAST_LIMIT_MEMORY,
    broadcast_if_few_rows,
    enable_skew_join,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint, eager_shuffle_cleanup

UNKNOWN_LANGUAGE = "und"

# Phrases never span these punctuation marks or line breaks. Spaces and tabs only separate words.
_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"

_SLICE_BYTES, _SLICES_PER_BLOCK = 2**20, 8

# Lower-cases A to Z, maps all breaks to a line feed, and maps tabs to a space.
_NORMALIZE_TABLE = bytes.maketrans(
    _BREAKS + _SPACES, b"\n" * len(_BREAKS) + b" " * len(_SPACES)
).lower()

# ``stream`` holds 1-based indices into ``units``; zero is a separator that no phrase spans.
_WORD_BLOCK_SCHEMA = "lang string, size bigint, units array<string>, stream binary"
_ID_BLOCK_SCHEMA = "block bigint, units array<bigint>, stream binary"

# Maximum number of frequent phrases per length (about three billion) whose pair keys fit a bigint.
_MAX_SIDE = isqrt(2**63)


def _tokenise(texts: pa.Array) -> dict:
    """Tokenise texts and return the columns of their word block."""
    data, bounds = utf8_bytes(texts)
    normalised = np.frombuffer(
        np.insert(data, bounds, ord("\n")).tobytes().translate(_NORMALIZE_TABLE),
        np.uint8,
    )
    is_break = normalised == ord("\n")
    in_word = ~is_break & (normalised != ord(" "))
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = word_bounds[::2], word_bounds[1::2]
    buffers = [
        None,
        pa.py_buffer(bounds_of(ends - starts)),
        pa.py_buffer(normalised[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    break_idx = starts.searchsorted(np.flatnonzero(is_break))
    vocabulary = words.dictionary.cast(pa.string())
    return {
        "size": [len(words)],
        "units": pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary),
        "stream": pack_varints(
            np.insert(words.indices.to_numpy() + 1, break_idx[run_starts(break_idx)], 0)
        ),
    }


def _build_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )
    for docs in map(pa.concat_batches, batched(slices, _SLICES_PER_BLOCK)):
        lang_ids = docs["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_ids)
        for row_idx in np.split(order, run_starts(lang_ids[order]))[1:]:
            lang_docs = docs.take(row_idx)
            yield pa.record_batch(
                {"lang": lang_docs["lang"][:1], **_tokenise(lang_docs["text"])}
            )


class _Block:
    """A decoded block. Each candidate phrase is identified by a block-local integer ``cell``."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.units = row["units"][0].values
        self.stream = unpack_varints(row["stream"][0].as_buffer()) - 1


class _WordBlock(_Block):
    """A block whose phrases are single words (its ``units``) from one language."""

    KEY = {"lang": "string", "word": "string"}
    KEY_BYTES = "octet_length(lang) + octet_length(word)"

    def __init__(self, row: pa.RecordBatch | pa.Table):
        super().__init__(row)
        self.lang = row["lang"][0]

    def cells(self) -> np.ndarray:
        """Return the cell of the phrase starting at each position, or a negative value if none."""
        return self.stream

    def count(self) -> list:
        """Return the distinct cells, their counts and their key columns."""
        counts = np.bincount(self.stream[self.stream >= 0])
        return [
            np.arange(len(counts)),
            counts,
            pa.repeat(self.lang, len(counts)),
            self.units,
        ]

    @staticmethod
    def look_up(block_phrases: pa.RecordBatch, ranks: pa.Table) -> pa.Table:
        """Return the ``cell`` and ``id`` of each of the block's phrases found in ``ranks``."""
        ranks = ranks.filter(pc.is_in(ranks["lang"], block_phrases["lang"][:1]))
        cells = block_phrases["cell"].take(
            pc.index_in(ranks["word"], block_phrases["word"])
        )
        return pa.table({"cell": cells, "id": ranks["id"]}).drop_null()


class _PairBlock(_Block):
    """A block whose phrases are pairs of its ``units``, the sorted ids of shorter phrases.

    All ids are less than the block's ``side``, and a ``pair`` is encoded as ``head * side + tail``.
    """

    KEY = {"pair": "bigint"}
    KEY_BYTES = "0"

    def __init__(self, row: pa.RecordBatch | pa.Table):
        super().__init__(row)
        self.side = row["side"][0].as_py()

    def cells(self) -> np.ndarray:
        """Return the cell of the phrase starting at each position, or a negative value if none."""
        return encode_pair_keys(self.stream[:-1], self.stream[1:])

    def count(self) -> list:
        """Return the distinct cells, their counts and their key columns."""
        pair_starts = np.flatnonzero(self.cells() >= 0)
        cells, counts = count_pairs(
            self.stream[pair_starts], self.stream[pair_starts + 1]
        )
        head, tail = (
            self.units.to_numpy()[unit_idx] for unit_idx in decode_pair_keys(cells)
        )
        return [cells, counts, head * self.side + tail]

    @staticmethod
    def look_up(block_phrases: pa.RecordBatch, ranks: pa.Table) -> pa.Table:
        """Like ``_WordBlock.look_up``, by binary search. ``ranks`` must be sorted by ``pair``."""
        ranked_pairs = ranks["pair"].to_numpy()
        pairs = block_phrases["pair"].to_numpy()
        positions = ranked_pairs.searchsorted(pairs).clip(max=len(ranked_pairs) - 1)
        found = ranked_pairs[positions] == pairs
        return pa.table(
            {
                "cell": block_phrases["cell"].filter(found),
                "id": ranks["id"].take(positions[found]),
            }
        )


BlockType = type[_WordBlock] | type[_PairBlock]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _count_block(reading: BlockType, row: pa.RecordBatch) -> pa.RecordBatch:
    columns = reading(row).count()
    block_ids = pa.repeat(row["block"][0], len(columns[0]))
    return pa.record_batch(
        [block_ids, *columns], ["block", "cell", "count", *reading.KEY]
    )


def _count(blocks: DataFrame, reading: BlockType) -> DataFrame:
    """Return the ``cell``, ``count`` and key of every distinct phrase in each ``block``."""
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in reading.KEY.items()
    )
    return blocks.mapInArrow(
        lambda batches: (_count_block(reading, row) for row in _rows(batches)),
        f"block bigint, cell bigint, count bigint, {key_schema}",
    )


def _rewrite_block(
    reading: BlockType, row: pa.RecordBatch | pa.Table, ids: pa.Table
) -> pa.Table:
    """Re-encode a block, mapping each ``cell`` in ``ids`` to its ``id``, others to separators."""
    ids = ids.sort_by("id")
    unit_idx = pc.index_in(reading(row).cells(), ids["cell"].combine_chunks())
    stream = np.pad(unit_idx.fill_null(-1).to_numpy() + 1, 1)
    keep_mask = stream > 0
    # Prune phrases with no frequent neighbour, as they can't be extended; collapse separator runs.
    keep_mask &= np.roll(keep_mask, 1) | np.roll(keep_mask, -1)
    units = pa.ListArray.from_arrays([0, len(ids)], ids["id"].combine_chunks())
    pruned_stream = pack_varints(
        (stream * keep_mask)[keep_mask | np.roll(keep_mask, 1)]
    )
    return pa.table({"block": row["block"], "units": units, "stream": pruned_stream})


def _rewrite_by_broadcast(
    blocks: DataFrame, reading: BlockType, ranks: DataFrame
) -> DataFrame:
    sorted_ranks = ranks.toArrow().sort_by(
        [(name, "ascending") for name in reading.KEY]
    )
    broadcast_ranks = blocks.sparkSession.sparkContext.broadcast(
        sorted_ranks.combine_chunks()
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            # An Arrow join would rebuild the hash table of all ranks for every block.
            ids = reading.look_up(_count_block(reading, row), broadcast_ranks.value)
            yield from _rewrite_block(reading, row, ids).to_batches()

    return blocks.mapInArrow(rewrite_partition, _ID_BLOCK_SCHEMA)


def _rewrite_by_join(
    blocks: DataFrame, reading: BlockType, ranks: DataFrame
) -> DataFrame:
    ids = _count(blocks, reading).join(enable_skew_join(ranks), list(reading.KEY))
    cogrouped = blocks.groupBy("block").cogroup(
        ids.select("block", "cell", "id").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda row, cell_ids: _rewrite_block(reading, row, cell_ids), _ID_BLOCK_SCHEMA
    )


def _rank_phrases_by_length(
    blocks: DataFrame, min_count: int, max_words: int, broadcast_limit: int
) -> Iterator[DataFrame]:
    """Yield the frequent phrases' keys, ``count`` and rank ``id`` for each length, from 1 up."""
    key_exprs = list(_WordBlock.KEY)
    for length in range(1, max_words + 1):
        reading = _WordBlock if length == 1 else _PairBlock
        totals = (
            _count(blocks, reading)
            .groupBy(*reading.KEY)
            .agg(expr("sum(count) AS count"))
        )
        frequent, stats = checkpoint_with_tally(
            totals.filter(f"count >= {min_count:d}"),
            size=f"sum(64L + {reading.KEY_BYTES})",
            side="count(*)",
        )
        ranked = add_global_row_number(frequent, "id", desc("count"), *reading.KEY)
        yield ranked.selectExpr(*key_exprs, "count", "id")
        if not stats["size"] or length == max_words:
            return
        if (num_phrases := stats["side"]) > _MAX_SIDE:
            raise OverflowError(
                f"{num_phrases} frequent phrases are too many to pair; raise min_count"
            )
        can_broadcast = stats["size"] <= broadcast_limit
        rewrite = _rewrite_by_broadcast if can_broadcast else _rewrite_by_join
        blocks = rewrite(blocks, reading, ranked.drop("count")).filter(
            "length(stream) > 0"
        )
        # Word-rank streams are nearly as long as the checkpointed input, and cheap to recompute.
        if length > 1 or not can_broadcast:
            blocks = checkpoint(blocks)
        blocks = blocks.selectExpr("*", f"{num_phrases}L AS side")
        key_exprs = [f"pair DIV {num_phrases} AS head", f"pair % {num_phrases} AS tail"]


def _resolve_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Reconstruct each pair's words and counts by joining it to its two subphrases."""
    heads = subphrases.selectExpr("id AS head", "lang", "words", "prefix_counts")
    tails = subphrases.selectExpr(
        "id AS tail", "element_at(words, -1) AS last", "suffix_counts"
    )
    return (
        pairs.join(enable_skew_join(heads), "head")
        .join(enable_skew_join(tails), "tail")
        .selectExpr(
            "id",
            "lang",
            "array_append(words, last) AS words",
            "count",
            "array_append(prefix_counts, count) AS prefix_counts",
            "array_prepend(suffix_counts, count) AS suffix_counts",
        )
    )


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    broadcast_limit: int = BROADCAST_LIMIT_MEMORY,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Each ``text`` is lower-cased (ASCII only) and split into segments at ``.,;:!?`` and line breaks.
    Spaces and tabs separate words, and phrases never span segments. Overlapping occurrences count.

    Returns ``lang``, the phrase's ``words``, its ``count``, the counts of its prefixes from
    shortest to longest (``prefix_counts``), the counts of its suffixes from longest to shortest
    (``suffix_counts``), and ``lang_words``, the language's total word count.

    Null text is treated as empty and a null language as 'und'. Long texts are not truncated, and
    rows are not deduplicated. Other columns are ignored, and empty input returns no rows. Ranks
    larger than ``broadcast_limit`` bytes are joined instead of broadcast, with identical results.
    """
    texts = docs.selectExpr(
        f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}') AS lang",
        "coalesce(string(text), '') AS text",
    )
    # Checkpoint so that each block id refers to the same texts when a lost task is retried.
    blocks = checkpoint(
        texts.mapInArrow(_build_word_blocks, _WORD_BLOCK_SCHEMA).selectExpr(
            "*", "monotonically_increasing_id() AS block"
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        words, *pairs_by_length = _rank_phrases_by_length(
            blocks, min_count, max_words, broadcast_limit
        )
    count_exprs = (
        "count",
        "array(count) AS prefix_counts",
        "array(count) AS suffix_counts",
    )
    phrases_by_length = [
        words.selectExpr("id", "lang", "array(word) AS words", *count_exprs)
    ]
    for pairs in pairs_by_length:
        phrases_by_length.append(
            checkpoint(_resolve_phrases(pairs, phrases_by_length[-1]))
        )
    lang_totals = broadcast_if_few_rows(
        blocks.groupBy("lang").agg(expr("sum(size) AS lang_words"))
    )
    return (
        reduce(DataFrame.union, phrases_by_length).drop("id").join(lang_totals, "lang")
    )


def score_collocations(phrases: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases returned by ``count_phrases``.

    Each split of a phrase into two parts has a ``score``: the ratio of observed to expected
    co-occurrences (lift), in integer thousandths. A phrase takes the minimum score over its splits,
    with ties going to the first split. All arithmetic is exact.

    A phrase is dropped if a longer phrase containing it has at least ``absorbed_percent`` of its
    count. Returns ``lang``, the ``phrase``, its ``count``, the ``left_count`` and ``right_count``
    of its parts, ``lang_words``, the ``score``, and ``cut``, the number of words before the split.
    """
    # A phrase is never more frequent than its subphrases, so only check phrases one word longer.
    subphrases = "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    superphrase_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("lang", f"explode({subphrases}) AS words", "count")
        .groupBy("lang", "words")
        .agg(expr("max(count) AS held"))
    )
    left = "prefix_counts[k - 1]"
    right = "suffix_counts[k]"
    score = f"(1000BD * count * lang_words) DIV (1BD * {left} * {right})"
    split = f"struct({score} AS score, k AS cut, {left} AS left_count, {right} AS right_count)"
    min_split = f"array_min(transform(sequence(1, size(words) - 1), k -> {split}))"
    count_cols = ("count", "left_count", "right_count", "lang_words")
    return (
        phrases.filter("size(words) > 1")
        .join(superphrase_counts, ["lang", "words"], "left")
        .filter(f"held IS NULL OR 100BD * held < {absorbed_percent:d}BD * count")
        .selectExpr(
            "*", "array_join(words, ' ') AS phrase", f"inline(array({min_split}))"
        )
        .select("lang", "phrase", *count_cols, "score", "cut")
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of ``score_collocations`` per language, with 1-based ``rank``.

    Ties are broken by count, then by the phrase's UTF-8 bytes. All languages are sorted globally,
    so a large language is spread across many tasks.
    """
    sort_cols = ("lang", desc("score"), desc("count"), "phrase")
    numbered = add_global_row_number(checkpoint(scored), "place", *sort_cols)
    lang_offsets = numbered.groupBy("lang").agg(expr("min(place) AS first"))
    ranked = numbered.join(enable_skew_join(lang_offsets), "lang").selectExpr(
        "* EXCEPT (place, first)", "place - first + 1 AS rank"
    )
    return ranked.filter(f"rank <= {limit:d}")
