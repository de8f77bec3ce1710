"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended to each text.
Every training n-gram is counted by its 64-bit hash, with no pruning. The hashes are partitioned
into evenly sized shards, each with its own filter, so the model grows with the corpus while its
error rate stays constant. Shards also store exact word counts, which provide a unigram baseline and
the denominator for each word's bigram counts.

The high 32 bits of a hash select the shard, and the low 32 bits (the tag) are the key in that
shard's filter. Only word hashes are therefore shuffled with all 64 bits. Tag collisions are far
rarer than Bloom filter false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freshet.llm import bloom
from freshet.llm.arrays import bounds_of, concat_ranges, run_starts, splitmix64
from freshet.llm.binary import pack_fixed, pack_varints, unpack_varints
from freshet.llm.texts import (
    unpack_arrays,
    hash_strings,
    slice_by_bytes,
    split_words,
    make_text_udf,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint, eager_shuffle_cleanup

# Every Python worker holds its own copy of a broadcast model.
BROADCAST_LIMIT_BYTES = 192 * 2**20
TEXT_BYTES_PER_SHARD = 2**22

# Slices are large because each distinct word is hashed and looked up once per slice.
_SLICE_BYTES = 2**20

# N-grams are deduplicated within each block before the shuffle.
_SLICES_PER_BLOCK = 12

# Witten-Bell smoothing weights the shorter context by the number of distinct words that follow the
# longer one. That number is estimated using Heaps' law with this factor and exponent.
_HEAPS_FACTOR, _HEAPS_EXPONENT = 10.0, 0.8

# Upper bound on the expected probability mass that filter false positives add for any context.
_FALSE_POSITIVE_MASS = 0.16

_END_TOKEN = "\n"
_SHARD_SCHEMA = "shard bigint, cells binary, words binary, counts binary, tokens bigint"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelShape:
    """A model's n-gram order, shard count, training token count and vocabulary size."""

    order: int
    shards: int
    tokens: int
    vocabulary: int

    @property
    def mass(self) -> float:
        """The smoothed token count, adding 0.5 per vocabulary entry and 0.5 for unknown words."""
        return self.tokens + 0.5 * (self.vocabulary + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a ``table`` with one row per shard, and the total count of filter ``cells``."""

    table: DataFrame
    shape: ModelShape
    cells: int

    @property
    def count_type(self) -> np.dtype:
        """The smallest integer dtype that can hold any word count."""
        return np.min_scalar_type(self.shape.tokens)

    @property
    def size_bytes(self) -> int:
        """The in-memory size of the whole model, in bytes."""
        return 8 * self.cells + (8 + self.count_type.itemsize) * self.shape.vocabulary


class _Ngrams:
    """A tokenised batch of texts, with the hashes of the n-grams ending at each token.

    ``words`` holds the distinct token hashes, ``tokens`` holds indices into ``words``, and
    ``lengths`` holds the token count of each text. The end token of one text also serves as the
    start token of the next; no n-gram extends back past it.
    """

    def __init__(
        self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, order: int
    ):
        self.words = words
        self.tokens = tokens
        self.lengths = lengths
        self.position = concat_ranges(0, lengths)
        self.hashes = [words[tokens]]
        for _ in range(1, order):
            self.hashes.append(splitmix64(np.roll(self.hashes[-1], 1)) + self.hashes[0])

    def longer(self) -> np.ndarray:
        """Return the hashes of all n-grams of two or more tokens."""
        valid_keys = (
            keys[self.position >= n] for n, keys in enumerate(self.hashes[1:])
        )
        return np.concatenate([np.empty(0, np.uint64), *valid_keys])

    def distinct_longer(self) -> np.ndarray:
        """Return the sorted, deduplicated hashes of all n-grams of two or more tokens."""
        keys = np.sort(self.longer())
        return keys[run_starts(keys)]


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, the token indices and the token count of each text."""
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    hashes = np.append(
        hash_strings(encoded.dictionary), hash_strings(pa.array([_END_TOKEN]))
    )
    tokens = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(hashes) - 1)
    return hashes, tokens, counts + 1


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    slices = (
        batch[span]
        for batch in batches
        for span in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )
    return batched(slices, _SLICES_PER_BLOCK)


def _shard_indices(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys >> 32).view(np.int64) * num_shards >> 32


def _key_tags(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(0xFFFF_FFFF)


def _partition_by_shard(
    num_shards: int, words: np.ndarray, ngram_keys: np.ndarray
) -> tuple[dict, list[np.ndarray]]:
    """Partition sorted hashes into one row of ``words`` and ``tags`` per ``shard``.

    Also returns the shard boundary offsets in both input arrays.
    """
    assignments = [_shard_indices(keys, num_shards) for keys in (words, ngram_keys)]
    shard_ids = np.union1d(*(ids[run_starts(ids)] for ids in assignments))
    bounds = [ids.searchsorted(np.append(shard_ids, num_shards)) for ids in assignments]
    tags = pack_fixed(ngram_keys.astype(np.uint32), bounds[1])
    return {
        "shard": shard_ids,
        "words": pack_fixed(words, bounds[0]),
        "tags": tags,
    }, bounds


def _count_block(
    order: int, num_shards: int, block: tuple[pa.RecordBatch, ...]
) -> pa.RecordBatch:
    slice_ngrams = (_Ngrams(*_tokenise(batch["text"]), order) for batch in block)
    words, ngram_keys = zip(
        *((ngrams.hashes[0], ngrams.longer()) for ngrams in slice_ngrams), strict=True
    )
    words, word_counts = np.unique(np.concatenate(words), return_counts=True)
    ngram_keys, tag_counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    columns, bounds = _partition_by_shard(num_shards, words, ngram_keys)
    columns["word_counts"], columns["tag_counts"] = map(
        pack_varints, (word_counts, tag_counts), bounds
    )
    return pa.record_batch(columns)


def _sum_counts_by_key(
    keys: np.ndarray, packed_counts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    counts = unpack_varints(unpack_arrays(packed_counts, np.uint8))
    sort_idx = np.argsort(keys)
    starts = run_starts(keys[sort_idx])
    return keys[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)


def _build_shard(parts: pa.Table) -> pa.Table:
    words, counts = _sum_counts_by_key(
        unpack_arrays(parts["words"], np.uint64), parts["word_counts"]
    )
    tags, tag_counts = _sum_counts_by_key(
        unpack_arrays(parts["tags"], np.uint32), parts["tag_counts"]
    )
    cells = bloom.build_filter(
        np.append(_key_tags(words), tags), np.append(counts, tag_counts)
    )
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "cells": pack_fixed(cells),
            "words": pack_fixed(words),
            "counts": pack_varints(counts),
            "tokens": [counts.sum()],
        }
    )


def train_language_model(
    docs_df: DataFrame, order: int = 2, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the ``text`` column.

    A null text is treated as empty and contributes one end token. Duplicate rows are each counted.
    Counts are pre-aggregated before the shuffle, so frequent n-grams do not skew their shards.
    """
    texts_df = docs_df.selectExpr("coalesce(string(text), '') AS text")
    total_bytes = texts_df.selectExpr("sum(octet_length(text))").first()[0] or 0
    num_shards = total_bytes * order // text_bytes_per_shard + 1
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: (
            _count_block(order, num_shards, block) for block in _iter_blocks(batches)
        ),
        "shard bigint, words binary, tags binary, word_counts binary, tag_counts binary",
    )
    # The shuffle files are several times the model's size and not needed once it is checkpointed.
    with eager_shuffle_cleanup(docs_df.sparkSession):
        shards_df, totals = checkpoint_with_tally(
            partial_counts_df.groupBy("shard").applyInArrow(
                _build_shard, _SHARD_SCHEMA
            ),
            tokens="coalesce(sum(tokens), 0)",
            vocabulary="coalesce(sum(octet_length(words)) DIV 8, 0)",
            cells="coalesce(sum(octet_length(cells)) DIV 8, 0)",
        )
    shape = ModelShape(order, num_shards, totals["tokens"], totals["vocabulary"])
    return LanguageModel(shards_df, shape, totals["cells"])


def _lookup_sorted(
    known: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key in the sorted ``known`` array and return its value, or zero if missing.

    Keys are searched in sorted order for cache locality.
    """
    result = np.zeros(len(keys), np.int64)
    sort_idx = np.argsort(keys)
    if len(known):
        positions = np.minimum(np.searchsorted(known, keys[sort_idx]), len(known) - 1)
        result[sort_idx] = np.where(
            known[positions] == keys[sort_idx], values[positions], 0
        )
    return result


def _token_probabilities(
    ngrams: _Ngrams,
    shape: ModelShape,
    counts: np.ndarray,
    levels: np.ndarray,
    lookup_levels: Lookup,
) -> np.ndarray:
    """Return the probability of each token given the preceding tokens.

    ``counts`` and ``levels`` are per word; ``lookup_levels`` provides levels for longer n-grams.

    A filter returns false positives for a fixed fraction of all possible n-grams, and after a rare
    context these far outnumber the real ones. The factor by which a level can boost a token's
    lower-order probability is therefore capped in inverse proportion to that level's false positive
    rate. False positives then add at most half of ``_FALSE_POSITIVE_MASS`` for the first level, a
    quarter for the second and so on, regardless of vocabulary size.
    """
    levels, ngram_counts = levels[ngrams.tokens], counts[ngrams.tokens]
    probability = (
        np.minimum(bloom.expected_counts(levels), shape.tokens) + 0.5
    ) / shape.mass
    max_boost = _FALSE_POSITIVE_MASS / (2 * bloom.FALSE_POSITIVE_RATE) ** np.arange(
        len(bloom.EMPTY_FILTER)
    )
    for n, keys in enumerate(ngrams.hashes[1:]):
        context_levels, context_counts = (
            np.where(ngrams.position >= n, np.roll(a, 1), 0)
            for a in (levels, ngram_counts)
        )
        # An n-gram cannot be more frequent than its sub-sequences, which removes many false positives.
        levels = np.minimum(levels, context_levels)
        nonzero_idx = np.flatnonzero(levels)
        levels[nonzero_idx] = np.minimum(
            levels[nonzero_idx], lookup_levels(keys[nonzero_idx])
        )
        ngram_counts = bloom.expected_counts(levels)
        continuations = _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
        discounted = np.minimum(
            ngram_counts / (context_counts + continuations),
            probability * max_boost[levels],
        )
        probability = discounted + probability * continuations / (
            context_counts + continuations
        )
    return probability


def _score_ngrams(
    ngrams: _Ngrams,
    shape: ModelShape,
    counts: np.ndarray,
    levels: np.ndarray,
    lookup_levels: Lookup,
) -> pa.Array:
    """Compute per-text metrics from ``_token_probabilities``, using exact counts for the baseline."""
    probability = _token_probabilities(ngrams, shape, counts, levels, lookup_levels)
    sum_per_text = partial(np.add.reduceat, indices=bounds_of(ngrams.lengths)[:-1])
    metrics = {
        "n_tokens": ngrams.lengths,
        "n_known": sum_per_text(np.sign(counts)[ngrams.tokens]),
        "base_score": sum_per_text(
            np.log10((counts + 0.5) / shape.mass)[ngrams.tokens]
        ),
        "score": sum_per_text(np.log10(probability)),
    }
    return pa.record_batch(metrics).to_struct_array()


def _collect_model(model: LanguageModel) -> dict[str, np.ndarray]:
    """Collect the model to the driver as flat arrays, one shard at a time to avoid a second copy.

    The caller must check the model's size first.
    """
    lengths = np.zeros((2, model.shape.shards), np.int64)
    size_exprs = ("shard", "octet_length(cells) DIV 8", "octet_length(words) DIV 8")
    for shard_id, *shard_lengths in model.table.selectExpr(*size_exprs).collect():
        lengths[:, shard_id] = shard_lengths
    cell_bounds, word_bounds = map(bounds_of, lengths)
    arrays = {
        "cells": np.zeros(model.cells + len(bloom.EMPTY_FILTER), np.uint64),
        "words": np.empty(word_bounds[-1], np.uint64),
        "counts": np.empty(word_bounds[-1], model.count_type),
    }
    for row in model.table.toLocalIterator():
        cell_slice, word_slice = (
            slice(*bounds[row.shard : row.shard + 2])
            for bounds in (cell_bounds, word_bounds)
        )
        arrays["cells"][cell_slice] = np.frombuffer(row.cells, np.uint64)
        arrays["words"][word_slice] = np.frombuffer(row.words, np.uint64)
        arrays["counts"][word_slice] = unpack_varints(row.counts)
    # Empty shards point to the empty filter at the end of the cells array.
    start = np.where(lengths[0], cell_bounds[:-1], model.cells)
    size = lengths[0].clip(len(bloom.EMPTY_FILTER))
    return {**arrays, "start": start, "size": size}


def _score_by_broadcast(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(_collect_model(model))
    shape = model.shape

    def make_scorer():
        arrays = broadcast_model.value

        def lookup_levels(keys):
            shard_ids = _shard_indices(keys, shape.shards)
            start = arrays["start"][shard_ids]
            size = arrays["size"][shard_ids]
            return bloom.probe_levels(arrays["cells"], _key_tags(keys), start, size)

        def score(texts):
            ngrams = _Ngrams(*_tokenise(texts), shape.order)
            counts = _lookup_sorted(arrays["words"], arrays["counts"], ngrams.words)
            return _score_ngrams(
                ngrams, shape, counts, lookup_levels(ngrams.words), lookup_levels
            )

        return score

    metrics_col = make_text_udf(_SCORE_SCHEMA, make_scorer, _SLICE_BYTES)("text").alias(
        "figures"
    )
    return docs_df.select("doc_id", metrics_col).select("doc_id", "figures.*")


def _pack_block(block: tuple[pa.RecordBatch, ...]) -> pa.RecordBatch:
    """Tokenise a block into one row. Word ids are ordered by frequency, so common ones take a byte."""
    docs = pa.Table.from_batches(block)
    words, tokens, lengths = _tokenise(docs["text"].combine_chunks())
    frequency_order = np.argsort(-np.bincount(tokens))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(docs)], docs["doc_id"].combine_chunks()
            ),
            "words": pack_fixed(words[frequency_order]),
            "tokens": pack_varints(np.argsort(frequency_order)[tokens]),
            "lengths": pack_varints(lengths),
        }
    )


def _unpack_block(row: pa.RecordBatch | pa.Table, order: int) -> _Ngrams:
    decoded = (
        unpack_varints(unpack_arrays(row[name], np.uint8))
        for name in ("tokens", "lengths")
    )
    return _Ngrams(unpack_arrays(row["words"], np.uint64), *decoded, order)


def _build_lookup_requests(shape: ModelShape, batches: Iterator[pa.RecordBatch]):
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ngrams = _unpack_block(row, shape.order)
        columns, _ = _partition_by_shard(
            shape.shards, np.sort(ngrams.words), ngrams.distinct_longer()
        )
        yield pa.record_batch(
            {**columns, "block": pa.repeat(row["block"][0], len(columns["shard"]))}
        )


def _lookup_in_shard(shard: pa.RecordBatch, requests: pa.RecordBatch) -> pa.RecordBatch:
    """Serve lookup requests from many blocks at once. ``shard`` is empty if it has no n-grams."""
    cells = (
        unpack_arrays(shard["cells"], np.uint64) if len(shard) else bloom.EMPTY_FILTER
    )
    known_words = unpack_arrays(shard["words"], np.uint64)
    counts = unpack_varints(unpack_arrays(shard["counts"], np.uint8))
    words = unpack_arrays(requests["words"], np.uint64)
    tags = unpack_arrays(requests["tags"], np.uint32)
    word_bounds = (
        bounds_of(pc.binary_length(requests["words"]).to_numpy()) // words.itemsize
    )
    tag_bounds = (
        bounds_of(pc.binary_length(requests["tags"]).to_numpy()) // tags.itemsize
    )
    return pa.record_batch(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": pack_varints(
                _lookup_sorted(known_words, counts, words), word_bounds
            ),
            "word_levels": pack_fixed(
                bloom.probe_levels(cells, _key_tags(words)), word_bounds
            ),
            "tag_levels": pack_fixed(
                bloom.probe_levels(cells, _key_tags(tags)), tag_bounds
            ),
        }
    )


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]):
    """Stream responses for input in which each shard row is followed by any number of requests."""
    current_shard_id = None
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["shard"].to_numpy()).tolist(), len(batch)]
        ):
            rows = batch[start:end]
            request_start = rows["block"].null_count
            if rows["shard"][0].as_py() != current_shard_id:
                current_shard_id = rows["shard"][0].as_py()
                shard = rows[:request_start]
            if request_start < len(rows):
                yield _lookup_in_shard(shard, rows[request_start:])


def _score_by_shuffle(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each block's distinct n-grams to their shards for lookup."""
    shape = model.shape

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, responses = _unpack_block(block, shape.order), responses.sort_by(
            "shard"
        )
        counts, word_levels, tag_levels = (
            unpack_arrays(responses[name], np.uint8)
            for name in ("counts", "word_levels", "tag_levels")
        )
        unsort_idx = np.argsort(np.argsort(ngrams.words))
        lookup_levels = partial(_lookup_sorted, ngrams.distinct_longer(), tag_levels)
        counts = unpack_varints(counts)[unsort_idx]
        word_levels = word_levels[unsort_idx]
        metrics = pa.Table.from_struct_array(
            _score_ngrams(ngrams, shape, counts, word_levels, lookup_levels)
        )
        return metrics.add_column(0, "doc_id", block["doc_ids"][0].values)

    # Checkpoint so that each block holds the same texts when a lost task is retried.
    blocks_df = checkpoint(
        docs_df.mapInArrow(
            lambda batches: map(_pack_block, _iter_blocks(batches)),
            "doc_ids array<bigint>, words binary, tokens binary, lengths binary",
        ).selectExpr("*", "monotonically_increasing_id() AS block")
    )
    responses_df = (
        blocks_df.drop("doc_ids")
        .mapInArrow(
            partial(_build_lookup_requests, shape),
            "shard bigint, words binary, tags binary, block bigint",
        )
        .unionByName(model.table.drop("tokens"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(
            _serve_lookup_requests,
            "block bigint, shard bigint, counts binary, word_levels binary, tag_levels binary",
        )
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(score_block, f"doc_id bigint, {_SCORE_SCHEMA}")


def score_texts(
    docs_df: DataFrame,
    model: LanguageModel,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Score each row of a DataFrame with ``doc_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10
    probabilities: ``score`` under the model, whose n-gram counts all come from its filters, and
    ``base_score`` under exact word counts with add-0.5 smoothing. Because the filter counts are
    quantised, the model's probabilities for a given context sum to one only to within about 20%.

    A model of up to ``broadcast_limit`` bytes is broadcast. A larger model stays sharded and is
    queried through a shuffle, with identical results.

    A null or empty text is scored as a single end token, and long texts are not truncated. Both
    scores are 0 for a model trained on no texts. Null ids and duplicate rows are scored like any
    other row. Other columns are ignored, and empty input returns no rows.
    """
    docs_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    if model.size_bytes <= broadcast_limit:
        return _score_by_broadcast(docs_df, model)
    return _score_by_shuffle(docs_df, model)
