"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums of
the partition totals make those offsets global, and the second pass splits documents at sequence
boundaries. Tokens are checkpointed once between the passes and are not shuffled.

Token ids are stored as binary values of little-endian uint32, the format data loaders memory-map.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from freshet.llm.arrays import bounds_of
from freshet.llm.texts import slice_by_bytes, split_words
from freshet.llm.vocabularies import broadcast_tokenizer
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.session import checkpoint

SEQUENCE_LENGTH = 4096
EOS_ID = 2

# Sort key for a row's file split, for DataFrames read directly from files. Spark assigns files to
# partitions by size, so partition order does not match file order.
FILE_ORDER = (
    "format_string('%05d%s%020d', length(input_file_name()), input_file_name(),"
    " input_file_block_start())"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2**23
_WORDS_PER_STRING = 256

# Word cache size limit. The cache is copied as it grows, so a worker uses several times this much.
_REMEMBERED_BYTES = 2**25

# Sentinel word that delimits words encoded together in one string.
_SEPARATOR = "\x01"


class _Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each text.

    If the tokenizer drops whitespace and never merges across words, a text can be encoded word by
    word. In that case results are cached per word, and only cache misses go through the tokenizer.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " It's one of  the 12,\tor\r\nso.\x0b(\u00c9)\x0c'd \u0301a "
        self.by_word = (
            self._encode([probe]).flatten() == self._encode(probe.split()).flatten()
        )
        self.separator = self._encode([_SEPARATOR]).flatten().to_numpy()
        self.words, self.word_ids = pa.array([], pa.string()), self._encode([])

    def _encode(self, strings: list[str]) -> pa.Array:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [np.array(encode([string])[0].ids, _TOKEN_ID_DTYPE) for string in strings],
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return the token ids of each word, batching many words into each string.

        Falls back to encoding words individually if any of them produces the separator token.
        """
        delimiter = f" {_SEPARATOR} "
        strings = [
            delimiter.join(chunk) + delimiter
            for chunk in batched(words, _WORDS_PER_STRING)
        ]
        ids = self._encode(strings).flatten().to_numpy()
        separator_positions = np.flatnonzero(np.isin(ids, self.separator))
        if len(separator_positions) != len(words):
            return self._encode(words)
        bounds = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.delete(ids, separator_positions))

    def _encode_by_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        if self.words.nbytes + self.word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache; the words seen first tend to be the frequent ones.
            num_retained = len(self.words) // 2
            self.words, self.word_ids = (
                self.words[:num_retained],
                self.word_ids[:num_retained],
            )
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        # Look up cached words in the slice's distinct words, which are the smaller set to index.
        slice_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[slice_indices[slice_indices >= 0]] = np.flatnonzero(
            slice_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.word_ids = pa.concat_arrays(
            [self.word_ids, self._encode_words(uncached_words.to_pylist())]
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        id_lists = self.word_ids.take(cache_indices).take(dict_encoded.indices)
        return id_lists.flatten(), id_lists.offsets.to_numpy()[bounds_of(word_counts)]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids as a binary value, and its token count."""
        if self.by_word:
            ids, bounds = self._encode_by_word(texts)
        else:
            id_lists = self._encode(texts.to_pylist())
            ids = id_lists.flatten()
            bounds = id_lists.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.to_numpy().astype(_TOKEN_ID_DTYPE, copy=False), bounds[1:], self.end_id
        )
        token_counts = np.diff(bounds).astype(np.int64) + 1
        buffers = [
            None,
            pa.py_buffer(bounds_of(token_counts) * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids_with_eos),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        return packed.cast(pa.binary()), token_counts


def _encode_runs(encoder: Callable[[], _Encoder], batches: Iterator[pa.RecordBatch]):
    """Tokenize a partition, computing offsets within each run of rows that share a ``place`` key."""
    run_id_by_key: dict[str, int] = {}
    tokens_by_key: dict[str, int] = {}
    for batch in batches:
        for rows in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            ids, token_counts = encoder()(rows["text"])
            run_ids = np.empty(len(rows), np.int32)
            run_offsets = np.empty(len(rows), np.int64)
            sort_keys = rows["place"].dictionary_encode()
            for key_idx, sort_key in enumerate(sort_keys.dictionary.to_pylist()):
                in_run = sort_keys.indices.to_numpy() == key_idx
                bounds = tokens_by_key.get(sort_key, 0) + bounds_of(
                    token_counts[in_run]
                )
                run_ids[in_run] = run_id_by_key.setdefault(sort_key, len(run_id_by_key))
                run_offsets[in_run], tokens_by_key[sort_key] = bounds[:-1], bounds[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "place": rows["place"],
                    "partition": np.full(
                        len(rows), TaskContext.get().partitionId(), np.int32
                    ),
                    "run": run_ids,
                    "before": run_offsets,
                    "doc_tokens": token_counts,
                    "ids": ids,
                }
            )


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_ID,
    order: str = "''",
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` and split them into sequences of ``length`` tokens.

    Every sequence except the last is full, and documents keep their order in ``docs``. For a
    DataFrame read from files, pass ``FILE_ORDER`` as ``order`` so that the result does not depend
    on how Spark partitions the files.

    Returns one boundary record per piece: ``doc_id``, its ``start`` within the document's
    ``doc_tokens``, its ``length``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids``.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Null ids and duplicate rows get no special handling. Other columns are ignored, and
    empty input returns no rows.
    """
    encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_file, partial(_Encoder, end_id=end_id)
    )
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
        f"{order} AS place",
    )
    # Checkpoint so that both passes see the same partitions even if a task is retried.
    encoded_df = checkpoint(
        input_df.mapInArrow(
            partial(_encode_runs, encoder),
            "doc_id bigint, place string, partition int, run int,"
            " before bigint, doc_tokens bigint, ids binary",
        )
    )
    run_totals = encoded_df.groupBy("place", "partition", "run").agg(
        expr("sum(doc_tokens) AS tokens")
    )
    base_offsets = run_totals.selectExpr(
        "partition",
        "run",
        "sum(tokens) OVER (ORDER BY place, partition) - tokens AS base",
    )
    sequence_ids_sql = (
        f"sequence(first DIV {length:d}, (first + doc_tokens - 1) DIV {length})"
    )
    return (
        encoded_df.join(broadcast_if_few_rows(base_offsets), ["partition", "run"])
        .selectExpr("doc_id", "doc_tokens", "ids", "base + before AS first")
        .selectExpr("*", f"explode({sequence_ids_sql}) AS sequence_id")
        .selectExpr("*", f"greatest(sequence_id * {length} - first, 0) AS start")
        .selectExpr("*", f"(first + start) % {length} AS offset")
        .selectExpr("*", f"least(doc_tokens - start, {length} - offset) AS length")
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            f"substr(ids, int({_TOKEN_ID_DTYPE.itemsize} * start + 1), int({_TOKEN_ID_DTYPE.itemsize} * length)) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded to ``length`` unless its token count is a power of two. ``boundaries``
    lists each piece's ``offset``, ``length``, ``doc_id`` and ``start``, for attention masking.

    Pieces with null or duplicate ids get no special handling, and a long document's pieces span
    several sequences. Other columns are ignored, and empty input returns no rows.
    """
    padding_sql = f"repeat('{np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()}', int({length:d} - n_tokens))"
    concat_ids_sql = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat({concat_ids_sql}, unhex(IF(bit_count(n_tokens) = 1, '', {padding_sql}))) AS ids",
            "transform(pieces, p -> struct(p.offset, p.length, p.doc_id, p.start)) AS boundaries",
        )
    )
