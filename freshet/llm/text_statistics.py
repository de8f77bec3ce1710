"""Exact per-text counts of words, symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from freshet.llm.arrays import bounds_of, run_indices
from freshet.llm.texts import split_words, make_text_udf, utf8_bytes

# Markup and decoration characters that are rare in prose.
SYMBOLS = "#*$%&|<>"

# Size of the word n-grams used to detect repetition within a text. Must be a power of two.
WINDOW_WORDS = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_codes(pa.array(first << 32 | second))


def _repeated_word_mask(words: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in its text.

    Uses prefix doubling: equal n-grams in a text share a code, and the codes of two adjacent
    n-grams combine into the code of one twice as long. Only repeated n-grams advance to the next
    iteration. The codes are dictionary indices rather than hashes, so they cannot collide.
    """
    positions = np.arange(len(words))
    codes = _pair_codes(text_idx, _dictionary_codes(words))
    ngram_size = 1
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        positions = positions[is_repeated]
        codes = codes[is_repeated]
        if ngram_size == WINDOW_WORDS:
            break
        code_by_position = np.full(len(words) + ngram_size, -1)
        code_by_position[positions] = codes
        # An n-gram spanning two texts pairs a code from each, so it can't match any other n-gram.
        is_extendable = code_by_position[positions + ngram_size] >= 0
        positions = positions[is_extendable]
        codes = _pair_codes(
            codes[is_extendable], code_by_position[positions + ngram_size]
        )
        ngram_size = 2 * ngram_size
    covered = np.zeros(len(words), bool)
    for offset in range(WINDOW_WORDS):
        covered[positions + offset] = True
    return covered


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_idx = run_indices(line_lists.value_lengths().to_numpy())
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort((text_idx << 32 | _dictionary_codes(lines))[non_blank])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(texts)
    text_idx = run_indices(word_counts)
    data, byte_offsets = utf8_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS.encode()))[data]
    )
    columns = (
        word_counts,
        np.diff(bounds_of(pc.utf8_length(words).to_numpy())[bounds_of(word_counts)]),
        np.diff(symbol_positions.searchsorted(byte_offsets)),
        _count_duplicate_lines(texts),
        np.bincount(
            text_idx[_repeated_word_mask(words, text_idx)], minlength=len(texts)
        ),
    )
    return pa.StructArray.from_arrays(columns, STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct column of ``STATISTICS``. All fields are zero for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts characters in ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in repeated n-grams, including the first
    occurrence.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return make_text_udf(schema, lambda: _compute_statistics)(text.cast("string"))
