"""Token counts per section or field, consistent with the tokenization of the full text.

Encoding sections separately would split tokens at section boundaries, so the counts would not sum
to the document total. Instead, each text is encoded once, each token is mapped to its character
span, and the sorted spans are joined to the section spans within the task, so tokens are never
shuffled.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from freshet.functions.expressions import literal, quoted
from freshet.llm.arrays import bounds_of, run_indices, concat_ranges
from freshet.llm.texts import slice_by_bytes, utf8_bytes
from freshet.llm.vocabularies import broadcast_tokenizer

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in fixed-size chunks, which
# gives the same splits but avoids a stack overflow in the regex engine on very long runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1000})*\s+(?!\S)|\s+"

# Each rule maps the fraction of a token's characters before a boundary to the fraction of the token
# counted before that boundary.
BOUNDARY_RULES = {
    "first": np.ceil,
    "last": np.floor,
    "middle": lambda fraction: fraction >= 0.5,
    "proportional": lambda fraction: fraction,
}

_SECTIONS_SCHEMA = "ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint,"
    " tokens double, whole_tokens bigint, crossing_tokens bigint, doc_tokens bigint"
)


class _Encoder:
    """Byte-level BPE encoder that reports the character offsets of its tokens."""

    def __init__(self, rank_file: str, pattern: str):
        lines = map(str.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        vocab_size = max(ranks.values()) + 1
        self.begun = np.zeros(vocab_size, np.int64)
        self.continues = np.zeros(vocab_size, bool)
        data, offsets = utf8_bytes(pa.array(ranks, pa.binary()))
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        self.begun[list(ranks.values())] = np.diff(bounds_of(~is_continuation)[offsets])
        self.continues[list(ranks.values())] = is_continuation[offsets[:-1]]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start offsets, token end offsets and the token count of each text.

        Offsets are character positions in the concatenated texts. A token containing only part of
        a multi-byte character spans that whole character.
        """
        encoded = [
            self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        token_ids = np.concatenate(encoded)
        offsets = bounds_of(self.begun[token_ids])
        return (
            offsets[:-1] - self.continues[token_ids],
            offsets[1:],
            np.array(list(map(len, encoded))),
        )


def _paragraph_sections(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each text's line count, and each line's name and span, including its line break."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    line_offsets = bounds_of(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    text_offsets = np.repeat(line_offsets[bounds_of(line_counts)[:-1]], line_counts)
    names = pc.if_else(concat_ranges(0, line_counts) == 0, "lead", "body")
    return (
        line_counts,
        names,
        line_offsets[:-1] - text_offsets,
        line_offsets[1:] - text_offsets,
    )


def _explicit_sections(
    section_lists: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    names, start, end = section_lists.flatten().flatten()
    start = start.fill_null(0)
    end = end.fill_null(np.iinfo(np.int64).max)
    return (
        pc.list_value_length(section_lists).to_numpy(),
        names,
        start.to_numpy(),
        end.to_numpy(),
    )


def _attribute_tokens(
    batch: pa.RecordBatch, encoder: _Encoder, rule: str
) -> pa.RecordBatch:
    texts = batch["text"]
    token_starts, token_ends, doc_tokens = encoder.spans(texts.to_pylist())
    has_sections = "sections" in batch.column_names
    section_counts, names, start, end = (
        _explicit_sections(batch["sections"])
        if has_sections
        else _paragraph_sections(texts)
    )
    doc_idx = run_indices(section_counts)
    text_lengths = pc.utf8_length(texts).to_numpy()
    start = np.clip(start, 0, text_lengths[doc_idx])
    end = np.clip(end, start, text_lengths[doc_idx])

    # Count the tokens ended and started at each boundary, then apply the rule to any that cross it.
    boundaries = np.array([start, end]) + bounds_of(text_lengths)[doc_idx]
    num_ended = np.searchsorted(token_ends, boundaries, "right")
    num_started = np.searchsorted(token_starts, boundaries, "left")
    is_crossed = num_started > num_ended
    span_start = token_starts[num_ended[is_crossed]]
    span_end = token_ends[num_ended[is_crossed]]
    fractions = np.zeros(boundaries.shape)
    fractions[is_crossed] = BOUNDARY_RULES[rule](
        (boundaries[is_crossed] - span_start) / (span_end - span_start)
    )
    whole_tokens = np.maximum(num_ended[1] - num_started[0], 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": concat_ranges(0, section_counts).astype(np.int32),
            "name": names,
            "start": start,
            "end": end,
            "tokens": num_ended[1] - num_ended[0] + fractions[1] - fractions[0],
            "whole_tokens": whole_tokens,
            "crossing_tokens": np.where(
                end > start, num_started[1] - num_ended[0] - whole_tokens, 0
            ),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def count_section_tokens(
    docs: DataFrame,
    rank_file: str,
    sections_col: str | None = None,
    rule: str = "middle",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens in each section of each (``doc_id``, ``text``) row, without a shuffle.

    ``rank_file`` is a vocabulary in tiktoken format. ``sections_col`` names an array column of
    (name, start, end) structs with zero-based code point offsets; sections may overlap or leave
    gaps. If omitted, each line is a section, named ``lead`` for the first and ``body`` otherwise.

    Returns ``doc_id``, the zero-based ``section`` index, its ``name``, ``start`` and ``end``, the
    ``tokens`` attributed to it, the ``whole_tokens`` fully inside it, the ``crossing_tokens``
    partly inside it, and the document total ``doc_tokens``. Depending on ``rule``, a crossing token
    is attributed to the section containing its ``first``, ``last`` or ``middle`` character (the
    earlier one on ties), or is split by character count (``proportional``). Under every rule, the
    counts sum to the document total if the sections cover the text without gaps or overlaps.

    A null text is treated as empty and has one empty section. A null or empty array yields one
    unnamed section covering the whole text. Spans are clipped to the text, and a null bound
    defaults to its start or end. Null ids and duplicate rows are counted normally, and long texts
    are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    get_encoder = broadcast_tokenizer(
        docs.sparkSession, rank_file, partial(_Encoder, pattern=pattern)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from (
                _attribute_tokens(batch[row_slice], get_encoder(), rule)
                for row_slice in slice_by_bytes(batch["text"])
            )

    columns = [
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    ]
    if sections_col:
        sections_expr = f"CAST({quoted(sections_col)} AS {_SECTIONS_SCHEMA})"
        columns.append(
            f"IF(size({sections_expr}) > 0, {sections_expr}, array(NULL)) AS sections"
        )
    return docs.selectExpr(*columns).mapInArrow(count_tokens, _COUNTS_SCHEMA)


def count_field_tokens(
    records: DataFrame,
    rank_file: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens in each of the ``fields`` columns after concatenating with ``separator``.

    Each field and its trailing separator form a section named after the column. The output is the
    same as for ``count_section_tokens``. A null field is treated as empty and keeps its separator.
    """
    suffixes = [literal(separator)] * (len(fields) - 1) + ["''"]
    field_exprs = [
        f"make_valid_utf8(concat(coalesce(string({quoted(name)}), ''), {suffix}))"
        for name, suffix in zip(fields, suffixes, strict=True)
    ]
    offset_exprs = accumulate(
        (f" + length(parts[{i}])" for i in range(len(field_exprs))), initial="0"
    )
    section_exprs = (
        f"named_struct('name', {literal(name)}, 'start', {start}, 'end', {end})"
        for name, (start, end) in zip(fields, pairwise(offset_exprs), strict=True)
    )
    docs = records.selectExpr(
        "doc_id", f"array({', '.join(field_exprs)}) AS parts"
    ).selectExpr(
        "doc_id",
        "array_join(parts, '') AS text",
        f"array({', '.join(section_exprs)}) AS sections",
    )
    return count_section_tokens(docs, rank_file, "sections", rule, pattern)
