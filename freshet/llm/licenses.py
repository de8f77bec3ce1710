"""Detect licence text in documents.

The word trigrams of each template are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an
inverted index. One changed word can invalidate every trigram of a short notice, so the index also
stores keywords, at least one of which must appear in any match. Every trigram and word of a text is
looked up. Each hit gives a candidate start offset for its template, and a banded local alignment
around that offset produces the match. Words are runs of letters and digits; ASCII case, punctuation
and line breaks are ignored.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freshet.llm.arrays import bounds_of, concat_ranges, run_starts, splitmix64
from freshet.llm.license_templates import COMMON_TEMPLATES, Template
from freshet.llm.texts import make_text_udf, utf8_bytes

NGRAM_WORDS = 3
_MATCH, _EDIT = 2, -1

# Shorter templates use a smaller winnowing window and get keywords even without required phrases.
_LONG_TEMPLATE_WORDS = 30

# Minimum alignment band radius in words, so notices with extra words inserted still match.
_MIN_BAND_RADIUS = 16

# A suffix that turns one licence identifier into another, as in MIT-0 or GPL-2.0+.
_IDENTIFIER_SUFFIX_PATTERN = re.compile(rb"(?:-[A-Za-z0-9]+(?:\.[0-9]+)*)*\+?")

# An SPDX operator and the following identifier on the same line, skipping any parentheses.
_SPDX_TERM_PATTERN = re.compile(
    rb"[ \t)]+(AND|OR|WITH)[ \t(]+([A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?)"
)

_POSTING_DTYPE = np.dtype([("hash", "u8"), ("pattern", "i8"), ("at", "i8")])

_MATCH_FIELDS = {
    "license": "string",
    "template": "string",
    "coverage": "double",
    "start": "int64",
    "end": "int64",
    "matched_text": "string",
}
_MATCHES_SCHEMA = (
    "array<struct<license string, template string, coverage double,"
    " start bigint, end bigint, matched_text string>>"
)

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to zero.
_NORMALIZE_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256)
)


def _tokenise_with_offsets(data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split UTF-8 bytes into normalised words and return them with start and end byte offsets."""
    normalised = np.frombuffer(
        bytearray(b"\0" + data.tobytes() + b"\0\0\0").translate(_NORMALIZE_TABLE),
        np.uint8,
    )
    # Treat Latin-1 symbols (C2 xx) and general punctuation (E2 80 xx, e.g. curly quotes) as delimiters.
    c2_offsets = np.flatnonzero(normalised == 0xC2)
    e2_offsets = np.flatnonzero(normalised == 0xE2)
    normalised[c2_offsets[:, None] + np.arange(2)] = 0
    normalised[e2_offsets[normalised[e2_offsets + 1] == 0x80, None] + np.arange(3)] = 0
    in_word = normalised > 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(bounds_of(ends - starts)),
        pa.py_buffer(normalised[in_word]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), starts, ends


def _tokenise(text: str) -> list[bytes]:
    return _tokenise_with_offsets(np.frombuffer(text.encode(), np.uint8))[0].to_pylist()


def _hash_ngrams(
    word_ids: np.ndarray, positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(ngram_size):
        hashes = splitmix64(hashes + word_ids[positions + offset].astype(np.uint64) + 1)
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes, min(window_size, len(hashes))
    )
    window_ends = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(window_ends - windows[:, ::-1].argmin(axis=1))


def align_in_band(
    template: Sequence[int], text: Sequence[int], min_offset: int, max_offset: int
) -> tuple[int, dict[int, int]]:
    """Find the best banded local alignment of ``template`` against ``text``.

    Template word ``i`` can only align with text words ``i + min_offset`` to ``i + max_offset``.
    Returns the score and a mapping from each matched template position to its text position.
    """
    scores: dict[tuple[int, int], int] = {}
    best_score, cell = 0, None
    for i, word in enumerate(template):
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(text))):
            score = max(
                scores.get((i - 1, j - 1), 0) + (_MATCH if word == text[j] else _EDIT),
                scores.get((i - 1, j), 0) + _EDIT,
                scores.get((i, j - 1), 0) + _EDIT,
            )
            if score > 0:
                scores[i, j] = score
            if score > best_score:
                best_score, cell = score, (i, j)
    alignment = {}
    while cell in scores:
        i, j = cell
        if (
            template[i] == text[j]
            and scores[cell] == scores.get((i - 1, j - 1), 0) + _MATCH
        ):
            alignment[i], cell = j, (i - 1, j - 1)
        else:
            cell = max(
                (i - 1, j - 1), (i - 1, j), (i, j - 1), key=lambda c: scores.get(c, 0)
            )
    return best_score, alignment


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids, with the position ranges of its required phrases.

    If the last required phrase ends with the licence identifier, ``named_at`` is the position of
    the identifier's last word.
    """

    template: Template
    words: list[int]
    phrases: list[range]
    named_at: int | None


def _keyword_positions(
    words: list[bytes], phrases: list[range], max_missing: int
) -> list[int]:
    """Return the positions of keywords, at least one of which must appear in any match.

    Longer words are preferred because they tend to be rare.
    """
    longest_first = sorted(range(len(words)), key=lambda pos: -len(words[pos]))
    if required := [
        pos for pos in longest_first if any(pos in phrase for phrase in phrases)
    ]:
        return required[:1]
    return longest_first[: max_missing + 1] if len(words) < _LONG_TEMPLATE_WORDS else []


class _TemplateIndex:
    """An inverted index from fingerprint to template and word position, sorted by hash."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.min_coverage = min_coverage
        self.patterns: list[_CompiledTemplate] = []
        word_to_id: dict[bytes, int] = {}
        postings = []
        for pattern_idx, template in enumerate(templates):
            words, phrases, named_at = [], [], None
            license_words = _tokenise(template.license)
            for part_idx, part in enumerate(
                map(_tokenise, re.split(r"[][]", template.text))
            ):
                words += part
                if part_idx % 2:
                    phrases.append(range(len(words) - len(part), len(words)))
                    named_at = (
                        len(words) - 1
                        if part[-len(license_words) :] == license_words
                        else None
                    )
            if len(words) < NGRAM_WORDS:
                raise ValueError(
                    f"a template of {template.license} has under {NGRAM_WORDS} words"
                )
            word_ids = np.array(
                [word_to_id.setdefault(word, len(word_to_id)) for word in words]
            )
            ngram_hashes = _hash_ngrams(
                word_ids, np.arange(len(word_ids) - NGRAM_WORDS + 1), NGRAM_WORDS
            )
            unigram_hashes = _hash_ngrams(word_ids, np.arange(len(word_ids)), 1)
            ngram_positions = winnow(
                ngram_hashes, 2 if len(word_ids) < _LONG_TEMPLATE_WORDS else 4
            )
            keyword_positions = _keyword_positions(
                words, phrases, self._may_miss(len(word_ids))
            )
            postings += [
                (ngram_hashes[pos], pattern_idx, pos) for pos in ngram_positions
            ]
            postings += [
                (unigram_hashes[pos], pattern_idx, pos) for pos in keyword_positions
            ]
            self.patterns.append(
                _CompiledTemplate(template, word_ids.tolist(), phrases, named_at)
            )
        self.vocabulary = pa.array(word_to_id, pa.large_binary())
        self.postings = np.array(sorted(postings), _POSTING_DTYPE)

    def _may_miss(self, num_words: int) -> int:
        return math.ceil(num_words * (1 - self.min_coverage))

    def _hits(
        self, word_ids: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up n-grams of the given size and return the position and posting of each hit."""
        in_vocabulary = word_ids >= 0
        for _ in range(1, ngram_size):
            in_vocabulary = in_vocabulary[:-1] & in_vocabulary[1:]
        positions = np.flatnonzero(in_vocabulary)
        hashes = _hash_ngrams(word_ids, positions, ngram_size)
        posting_starts = np.searchsorted(self.postings["hash"], hashes, "left")
        counts = (
            np.searchsorted(self.postings["hash"], hashes, "right") - posting_starts
        )
        return (
            np.repeat(positions, counts),
            self.postings[concat_ranges(posting_starts, counts)],
        )

    def _align_at(
        self, template: list[int], word_ids: np.ndarray, hit: int, diagonal: int
    ) -> tuple[int, dict[int, int]]:
        """Return the best alignment spanning a hit, or an empty one if too few template words are nearby.

        A better alignment that does not span the hit is a separate occurrence, so it is excluded
        from the search window.
        """
        radius = max(self._may_miss(len(template)), _MIN_BAND_RADIUS)
        start, end = max(diagonal - radius, 0), diagonal + len(template) + radius
        while True:
            window = word_ids[start:end].tolist()
            band_centre = diagonal - start
            if (
                sum(map(set(window).__contains__, template)) / len(template)
                < self.min_coverage
            ):
                return 0, {}
            score, alignment = align_in_band(
                template, window, band_centre - radius, band_centre + radius
            )
            alignment = {i: start + j for i, j in alignment.items()}
            first = min(alignment.values())
            last = max(alignment.values())
            if first <= hit <= last:
                return score, alignment
            start, end = (last + 1, end) if last < hit else (start, first)

    def _matches(
        self, pattern: _CompiledTemplate, word_ids: np.ndarray, hits: list[list[int]]
    ) -> Iterator:
        """Yield a template's matches, aligning at each (hit, diagonal) past the previous alignment."""
        template_length = len(pattern.words)
        last_aligned = -1
        for hit, diagonal in hits:
            if hit <= last_aligned:
                continue
            score, alignment = self._align_at(pattern.words, word_ids, hit, diagonal)
            last_aligned = max(alignment.values(), default=last_aligned)
            has_required_phrases = alignment and all(
                alignment.get(i)
                == alignment.get(phrase.start, -template_length) + i - phrase.start
                for phrase in pattern.phrases
                for i in phrase
            )
            if (
                has_required_phrases
                and (coverage := len(alignment) / template_length) >= self.min_coverage
            ):
                num_clipped = template_length - (max(alignment) - min(alignment) + 1)
                yield score + _EDIT * num_clipped, coverage, alignment, pattern

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a list of licence matches for each text."""
        data, text_bounds = utf8_bytes(texts)
        data = np.insert(data, text_bounds[1:], ord("\n"))
        text_bounds = text_bounds + np.arange(len(text_bounds))
        words, starts, ends = _tokenise_with_offsets(data)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        word_bounds = np.searchsorted(starts, text_bounds)
        positions, postings = map(
            np.append, self._hits(word_ids, NGRAM_WORDS), self._hits(word_ids, 1)
        )
        hit_rows = np.searchsorted(word_bounds, positions, "right") - 1
        seeds = (
            np.column_stack([positions, positions - postings["at"]])
            - word_bounds[hit_rows, None]
        )
        group_keys = hit_rows * len(self.patterns) + postings["pattern"]
        order = np.lexsort((positions, group_keys))
        matches_by_row: dict[int, list] = {}
        for hits in np.split(order, run_starts(group_keys[order]))[1:]:
            row, pattern_idx = divmod(int(group_keys[hits[0]]), len(self.patterns))
            row_words = word_ids[word_bounds[row] : word_bounds[row + 1]]
            matches = self._matches(
                self.patterns[pattern_idx], row_words, seeds[hits].tolist()
            )
            matches_by_row.setdefault(row, []).extend(matches)
        results: list[list] = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            row_words = slice(*word_bounds[row : row + 2])
            text_start = text_bounds[row]
            text = data[text_start : text_bounds[row + 1]]
            results[row] = _resolve_matches(
                matches,
                text,
                starts[row_words] - text_start,
                ends[row_words] - text_start,
            )
        return pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS.items())))


def _parse_spdx_terms(text: memoryview, offset: int) -> Iterator[tuple[str, int, int]]:
    """Yield the id and span of each remaining licence in an SPDX expression, skipping WITH exceptions."""
    while term := _SPDX_TERM_PATTERN.match(text, offset):
        offset = term.end()
        if term[1] != b"WITH":
            yield bytes(term[2]).decode(), *term.span(2)


def _resolve_matches(
    matches: list, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Return match records in text order, dropping matches that overlap a higher-ranked one."""
    char_offsets = bounds_of(text & 0xC0 != 0x80)
    covered = np.zeros(len(starts), bool)
    records = []
    for _, coverage, alignment, pattern in sorted(
        matches, key=lambda m: (-m[0], -m[1])
    ):
        first = min(alignment.values())
        last = max(alignment.values())
        if not covered[first : last + 1].any():
            covered[first : last + 1] = True
            start = starts[first]
            end = ends[last]
            primary_id = pattern.template.license
            if (
                pattern.named_at is not None
                and alignment[pattern.named_at] + 1 not in alignment.values()
            ):
                suffix = _IDENTIFIER_SUFFIX_PATTERN.match(
                    text.data, ends[alignment[pattern.named_at]]
                )
                primary_id = primary_id + bytes(suffix[0]).decode()
                end = max(end, suffix.end())
            extra_terms = (
                _parse_spdx_terms(text.data, end)
                if pattern.template.opens_expression
                else ()
            )
            for license_id, *span in ((primary_id, start, end), *extra_terms):
                matched_text = text[slice(*span)].tobytes().decode(errors="replace")
                values = (
                    license_id,
                    pattern.template.name,
                    coverage,
                    *char_offsets[span],
                    matched_text,
                )
                records.append(dict(zip(_MATCH_FIELDS, values, strict=True)))
    return sorted(records, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find all licence matches in rows of ``doc_id`` and ``text``, in one pass without a shuffle.

    Returns ``doc_id``, ``license``, the ``template`` name, ``coverage`` (the fraction of template
    words matched), ``start`` and ``end`` (zero-based code point offsets, end exclusive), and
    ``matched_text``. Overlapping matches are resolved by alignment score, then coverage, then
    template order. An identifier with a suffix, such as ``MIT-0``, is reported in full, never as
    its base licence. A compound SPDX expression, such as ``MIT AND GPL-3.0``, produces one row per
    licence, whether or not the licences after the first have a template.

    A text with no match, including a null or empty text, produces one row with its id and nulls in
    the other columns. Long texts are not truncated, and null ids and duplicate rows get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """
    index = _TemplateIndex(templates, min_coverage)
    matches = make_text_udf(_MATCHES_SCHEMA, lambda: index.scan)(
        docs["text"].cast("string")
    )
    return docs.select("doc_id", matches.alias("found")).selectExpr(
        "doc_id", "inline_outer(found)"
    )
