"""Fingerprint texts as multisets of paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a vector of 64 lanes, and a text's vectors are summed lane-wise modulo
2^32 (Bellare and Micciancio, 1997). The result is independent of paragraph order but sensitive to
multiplicity, and can be updated for inserted or deleted paragraphs without rereading the text.

A paragraph's lanes use only 20 of the 32 bits, so sums rarely wrap and the distance between two
fingerprints estimates how many paragraphs differ. Fingerprints detect accidental changes; they are
not cryptographically secure.

The last three functions operate on DataFrames; the others take and return SQL expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.functions.expressions import quoted

LANES = 64
_LANE_BITS, _PARAGRAPH_BITS = 32, 20


def _wrap_to_int32(lane: str) -> str:
    """Reduce a bigint modulo 2^32 to a signed int."""
    shift = 64 - _LANE_BITS
    return f"int(shiftright(shiftleft({lane}, {shift}), {shift}))"


def split_paragraphs(text: str) -> str:
    """Split a text into its non-empty lines. Null text gives an empty array."""
    return f"array_remove(split(coalesce({text}, ''), '\\n'), '')"


def multiset_hash(items: str) -> str:
    """Hash an array of strings into a fingerprint (an array of ints). Nulls are ignored."""
    digests = f"transform(array_compact(coalesce({items}, array())), p -> unhex(sha2(p, 256)))"
    lane_hash = f"shiftright(xxhash64(lane, digest), {64 - _PARAGRAPH_BITS})"
    return (
        f"aggregate({digests}, array_repeat(0L, {LANES}),"
        f" (sums, digest) -> transform(sums, (total, lane) -> total + {lane_hash}),"
        f" sums -> transform(sums, total -> {_wrap_to_int32('total')}))"
    )


def add_paragraphs(fingerprint: str, paragraphs: str) -> str:
    """Return the fingerprint after adding an array of paragraphs."""
    return f"zip_with({fingerprint}, {multiset_hash(paragraphs)}, (a, b) -> {_wrap_to_int32('bigint(a) + b')})"


def remove_paragraphs(fingerprint: str, paragraphs: str) -> str:
    """Return the fingerprint after removing one occurrence of each paragraph in an array."""
    return f"zip_with({fingerprint}, {multiset_hash(paragraphs)}, (a, b) -> {_wrap_to_int32('bigint(a) - b')})"


def fingerprint_similarity(left: str, right: str) -> str:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    Equal fingerprints score exactly 1. Otherwise the result estimates the Dice coefficient of the
    paragraph counts, with a standard error of up to 1/8.
    """

    def sum_lanes(term: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> {term}), 0D, (s, t) -> s + t)"

    squared_distance = sum_lanes("(double(a) - b) * (double(a) - b)")
    return f"greatest(1 - {squared_distance} / greatest({sum_lanes('double(a) * a + double(b) * b')}, 1D), 0D)"


def to_hex(fingerprint: str) -> str:
    """Format a fingerprint as a lower-case hex string with eight digits per lane."""
    lane_hex = f"substr(hex(lane & {2**_LANE_BITS - 1}L | {2**_LANE_BITS}L), 2)"
    return f"lower(array_join(transform({fingerprint}, lane -> {lane_hex}), ''))"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, in one pass without a shuffle.

    Null and empty texts get all zeros, and long texts are not truncated. Duplicate rows are kept,
    and empty input returns no rows. An existing ``fingerprint`` column is overwritten; all other
    columns pass through unchanged, including nulls.
    """
    return docs.withColumn("fingerprint", expr(multiset_hash(split_paragraphs("text"))))


def apply_edits(
    docs: DataFrame, start: str, length: str, replacement: str
) -> DataFrame:
    """Replace a span of each row's ``text`` and update its ``fingerprint`` incrementally.

    The arguments are SQL expressions over ``docs``: the ``length`` code points at 0-based offset
    ``start`` are replaced with ``replacement``. Only the paragraphs that the span touches are
    hashed, once to remove the old versions and once to add the new ones. There is no shuffle.

    Adds ``edited_text``, ``edited_fingerprint`` and ``likeness`` (the similarity of the two
    fingerprints), overwriting any columns with those names; all others pass through unchanged.
    Null texts and replacements are treated as empty, null and negative numbers as zero, and spans
    are clamped to the end of the text. A null fingerprint gives a null ``edited_fingerprint`` and
    a ``likeness`` of zero. Duplicate rows are kept, and empty input returns no rows.
    """
    edits = docs.selectExpr(
        "struct(*) AS row", f"struct({start}, {length}, {replacement}) AS edit"
    )
    segments = (
        edits.selectExpr(
            "row",
            "coalesce(string(row.text), '') AS text",
            "CAST(edit AS STRUCT<start: BIGINT, size: BIGINT, added: STRING>) AS span",
        )
        .selectExpr("*", "int(least(greatest(span.start, 0), length(text))) AS start")
        .selectExpr(
            "*", "int(least(greatest(span.size, 0), length(text) - start)) AS size"
        )
        .selectExpr(
            "row",
            "left(text, start) AS head",
            "substr(text, start + 1, size) AS removed",
            "coalesce(span.added, '') AS added",
            "substr(text, start + size + 1) AS tail",
        )
    )
    affected_text = r"concat(substring_index(head, '\n', -1), {}, substring_index(tail, '\n', 1))".format
    after_removal = remove_paragraphs(
        "row.fingerprint", split_paragraphs(affected_text("removed"))
    )
    output_exprs = {
        "edited_text": "concat(head, added, tail)",
        "edited_fingerprint": "updated",
        "likeness": fingerprint_similarity("row.fingerprint", "updated"),
    }
    updated = segments.selectExpr(
        "*",
        f"{add_paragraphs(after_removal, split_paragraphs(affected_text('added')))} AS updated",
    )
    return updated.selectExpr(
        *(f"row.{quoted(name)}" for name in docs.drop(*output_exprs).columns),
        *(f"{sql} AS {name}" for name, sql in output_exprs.items()),
    )


def combine_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate row fingerprints into one ``fingerprint`` per group, or for the whole table.

    Use this to verify that two copies of a corpus contain the same paragraphs, however they are
    split across rows. Sums are partially aggregated in each task. Null keys form their own group,
    and null fingerprints are ignored. Without keys, empty input gives an all-zero fingerprint.
    """
    lane_sum = f"bigint(coalesce(sum(CAST(fingerprint[{{}}] AS DECIMAL(20))), 0) % {2**_LANE_BITS})"
    lanes = ", ".join(_wrap_to_int32(lane_sum.format(lane)) for lane in range(LANES))
    return df.groupBy(*keys).agg(expr(f"array({lanes}) AS fingerprint"))
