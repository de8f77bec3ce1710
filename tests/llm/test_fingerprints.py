"""Tests for document fingerprints computed as a multiset hash of paragraphs."""

import hashlib
import random
import struct

import pytest
import xxhash

from freshet.llm import fingerprints
from freshet.llm.fingerprints import (
    apply_edits,
    combine_fingerprints,
    fingerprint_documents,
    split_paragraphs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, make_documents_df
from tests.support import assert_rows_equal, get_executed_plan, make_df


def reference_fingerprint(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    seeds = (xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(64))
    lanes = (
        sum(
            int.from_bytes(xxhash.xxh64_digest(d, seed), signed=True) >> 44
            for d in digests
        )
        for seed in seeds
    )
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def reference_similarity(*texts):
    first, second = (
        struct.unpack(">64i", bytes.fromhex(reference_fingerprint(t))) for t in texts
    )
    squared_distance = sum((a - b) ** 2 for a, b in zip(first, second, strict=True))
    return max(
        1 - squared_distance / max(sum(lane**2 for lane in first + second), 1), 0.0
    )


def fingerprint_text(text):
    return fingerprints.multiset_hash(split_paragraphs(text))


def test_fingerprints_match_reference_for_edge_cases_and_overflow(spark):
    rows = [*EDGE_CASE_ROWS, (1, "again\n" * 20_000)]
    fingerprinted = fingerprint_documents(
        make_documents_df(spark, rows, "fingerprint", "lane", "sums")
    )
    actual = fingerprinted.selectExpr(
        "doc_id", "lane", fingerprints.to_hex("fingerprint")
    )
    assert_rows_equal(
        actual,
        [(doc_id, "extra", reference_fingerprint(text)) for doc_id, text in rows],
    )
    assert_no_python_udfs(get_executed_plan(fingerprinted))
    assert_rows_equal(fingerprint_documents(make_documents_df(spark, [])), [])


def test_fingerprint_ignores_paragraph_order_but_not_count_or_content(spark):
    variants = ["b\n\na\na\n", "a\nb", "a\nb\nb", "a\na\nB", "a\nab"]
    comparisons = make_df(spark, "text string", zip(variants)).selectExpr(
        f"{fingerprint_text('text')} = {fingerprint_text(r"'a\na\nb'")}"
    )
    assert [row[0] for row in comparisons.collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_adding_and_removing_paragraphs_matches_full_recompute(spark):
    long_text = "x\n" * 9000
    edits = [
        ("a\nb\nb", "b", "c\nd", "d\nc\nb\na"),
        ("a", "a", None, ""),
        (long_text, None, long_text, long_text * 2),
    ]
    df = make_df(spark, "old string, gone string, added string, new string", edits)
    after_removal = fingerprints.remove_paragraphs(
        fingerprint_text("old"), split_paragraphs("gone")
    )
    updated = fingerprints.add_paragraphs(after_removal, split_paragraphs("added"))
    assert_rows_equal(
        df.selectExpr(f"{updated} = {fingerprint_text('new')}"), [(True,)] * 3
    )


def reference_edit(text, start, length, replacement):
    start = max(start or 0, 0)
    length = max(length or 0, 0)
    edited = (text or "")[:start] + (replacement or "") + (text or "")[start + length :]
    return edited, reference_fingerprint(edited), reference_similarity(text, edited)


def test_arbitrary_span_edits_match_full_recompute(spark):
    rng = random.Random(7)

    def random_string(length_limit):
        return "".join(rng.choices("ab é😀\n\n", k=rng.randrange(length_limit)))

    spans = ((rng.randint(-2, 32), rng.randint(-2, 12)) for _ in range(400))
    edits = [(random_string(30), *span, random_string(8)) for span in spans]
    edits += [
        (None, None, None, None),
        (None, 3, 3, "a\nb"),
        *[("a\nb", 1, 1, None)] * 2,
        ("a\nb", 2**62, 2**62, "c"),
        ("again\n" * 20_000, 60_001, 9, "new\n"),
    ]
    docs = make_df(spark, "text string, start bigint, size bigint, added string", edits)
    edited = apply_edits(fingerprint_documents(docs), "start", "size", "added")
    actual = edited.selectExpr(
        "edited_text", fingerprints.to_hex("edited_fingerprint"), "likeness"
    )
    assert_rows_equal(actual, [reference_edit(*edit) for edit in edits])
    assert_no_python_udfs(plan := get_executed_plan(edited))
    assert "Exchange" not in plan


def test_edit_updates_stored_fingerprint_incrementally(spark):
    stored = fingerprint_documents(make_df(spark, "text string", [("far\nold\naway",)]))
    excerpt = stored.selectExpr(
        "'old' AS text", "explode(array(fingerprint, NULL)) AS fingerprint"
    )
    edited = apply_edits(excerpt, "0", "3", "'new'")
    full_texts = "far\nold\naway", "far\nnew\naway"
    assert_rows_equal(
        edited.selectExpr(fingerprints.to_hex("edited_fingerprint"), "likeness"),
        [
            (reference_fingerprint(full_texts[1]), reference_similarity(*full_texts)),
            (None, 0.0),
        ],
    )


def test_edits_preserve_extra_columns_with_any_name(spark):
    extra_columns = ("row", "edit", "head", "updated", "likeness")
    docs = fingerprint_documents(make_documents_df(spark, [(1, "a")], *extra_columns))
    edited = apply_edits(docs, "1", "0", "head")
    assert_rows_equal(
        edited.select("edited_text", *extra_columns[:4]), [("aextra", *["extra"] * 4)]
    )
    assert edited.columns.count("likeness") == 1
    assert_rows_equal(apply_edits(docs.limit(0), "0", "0", "NULL"), [])


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(start):
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_text(0), make_text(start)) for start in (0, 10, 50, 100)] + [
        (None, ""),
        ("", "a"),
    ]
    df = make_df(spark, "a string, b string", pairs)
    actual = [
        row[0]
        for row in df.selectExpr(
            fingerprints.fingerprint_similarity(
                fingerprint_text("a"), fingerprint_text("b")
            )
        ).collect()
    ]
    assert actual == [
        1,
        *(pytest.approx(fraction, abs=0.2) for fraction in (0.9, 0.5, 0)),
        1,
        0,
    ]


def test_combined_fingerprint_covers_all_paragraphs_in_group(spark):
    rows = [(1, "a\nb"), (1, "a"), (None, "c"), (1, None)]
    fingerprinted = fingerprint_documents(make_documents_df(spark, rows))
    hex_expr = fingerprints.to_hex("fingerprint")
    assert_rows_equal(
        combine_fingerprints(fingerprinted, "doc_id").selectExpr("doc_id", hex_expr),
        [(1, reference_fingerprint("a\na\nb")), (None, reference_fingerprint("c"))],
    )
    assert_rows_equal(
        combine_fingerprints(fingerprinted.limit(0)).selectExpr(hex_expr),
        [("0" * 512,)],
    )
