"""Tests for license scanning: winnowing, alignment and match reporting."""

import random
import re

import numpy as np
import pytest

from freshet.llm import jobs
from freshet.llm.license_templates import COMMON_TEMPLATES, Template
from freshet.llm.licenses import align_in_band, scan_licenses, winnow
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_rows_equal

TEMPLATE_TEXTS = {
    (t.license, t.name): re.sub(r"[][]", "", t.text) for t in COMMON_TEMPLATES
}


def test_winnow_selects_rightmost_minimum_per_window():
    assert winnow(np.array([7, 4, 4, 9, 8, 6, 1, 5]), 3).tolist() == [2, 5, 6]
    assert winnow(np.array([3]), 4).tolist() == [0]


def test_wide_band_score_matches_full_local_alignment():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(1, 12)) for _ in range(2))
        scores = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            diagonal = scores[i, j] + (2 if a[i] == b[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        score, alignment = align_in_band(a, b, -12, 12)
        assert score == scores.max() and all(a[i] == b[j] for i, j in alignment.items())
        assert all(1 <= j - i <= 2 for i, j in align_in_band(a, b, 1, 2)[1].items())


def test_each_template_matches_only_itself(spark):
    texts = [f"Día 🙂. {re.sub(r'[][]', '', t.text)}\nMore." for t in COMMON_TEMPLATES]
    matches = scan_licenses(make_documents_df(spark, enumerate(texts)))
    expected = [(n, t.license, t.name, 1.0, 7) for n, t in enumerate(COMMON_TEMPLATES)]
    assert_rows_equal(
        matches.select("doc_id", "license", "template", "coverage", "start"), expected
    )
    assert all(
        texts[r.doc_id][r.start : r.end] == r.matched_text for r in matches.collect()
    )


def test_detects_edited_text_and_reports_coverage(spark):
    words = re.findall(r"\w+", TEMPLATE_TEXTS["MIT", "grant"])
    # Synthetic edits: two words inserted, three deleted and one substituted.
    edited = [
        *words[:20],
        "Acme",
        "Ltd",
        *words[20:40],
        *words[43:60],
        "other",
        *words[61:],
    ]
    rows = [
        (1, " *\n * ".join(edited).upper()),
        (2, " ".join(words[:50])),
        (3, "Released\u00a0under the “MIT” license"),
        (4, "Distributed under the MIT License"),
    ]
    assert_rows_equal(
        scan_licenses(make_documents_df(spark, rows)).select(
            "doc_id", "license", "coverage"
        ),
        [
            (1, "MIT", 1 - 4 / len(words)),
            (2, None, None),
            (3, "MIT", 1.0),
            (4, "MIT", 0.8),
        ],
    )
    partial_matches = scan_licenses(
        make_documents_df(spark, rows[1:2]), min_coverage=0.5
    )
    assert_rows_equal(
        partial_matches.select("license", "coverage"), [("MIT", 50 / len(words))]
    )


def test_prefers_full_notice_over_partial_match_of_longer_template(spark):
    matches = scan_licenses(
        make_documents_df(spark, [(1, "So it is.\nLicensed under CC BY-NC 4.0.")])
    )
    assert_rows_equal(
        matches.select("coverage", "matched_text"),
        [(1.0, "Licensed under CC BY-NC 4.0")],
    )


def test_ignores_near_misses_and_notices_split_across_documents(spark):
    texts = ["Released under the Acme License", "Licensed under CC BY-XY 4.0"]
    texts += ["all rights", "reserved"]
    matches = scan_licenses(make_documents_df(spark, enumerate(texts)).coalesce(1))
    assert_rows_equal(matches.select("license"), [(None,)] * 4)


def test_reports_every_occurrence_in_long_document(spark):
    filler = random_text(random.Random(3), 100_000) + "\n"
    text = filler + "All rights reserved. " * 300 + "Licensed under CC BY-NC 4.0."
    matches = scan_licenses(make_documents_df(spark, [(1, text)])).select("start")
    assert_rows_equal(matches, [(len(filler) + 21 * n,) for n in range(301)])


def test_edge_case_documents_return_one_null_row_each(spark):
    matches = scan_licenses(
        make_documents_df(spark, EDGE_CASE_ROWS, "found", "license")
    )
    assert_rows_equal(matches, [(doc_id, *[None] * 6) for doc_id, _ in EDGE_CASE_ROWS])
    assert_rows_equal(scan_licenses(make_documents_df(spark, [])), [])
    assert_rows_equal(
        scan_licenses(make_documents_df(spark, [(1, "a b c")]), []), [(1, *[None] * 6)]
    )
    with pytest.raises(ValueError, match="under 3 words"):
        scan_licenses(
            make_documents_df(spark, []), [Template("X", "notice", "too short")]
        )


def test_job_matches_substring_search(spark, sample):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .dropna(subset="text")
        .collect()
    )
    expected = {
        (d.doc_id, name)
        for d in docs
        for text, name in notices.items()
        if text in d.text
    }
    matches = jobs.find_licenses(spark, sample).filter("coverage = 1").collect()
    assert expected == {
        (r.doc_id, r.license) for r in matches if r.license in notices.values()
    }


def test_spdx_tags_distinguish_similar_licenses(spark):
    license_ids = [
        "MIT",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
        "Unlicense",
    ]
    tags = [f"SPDX-License-Identifier: {name}" for name in license_ids]
    texts = [
        f"// {tag}\nint main();" for tag in (*tags, "SPDX-License-Identifier: Zlib")
    ]
    matches = scan_licenses(make_documents_df(spark, enumerate(texts)))[
        "license", "template", "matched_text"
    ]
    assert_rows_equal(
        matches,
        [*((name, "tag", tag) for name, tag in zip(license_ids, tags)), (None,) * 3],
    )


def test_detects_short_notice_with_edited_middle_word(spark):
    texts = ["Licensed under MIT License", "Released under a MIT License"]
    texts += [
        "Licensed under the terms of the MIT License",
        "Released under the MIT-License",
    ]
    matches = scan_licenses(make_documents_df(spark, enumerate(texts)))
    expected = [
        ("MIT", coverage, text) for coverage, text in zip([0.8, 0.8, 1.0, 1.0], texts)
    ]
    assert_rows_equal(matches.select("license", "coverage", "matched_text"), expected)
    custom_templates = [Template("Ours", "notice", "free for any good use")]
    matches = scan_licenses(
        make_documents_df(spark, [(1, "Free for all good use")]), custom_templates
    )
    assert_rows_equal(matches.select("license", "coverage"), [("Ours", 0.8)])


def test_suffixed_identifier_is_reported_as_distinct_license(spark):
    license_ids = [
        "BSD-3-Clause-No-Nuclear-License",
        "MIT-0",
        "GPL-2.0+",
        "GPL-3.0-or-later",
        "MIT",
    ]
    texts = [f"<!-- SPDX-License-Identifier: {name}-->" for name in license_ids]
    texts.append("Released under the MIT-0 License.")
    assert_rows_equal(
        scan_licenses(make_documents_df(spark, enumerate(texts))).select(
            "license", "matched_text"
        ),
        [
            (name, text.strip("<!->. "))
            for name, text in zip([*license_ids, "MIT-0"], texts)
        ],
    )


def test_reports_every_license_in_compound_spdx_expression(spark):
    expressions = {
        "MIT AND GPL-3.0-only": ["MIT", "GPL-3.0-only"],
        "(MIT OR Apache-2.0) AND (Zlib OR LGPL-2.1+).": [
            "MIT",
            "Apache-2.0",
            "Zlib",
            "LGPL-2.1+",
        ],
        "GPL-2.0+ WITH Linux-syscall-note OR BSD-3-Clause */": [
            "GPL-2.0+",
            "BSD-3-Clause",
        ],
        "MIT and nothing else": ["MIT"],
        "MIT\nAND NOTHING ELSE": ["MIT"],
        "MIT ORDINARY": ["MIT"],
        "MIT OR": ["MIT"],
    }
    texts = [f"é🙂 SPDX-License-Identifier: {expression}" for expression in expressions]
    texts.append("LICENSED UNDER CC BY 4.0 AND PROVIDED AS IS")
    expected_licenses = [*expressions.values(), ["CC-BY-4.0"]]
    matches = scan_licenses(make_documents_df(spark, enumerate(texts)).coalesce(1))
    expected_rows = [
        (n, name) for n, names in enumerate(expected_licenses) for name in names
    ]
    assert_rows_equal(matches.select("doc_id", "license"), expected_rows)
    assert all(
        texts[r.doc_id][r.start : r.end] == r.matched_text for r in matches.collect()
    )


def test_ties_are_broken_by_template_order(spark):
    templates = [Template(name, "notice", "free to use") for name in ("Zeta", "Alpha")]
    matches = scan_licenses(
        make_documents_df(spark, [(1, "It is free to use.")]), templates
    )
    assert_rows_equal(matches.select("license"), [("Zeta",)])


def reference_best_match(words):
    """Return the license and coverage of the best match, using unbanded alignment of all templates."""
    candidates = []
    for n, template in enumerate(COMMON_TEMPLATES):
        parts = [
            re.findall("[a-z0-9]+", p) for p in re.split("[][]", template.text.lower())
        ]
        template_words = sum(parts, [])
        if sum(word in words for word in template_words) < 0.75 * len(template_words):
            continue
        score, alignment = align_in_band(
            template_words, words, -len(template_words), len(words)
        )
        ends = np.cumsum([len(part) for part in parts])
        required_spans = map(range, ends[::2], ends[1::2])
        required_offsets = [
            [alignment.get(i, -999) - i for i in span] for span in required_spans
        ]
        coverage = len(alignment) / len(template_words)
        if coverage >= 0.8 and all(
            min(offsets) == max(offsets) > -999 for offsets in required_offsets
        ):
            clipped_count = len(template_words) - 1 - max(alignment) + min(alignment)
            candidates.append((clipped_count - score, -coverage, n))
    return (
        (COMMON_TEMPLATES[min(candidates)[2]].license, -min(candidates)[1])
        if candidates
        else (None, None)
    )


def test_scan_matches_full_alignment_on_edited_templates(spark):
    rng, texts = random.Random(4), []
    for template in COMMON_TEMPLATES * 26:
        # Synthetic edits: random word substitutions, deletions and insertions.
        words = re.findall("[a-z0-9]+", template.text.lower())
        for _ in range(rng.randint(1, len(words) // 5 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["the", "of", "x"], k=rng.randrange(3)
            )
        texts.append(["some", "text", *words, "and", "more"])
    expected = [(n, *reference_best_match(words)) for n, words in enumerate(texts)]
    assert 700 < sum(name is not None for _, name, _ in expected) < len(texts) - 200
    matches = scan_licenses(make_documents_df(spark, enumerate(map(" ".join, texts))))
    assert_rows_equal(matches.select("doc_id", "license", "coverage"), expected)
