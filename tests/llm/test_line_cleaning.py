"""Tests for line-level cleaning, checked against a Python reference and hand-labelled pages."""

import random
import re
from collections import Counter

import pytest

from freshet.llm import jobs, sql
from freshet.llm.line_cleaning import (
    RejectionThresholds,
    clean_lines,
    filter_clean_documents,
)
from freshet.llm.text_statistics import STATISTICS
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_matches_sql, assert_rows_equal, get_executed_plan

RNG = random.Random(11)
ARTICLE = random_text(RNG, 150).rstrip(".,") + "."

# Synthetic web page boilerplate lines, each mapped to the rule that removes it.
BOILERPLATE_LINES = {
    "Home | News | Sport | About us.": "navigation",
    "  Shop › Garden › Tools\r": "navigation",
    "« Previous page": "navigation",
    "READ MORE...": "navigation",
    "© 2024 Example Ltd.": "boilerplate",
    "This site uses cookies. See our Privacy Policy.": "boilerplate",
    "Posted in Uncategorised": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "cheap$$$ pills### here.": "punctuation",
    '")': "punctuation",
    "Early life[2]": "punctuation",
    "See ch. 4 (part two)": "punctuation",
}
PROSE_LINES = [
    "He said: “It is over.”",
    "Really?! ",
    "这是一个句子。",
    "یہ ایک جملہ ہے۔",
    "ይህ ዓረፍተ ነገር ነው።",
    "นี่คือประโยค",
    "Нажмите Home.",
    "The river rose by two metres.[4][a]",
    "It was 'over.'\u200b",
    "Prices rose by 5% & wages by 3% (see below).",
    "She went home.",
    "The court held that "
    + "a very long and winding " * 10
    + "privacy policy binds nobody.",
    "",
    " \t",
]


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_python_reference(spark):
    fragments = ["a ", "A ", "é#\t", "a\n", "\n", " \x0b", "a b c d ", "<b>\r\n"]
    texts = [
        "".join(RNG.choices(fragments[: RNG.randint(1, 8)], k=n % 70))
        for n in range(600)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = clean_lines(
        make_documents_df(spark, rows, "row", "lines", "kept", "figures", "n_words")
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_rows_equal(actual.select("doc_id", *STATISTICS, "base_failed"), expected)
    assert actual.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_repeated_ngrams_are_not_counted_across_documents(spark):
    texts = ["a b c d", "e f g h"] * 3 + ["a b c d e f g h"] * 2
    actual = clean_lines(make_documents_df(spark, enumerate(texts)).coalesce(1))
    assert_rows_equal(actual.select("n_repeat_words", "n_dup_lines"), [(0, 0)] * 8)


def test_removed_line_is_attributed_to_first_matching_rule(spark):
    lines = [*BOILERPLATE_LINES, *PROSE_LINES]
    actual = clean_lines(make_documents_df(spark, enumerate(lines)))
    rules = ("navigation", "boilerplate", "punctuation")
    expected = [
        (
            n,
            "" if line in BOILERPLATE_LINES else line,
            *(int(BOILERPLATE_LINES.get(line) == rule) for rule in rules),
        )
        for n, line in enumerate(lines)
    ]
    assert_rows_equal(
        actual.select("doc_id", "cleaned_text", *(f"{r}_lines" for r in rules)),
        expected,
    )


def test_pages_are_cleaned_and_flagged_by_removed_fraction(spark):
    pages = []
    for _ in range(200):
        lines = ARTICLE.split("\n")[: RNG.randrange(6)] + RNG.sample(
            [*BOILERPLATE_LINES, *PROSE_LINES], 9
        )
        pages.append(RNG.sample(lines, len(lines)))
    expected = []
    for n, lines in enumerate(pages):
        removed_chars = sum(
            len(line.strip()) for line in lines if line in BOILERPLATE_LINES
        )
        passes_base_checks = not reference_statistics("\n".join(lines))[-1]
        is_kept = passes_base_checks and removed_chars <= 0.3 * sum(
            len(line.strip()) for line in lines
        )
        expected.append(
            (
                n,
                removed_chars,
                is_kept,
                "\n".join(line for line in lines if line not in BOILERPLATE_LINES),
            )
        )
    assert 20 < sum(row[2] for row in expected) < 180
    actual = clean_lines(make_documents_df(spark, enumerate(map("\n".join, pages))))
    assert_rows_equal(
        actual.select("doc_id", "removed_chars", "kept", "cleaned_text"), expected
    )
    assert "Exchange" not in get_executed_plan(actual)


@pytest.mark.parametrize("removed, kept", [(30, True), (31, False)])
def test_removed_text_threshold_is_inclusive(spark, removed, kept):
    text = "y" * (100 - removed) + "\n" + "x" * removed
    actual = clean_lines(
        make_documents_df(spark, [(1, text)]),
        {"my x": "line LIKE 'x%'"},
        RejectionThresholds(2),
    )
    assert_rows_equal(actual.select("kept", "my x_lines"), [(kept, 1)])


def test_filter_cleans_text_and_preserves_other_columns(spark):
    page = "\n".join(
        [*list(BOILERPLATE_LINES)[:2], ARTICLE, *list(BOILERPLATE_LINES)[4:6]]
    )
    rows = [
        (1, page),
        (1, page),
        (None, ARTICLE),
        (2, "\n".join(BOILERPLATE_LINES)),
        (3, None),
        (4, ""),
    ]
    filtered = filter_clean_documents(
        make_documents_df(spark, rows, "cleaned_text", "kept", "line")
    )
    assert_rows_equal(
        filtered, [(doc_id, ARTICLE, *["extra"] * 3) for doc_id in (1, 1, None)]
    )
    assert get_executed_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows_equal(filter_clean_documents(make_documents_df(spark, [])), [])


def test_job_matches_reference_sql_and_quality_labels(spark, sample):
    actual = jobs.apply_quality_rules(spark, sample)
    assert_matches_sql(
        actual["doc_id", *STATISTICS, "base_failed"], sample, sql.TEXT_STATISTICS
    )
    labelled = actual.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
    assert jobs.clean_documents(spark, sample).count() == actual.filter("kept").count()
