"""Clean web text line by line before document-level filtering.

Good articles are often surrounded by menus and notices, so document-level rules either keep the
boilerplate or drop the whole article. This module evaluates each line first and removes those that
match a rule. Line removal only rejects a document if too much of it is lost (Penedo et al., 2023).

Each rule is a SQL predicate on ``line``, so callers can drop rules or add their own.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.functions.expressions import literal, evaluate_once, quoted
from freshet.llm.text_statistics import STATISTICS, SYMBOLS, text_statistics

# Punctuation that ends a sentence or introduces a list: Latin, East Asian, Arabic and Urdu, Indic,
# Armenian, Ethiopic, Tibetan, Burmese and Khmer.
_SENTENCE_TERMINATORS = ".!?:…。．！？：؟۔।॥։።፧།။។"

# Thai and Lao do not use sentence-ending punctuation.
_UNPUNCTUATED_SCRIPTS = r"\p{IsThai}\p{IsLao}"

# Closing quotes and brackets that may follow a sentence terminator.
_CLOSING_PUNCTUATION = r"""\"')\]”’»“«」』）"""

# Separators between menu or breadcrumb items.
_MENU_SEPARATORS = "|>»›·•/"

# Link and button labels that appear on a line of their own.
_LINK_LABELS = (
    "back to top",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from notices that sites repeat on every page.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

# Longer lines containing these labels or phrases are assumed to be prose that mentions them.
_LONGEST_LABEL, _LONGEST_NOTICE = 30, 200

_WHITE_SPACE = literal(" \t\x0b\x0c\r")


def _has_dense_matches(pattern: str, min_matches: int, chars_per_match: int) -> str:
    """Build a SQL predicate requiring at least ``min_matches`` matches and one per ``chars_per_match``."""
    match_count = f"regexp_count(line, {literal(pattern)})"
    return f"{match_count} >= greatest({min_matches}, length(line) / {chars_per_match})"


_SENTENCE_END_PATTERN = f"[{_SENTENCE_TERMINATORS}{_UNPUNCTUATED_SCRIPTS}]"

# A terminator followed by closing punctuation, wide or invisible spaces, or footnote marks like [12].
_SENTENCE_END_WITH_SUFFIX_PATTERN = rf"{_SENTENCE_END_PATTERN}(?:[{_CLOSING_PUNCTUATION}\p{{Zs}}\p{{Cf}}]|\[\w{{1,3}}\])++\z"

_LINK_LABEL_PATTERN = literal(rf"(?iU)^\W*(?:{'|'.join(_LINK_LABELS)})\W*$")

# Order matters: a removed line is attributed to the first rule it matches.
LINE_RULES = {
    "navigation": (
        f"(length(line) <= {_LONGEST_LABEL} AND line RLIKE {_LINK_LABEL_PATTERN})"
        f" OR {_has_dense_matches(f' [{_MENU_SEPARATORS}] ', 2, 30)}"
    ),
    "boilerplate": (
        f"length(line) <= {_LONGEST_NOTICE} AND lower(line) RLIKE {literal('|'.join(_BOILERPLATE_PHRASES))}"
    ),
    "punctuation": (
        f"NOT (right(line, 1) RLIKE {literal(_SENTENCE_END_PATTERN)} OR line RLIKE {literal(_SENTENCE_END_WITH_SUFFIX_PATTERN)})"
        f" OR {_has_dense_matches(f'[{SYMBOLS}!?]', 4, 10)}"
    ),
}


@dataclass(frozen=True)
class RejectionThresholds:
    """Thresholds for rejecting documents by word count, repetition and percentage of text removed."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_removed_percent: int = 30


def _apply_cleaning_rules(
    docs: DataFrame, rules: Mapping[str, str], thresholds: RejectionThresholds
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its cleaned text and cleaning metrics."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {rule_id}"
        for rule_id, predicate in enumerate(rules.values(), 1)
    )
    line_result = f"struct(CASE WHEN line = '' THEN 0 {when_clauses} ELSE 0 END AS rule, length(line) AS size)"
    line_results = f"transform(transform(lines, raw -> btrim(raw, {_WHITE_SPACE})), line -> {line_result})"

    def count_chars_where(condition: str) -> str:
        return (
            f"aggregate(verdicts, 0L, (total, v) -> total + IF({condition}, v.size, 0))"
        )

    return (
        docs.selectExpr("struct(*) AS row", "coalesce(string(text), '') AS text")
        .withColumn("figures", text_statistics(col("text")))
        .selectExpr("row", "figures.*", r"split(text, '\n') AS lines")
        .selectExpr("*", f"{evaluate_once(line_results)} AS verdicts")
        .selectExpr(
            "row",
            *STATISTICS,
            f"n_words < {thresholds.min_words:d}"
            f" OR 100 * n_repeat_words > {thresholds.max_repeated_percent:d} * n_words AS base_failed",
            f"{count_chars_where('true')} AS line_chars",
            f"{count_chars_where('v.rule > 0')} AS removed_chars",
            "NOT base_failed"
            f" AND 100 * removed_chars <= {thresholds.max_removed_percent:d} * line_chars AS kept",
            *(
                f"size(filter(verdicts, v -> v.rule = {rule_id})) AS {quoted(f'{name}_lines')}"
                for rule_id, name in enumerate(rules, 1)
            ),
            r"array_join(filter(lines, (raw, n) -> verdicts[n].rule = 0), '\n') AS cleaned_text",
        )
    )


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, str] = LINE_RULES,
    thresholds: RejectionThresholds = RejectionThresholds(),
) -> DataFrame:
    """Clean and evaluate each row of ``doc_id`` and ``text``, in one pass without a shuffle.

    Returns ``doc_id``; the ``text_statistics`` of the original text; ``base_failed``, true if those
    statistics alone reject the document; the number of code points in all lines (``line_chars``)
    and in removed lines (``removed_chars``); the ``kept`` flag; a ``<rule>_lines`` count of the
    lines removed by each rule; and ``cleaned_text``.

    Lines are trimmed for matching and measuring, but retained lines are output unchanged, and blank
    lines are always retained. A line that matches several rules is attributed to the first. A null
    text is treated as empty, so it fails the minimum word count. Long texts are not truncated, and
    null ids and duplicate rows get no special handling. Other columns are ignored, and empty input
    returns no rows.
    """
    evaluated_df = _apply_cleaning_rules(
        docs.select("doc_id", "text"), rules, thresholds
    )
    return evaluated_df.selectExpr("row.doc_id", "* EXCEPT (row)")


def filter_clean_documents(
    docs: DataFrame,
    rules: Mapping[str, str] = LINE_RULES,
    thresholds: RejectionThresholds = RejectionThresholds(),
) -> DataFrame:
    """Return the rows that ``clean_lines`` marks as kept, with ``text`` replaced by the cleaned text.

    All other columns pass through unchanged, regardless of name. Duplicate rows are either all kept
    or all dropped.
    """
    columns = (
        "cleaned_text AS text" if name == "text" else f"row.{quoted(name)}"
        for name in docs.columns
    )
    return (
        _apply_cleaning_rules(docs, rules, thresholds)
        .filter("kept")
        .selectExpr(*columns)
    )
