"""String cleaning and normalization."""

from freshet.functions.expressions import literal


def contains_ignoring_case(text: str, substring: str) -> str:
    """Check whether ``text`` contains the literal ``substring``, ignoring case; false for null."""
    return f"(contains(lower({text}), {literal(substring.lower())}) IS TRUE)"


def title_case(text: str) -> str:
    """Capitalize each run of letters. ``initcap`` alone only treats spaces as word boundaries."""
    tokens = rf"regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}+', 0)"
    return f"array_join(transform({tokens}, run -> initcap(run)), '')"


def strip_padding(text: str) -> str:
    """Trim spaces and non-breaking spaces; null if the result is empty."""
    return f"nullif(btrim({text}, ' \N{NO-BREAK SPACE}'), '')"


def column_label(text: str) -> str:
    """Format text for use in a column name: lowercase, with spaces replaced by underscores."""
    return f"replace(lower({text}), ' ', '_')"
