"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ce di fo gu hé ja ke li mo nü pa".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words with occasional line breaks."""
    separators = [" "] * 24 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip().capitalize()


# Null ids and texts, blank texts, non-ASCII scripts, duplicate rows and ids, and long texts.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (1004, "One"),
    (1005, " one  TWO "),
    (1006, "É é İ ß\u00a0ẞ 漢字 🙂🙂 e\u0301 \x01 \x00 a\x1cb\u2028c <|endoftext|>"),
    (1007, "the same row\ntwice over"),
    (1007, "the same row\ntwice over"),
    (1007, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-5, "x" * 70_000),
    (2**63 - 1, random_text(random.Random(0), 60_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus constant-valued ``extra_columns``."""
    docs = make_df(spark, "doc_id bigint, text string", rows)
    return docs.withColumns({name: lit("extra") for name in extra_columns})


def words_of(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the 64-bit SimHash of a text's word shingles, one bit at a time."""
    words = words_of(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def assert_no_python_udfs(plan: str) -> None:
    """Assert that a physical plan contains no Python, pandas or Arrow UDF operators."""
    assert not re.search("Python|Pandas|Arrow", plan)
