"""Tests for pair tiles and collocations, checked against dictionary-based phrase counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from freshet.llm import collocations, jobs, sql
from freshet.llm.collocations import count_phrases, score_collocations, top_collocations
from freshet.llm.pair_tiles import count_pairs, find_dense_tiles, decode_pair_keys
from tests.llm.corpus import EDGE_CASE_ROWS, words_of
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    make_df,
)

TEXTS_SCHEMA = "lang string, text string"
PHRASES_SCHEMA = (
    "lang string, words array<string>, count bigint, prefix_counts array<bigint>,"
    " suffix_counts array<bigint>, lang_words bigint"
)


def reference_collocations(rows, min_count, absorbed_percent, limit):
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            word_totals[lang] += len(words)
            for length in range(1, 6):
                starts = range(len(words) - length + 1)
                counts.update((lang, tuple(words[n : n + length])) for n in starts)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    absorbed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + bool(start))
        if 100 * count >= absorbed_percent * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        n = word_totals[lang]
        splits = (
            (1000 * count * n // (p * q), k, p, q)
            for k, (p, q) in enumerate(split_counts, 1)
        )
        score, split_index, *part_counts = min(splits)
        if (lang, words) not in absorbed:
            scored.append(
                (lang, " ".join(words), count, *part_counts, n, score, split_index)
            )
    ranks = Counter()
    for row in sorted(scored, key=lambda row: (-row[6], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        if ranks[row[0]] <= limit:
            yield *row, ranks[row[0]]


def generate_rows():
    rng = random.Random(12)
    fragments = "the |The |of |a |a a |É |é\t|🙂 |￿ |new york city |to be or not to be|. |,|\r\n| "
    langs = ["en"] * 6 + ["de", None, "und", ""]
    texts = (
        "".join(rng.choices(fragments.split("|"), k=rng.randrange(60)))
        for _ in range(400)
    )
    return [
        (rng.choice(langs), text)
        for text in (*texts, *(text for _, text in EDGE_CASE_ROWS))
    ]


def test_dense_and_sparse_tile_counts_match_counter():
    left, right = np.random.default_rng(0).zipf(1.1, (2, 300_000)) % 2**31
    dense_tiles, tile_index = find_dense_tiles(left, right)
    assert len(dense_tiles) > 1 and 0.1 < (tile_index >= 0).mean() < 0.9
    keys, counts = count_pairs(left, right)
    assert sorted(zip(zip(*decode_pair_keys(keys)), counts)) == sorted(
        Counter(zip(left, right)).items()
    )
    assert [len(part) for part in count_pairs(left[:0], right[:0])] == [0, 0]


def test_collocations_match_python_reference(spark):
    rows = generate_rows()
    docs = make_df(spark, TEXTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["block", "count", "id"], lit(0))
    )
    phrases = count_phrases(docs.repartition(5), min_count=4)
    for absorbed_percent, limit in [(100, 10**6), (60, 25)]:
        actual = top_collocations(score_collocations(phrases, absorbed_percent), limit)
        assert_rows_equal(
            actual, reference_collocations(rows, 4, absorbed_percent, limit)
        )


def test_counts_skewed_phrase_with_broadcast_disabled(spark, no_broadcasts):
    rows = (
        generate_rows()[:100] + [("en", "Buy now buy now buy now " + "x" * 5000)] * 300
    )
    phrases = count_phrases(
        make_df(spark, TEXTS_SCHEMA, rows).repartition(7), 9, broadcast_limit=0
    )
    actual = top_collocations(score_collocations(phrases), 500)
    assert_rows_equal(actual, reference_collocations(rows, 9, 100, 500))


def test_shuffles_pairs_on_single_key_and_counts_nulls_and_duplicates(
    spark, monkeypatch
):
    original_checkpoint = collocations.checkpoint_with_tally
    shuffle_keys = []

    def record_shuffle_keys(totals, **aggregates):
        plan = re.sub(r"#\d+L?", "", get_executed_plan(totals))
        shuffle_keys.extend(re.findall(r"hashpartitioning\((.*), \d+\)", plan))
        return original_checkpoint(totals, **aggregates)

    monkeypatch.setattr(collocations, "checkpoint_with_tally", record_shuffle_keys)
    rows = [
        (None, "a b a b b a"),
        ("en", "b a b a a b c"),
        ("en", None),
        (None, ""),
    ] * 2
    phrases = count_phrases(
        make_df(spark, TEXTS_SCHEMA, rows).repartition(2), min_count=2
    )
    assert shuffle_keys == ["lang, word", *["pair"] * 4]
    actual = top_collocations(score_collocations(phrases), 99)
    assert_rows_equal(actual, reference_collocations(rows, 2, 100, 99))


def test_pair_key_overflow_raises(spark, monkeypatch):
    assert collocations._MAX_SIDE**2 - 1 <= np.iinfo(np.int64).max
    monkeypatch.setattr(collocations, "_MAX_SIDE", 2)
    with pytest.raises(OverflowError, match="3 frequent phrases"):
        count_phrases(make_df(spark, TEXTS_SCHEMA, [("en", "a b c")]), min_count=1)


@pytest.mark.parametrize(
    "lang, expected", [("en", {0: 2, 2: 1}), ("", {1: 0}), ("fr", {})]
)
def test_word_lookup_only_uses_ranks_from_same_language(lang, expected):
    ranks = {
        "lang": ["", "en", "en", "en"],
        "word": ["b", "a", "é", "z"],
        "id": [0, 1, 2, 3],
    }
    batch = pa.record_batch(
        {"cell": [0, 1, 2], "lang": [lang] * 3, "word": ["é", "b", "a"]}
    )
    actual = collocations._WordBlock.look_up(batch, pa.table(ranks)).to_pydict()
    assert dict(zip(actual["cell"], actual["id"])) == expected


def test_pair_lookup_skips_keys_below_between_and_above_ranked_keys():
    ranks = pa.table({"pair": [3, 8, 2**62], "id": [2, 0, 1]})
    batch = pa.record_batch({"cell": range(5), "pair": [2**62 + 1, 3, 0, 5, 2**62]})
    assert collocations._PairBlock.look_up(batch, ranks).to_pydict() == {
        "cell": [1, 4],
        "id": [2, 1],
    }
    assert len(collocations._PairBlock.look_up(batch[:0], ranks)) == 0


def test_languages_without_frequent_words_do_not_affect_others(spark):
    rows = [
        ("de", None),
        ("fr", " . "),
        ("it", "a b"),
        ("es", "a. a"),
        *[(None, "a b c")] * 2,
    ]
    phrases = count_phrases(make_df(spark, TEXTS_SCHEMA, rows).coalesce(1), min_count=2)
    actual = top_collocations(score_collocations(phrases), 9)
    assert_rows_equal(actual, reference_collocations(rows, 2, 100, 9))


def test_counts_overlapping_phrases_and_splits_at_punctuation(spark):
    docs = make_df(
        spark, TEXTS_SCHEMA, [(None, "Ha ha\tHA  ha! ha"), (None, "ha rare ha")]
    ).coalesce(1)
    assert_rows_equal(
        count_phrases(docs, min_count=2),
        [
            ("und", ["ha"], 7, [7], [7], 8),
            ("und", ["ha"] * 2, 3, [7, 3], [3, 7], 8),
            ("und", ["ha"] * 3, 2, [7, 3, 2], [2, 3, 7], 8),
        ],
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 10**12 + 7
    n = 10**14 + 31
    part_count = 3 * 10**13
    phrase = (
        "en",
        ["x", "y", "z"],
        count,
        [part_count, part_count + 1, count],
        [count, part_count, part_count + 1],
        n,
    )
    score = 1000 * count * n // part_count**2
    assert score == 1000 * count * n // (part_count + 1) ** 2
    edge_case = ("en", ["p", "q"], count, [count, count], [count, n + 1], n)
    assert_rows_equal(
        score_collocations(make_df(spark, PHRASES_SCHEMA, [phrase, edge_case])),
        [
            ("en", "x y z", count, part_count, part_count, n, score, 1),
            ("en", "p q", count, count, n + 1, n, 999, 1),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", " .,")]], ids=len
)
def test_input_without_words_returns_no_rows(spark, rows):
    phrases = count_phrases(make_df(spark, TEXTS_SCHEMA, rows))
    assert_rows_equal(top_collocations(score_collocations(phrases), 9), [])


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(jobs.find_collocations(spark, sample), sample, sql.COLLOCATIONS)
