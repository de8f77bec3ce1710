"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

import math
import os
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from freshet.llm import bloom, jobs, language_model
from freshet.llm.arrays import splitmix64
from freshet.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, words_of
from tests.support import assert_rows_equal

RNG = random.Random(1)
TRAINING_ROWS = [(n, random_text(RNG, 200)) for n in range(40)] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [(n, random_text(RNG, 50) + " zzz") for n in range(40, 50)]


def reference_tokenize(text):
    return [*words_of(text), None]


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.8, 50_000), np.zeros(50_000, int))
    bloom_filter = bloom.build_filter(keys[:50_000], counts[:50_000])
    levels = bloom.probe_levels(bloom_filter, keys)
    assert (levels >= bloom.quantise(counts)).all()
    assert (levels > bloom.quantise(counts)).mean() < 0.025
    assert bloom.quantise(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        41,
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_about_one_for_rare_and_common_contexts(order):
    rng = np.random.default_rng(order)
    vocab_size = 200_000
    weights = 1 / np.arange(3, vocab_size + 3)
    _, corpus = np.unique(
        rng.choice(vocab_size, 1_500_000, p=weights / weights.sum()),
        return_inverse=True,
    )
    counts = np.bincount(corpus)
    word_hashes = splitmix64(np.arange(1, len(counts) + 1, dtype=np.uint64))
    assert len(word_hashes) > 100_000
    ngram_hashes = language_model._Ngrams(
        word_hashes, corpus, np.array([len(corpus)]), order
    ).longer()
    bloom_filter = bloom.build_filter(
        *np.unique(np.append(word_hashes[corpus], ngram_hashes), return_counts=True)
    )
    get_levels = partial(bloom.probe_levels, bloom_filter)
    model = (
        language_model.ModelShape(order, 1, len(corpus), len(word_hashes)),
        counts,
        get_levels(word_hashes),
    )

    for level in range(1, bloom.quantise(counts.max()) + 1):
        for pos in rng.choice(
            np.flatnonzero(bloom.quantise(counts)[corpus[order:]] == level), 2
        ):
            context = np.tile(corpus[pos + 2 : pos + order + 1], (len(word_hashes), 1))
            tokens = np.column_stack([context, np.arange(len(word_hashes))]).ravel()
            queries = language_model._Ngrams(
                word_hashes, tokens, np.full(len(word_hashes), order), order
            )
            next_token_probs = language_model._token_probabilities(
                queries, *model, get_levels
            )[order - 1 :: order]
            assert 0.8 < next_token_probs.sum() < 1.25


@pytest.fixture(scope="module")
def trigrams(spark):
    docs = make_documents_df(spark, TRAINING_ROWS, "shard")
    return train_language_model(docs, order=3, text_bytes_per_shard=200_000)


def test_unigram_baseline_uses_exact_counts(spark, trigrams):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    assert (trigrams.shape.tokens, trigrams.shape.vocabulary) == (
        counts.total(),
        len(counts),
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            n,
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((c + 0.5) / smoothed_total) for c in freqs),
        )
        for n, text in TRAINING_ROWS + HELD_OUT_ROWS
        for freqs in [[counts[token] for token in reference_tokenize(text)]]
    ]
    docs = make_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS, "score", "figures")
    assert_rows_equal(score_texts(docs, trigrams).drop("score"), expected)


def test_scores_approximate_exact_count_reference(spark, trigrams):
    def iter_ngrams(text):
        padded = [None, *reference_tokenize(text)]
        for end in range(2, len(padded) + 1):
            yield [tuple(padded[end - n : end]) for n in range(1, min(3, end) + 1)]

    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for suffixes in iter_ngrams(text)
        for ngram in suffixes
    )
    smoothed_total = trigrams.shape.tokens + 0.5 * (trigrams.shape.vocabulary + 1)

    def log_probability(suffixes):
        probability = (counts[suffixes[0]] + 0.5) / smoothed_total
        for ngram in suffixes[1:]:
            backoff_mass = 10 * max(counts[ngram[:-1]], 1) ** 0.8
            total = counts[ngram[:-1]] + backoff_mass
            max_ratio = 0.16 * 25 ** counts[ngram].bit_length()
            ngram_probability = min(counts[ngram] / total, max_ratio * probability)
            probability = ngram_probability + probability * backoff_mass / total
        return math.log10(probability)

    rows = TRAINING_ROWS[:5] + HELD_OUT_ROWS
    expected = [(n, sum(map(log_probability, iter_ngrams(text)))) for n, text in rows]
    assert_rows_equal(
        score_texts(make_documents_df(spark, rows), trigrams)["doc_id", "score"],
        expected,
        0.06,
    )


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(spark, trigrams):
    assert trigrams.shape.shards > 5
    docs = make_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS, "block", "docs")
    expected = score_texts(docs, trigrams).collect()
    assert_rows_equal(score_texts(docs, trigrams, broadcast_limit=0), expected)


@pytest.mark.parametrize("order", [1, 2])
def test_lookups_handle_multiple_batches_and_empty_shards(spark, order):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    model = train_language_model(
        make_documents_df(session, [(1, "a b " * 20)]), order, 4
    )
    assert model.table.count() < model.shape.shards
    docs = make_documents_df(
        session, [*HELD_OUT_ROWS, (None, "A b b"), (7, None)]
    ).repartition(4)
    assert_rows_equal(
        score_texts(docs, model, broadcast_limit=0), score_texts(docs, model).collect()
    )


def test_training_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        files = spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {
            path for path in files.mkString("\n").splitlines() if "/shuffle_" in path
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    model = train_language_model(make_documents_df(spark, TRAINING_ROWS))
    assert (
        sum(map(os.path.getsize, list_shuffle_files() - files_before))
        < model.size_bytes / 10
    )
    assert spark.conf.getAll == conf_before


def test_score_depends_on_word_order(spark, trigrams):
    words = TRAINING_ROWS[0][1].split()
    docs = make_documents_df(
        spark, enumerate([" ".join(words), " ".join(reversed(words))])
    )
    original_row, reversed_row = sorted(score_texts(docs, trigrams).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score + 100


@pytest.mark.parametrize("broadcast_limit", [-1, 1000])
def test_handles_empty_input(spark, broadcast_limit):
    model = train_language_model(make_documents_df(spark, []))
    assert_rows_equal(
        score_texts(make_documents_df(spark, []), model, broadcast_limit), []
    )
    scored = score_texts(make_documents_df(spark, [(1, "a b")]), model, broadcast_limit)
    assert_rows_equal(scored, [(1, 3, 0, 0.0, 0.0)])


def test_model_outperforms_baseline_on_held_out_documents(spark, sample):
    rows = jobs.score_fluency(spark, sample).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(
        row.score < 0 and (row.held_out or row.n_known == row.n_tokens) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
