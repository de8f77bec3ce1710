"""Tests for gated attention pooling over passages and the quality classifier."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from freshet.llm import jobs, quality
from freshet.llm.attention import ForwardPass, init_weights
from freshet.llm.quality import (
    PASSAGE_WORDS,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(0, 0.3, w.shape) for k, w in init_weights(5, rng).items()}
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss(**overrides):
        scores = ForwardPass({**weights, **overrides}, features, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, features, sizes).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss(**{name: weights[name] + step}) - loss(
            **{name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_encoding_is_independent_of_batching():
    texts = ["", "a " * 64, "b " * 65, " ", "c"]
    features, sizes = quality.encode_passages(pa.array(texts))
    assert sizes.tolist() == [1, 1, 2, 1, 1]
    assert (
        features
        == np.vstack([quality.encode_passages(pa.array([t]))[0] for t in texts])
    ).all()


@pytest.fixture(scope="module")
def spoiled():
    """Return ten-passage documents, with passage ``id % 10`` corrupted in those with odd IDs."""
    rng = random.Random(4)
    texts = [[random_text(rng, PASSAGE_WORDS) for _ in range(10)] for _ in range(300)]
    for n in range(1, 300, 2):
        # Synthetic noise: uppercase one passage and add exclamation marks.
        texts[n][n % 10] = texts[n][n % 10].upper().replace(" ", "!! ")
    return list(enumerate(map(" ".join, texts)))


@pytest.fixture(scope="module")
def model(spark, spoiled):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (201, None),
        (1001, 0),
    ]
    docs_df = make_documents_df(
        spark, spoiled + spoiled[:2] + EDGE_CASE_ROWS, "label", "quality", "draw"
    )
    return train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), steps=200
    )


def test_attention_identifies_corrupted_passage_in_held_out_documents(
    spark, spoiled, model
):
    rows = score_quality(make_documents_df(spark, spoiled[200:]), model).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 2 == 0) for row in rows)
    assert all(row.key_passage == row.doc_id % 10 for row in rows if row.doc_id % 2)


def reference_features(words):
    def normalized_histogram(values, num_bins):
        return [values.count(value) / max(len(values), 1) for value in range(num_bins)]

    characters = [chr(byte) if byte < 128 else "é" for word in words for byte in word]
    char_classes = [
        [c.isupper(), c.islower(), c.isdigit(), True].index(True) for c in characters
    ]
    return np.sqrt(
        normalized_histogram([min(ord(c), 128) for c in characters], 129)
        + normalized_histogram(char_classes, 4)
        + normalized_histogram([min(len(word), 16) - 1 for word in words], 16)
        + normalized_histogram(
            [xxhash.xxh64_intdigest(word) % 128 for word in words], 128
        )
        + [sum(a == b for a, b in pairwise(words)) / max(len(words), 1)]
        + [(len(words) - len(set(words))) / max(len(words), 1)]
        + [len(words) / 64, 1 / (len(words) + 1)]
    )


def reference_score(model, text):
    """Return a text's score, passage count and maximum attention weight, without batching."""
    words = (text or "").encode().split()
    passages = [[] for _ in range(max(-(-len(words) // 64), 1))]
    for n, word in enumerate(words):
        passages[n * len(passages) // len(words)].append(word)
    pooled, weights = 0, []
    for passage in passages:
        encoded = np.tanh(
            reference_features(passage) @ model["encoder"] + model["encoder_bias"]
        )
        gated = np.tanh(encoded @ model["content"]) / (
            1 + np.exp(-encoded @ model["gate"])
        )
        weights.append(np.exp(gated @ model["attention"]))
        pooled = pooled + weights[-1] * encoded
    logit = pooled / sum(weights) @ model["output"] + model["output_bias"][0]
    return 1 / (1 + np.exp(-logit)), len(passages), max(weights) / sum(weights)


def test_scores_match_reference(spark, spoiled, model):
    rows = spoiled[200:210] + EDGE_CASE_ROWS
    scored_df = score_quality(make_documents_df(spark, rows), model).drop("key_passage")
    assert_rows_equal(
        scored_df, [(doc_id, *reference_score(model, text)) for doc_id, text in rows]
    )


def test_attention_ties_resolve_to_first_passage(spark, model):
    uniform_model = model | {"attention": 0 * model["attention"]}
    scored_df = score_quality(
        make_documents_df(spark, [(1, "a b " * 128)]), uniform_model
    )
    assert_rows_equal(
        scored_df.select("passages", "key_passage", "key_attention"), [(4, 0, 0.25)]
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS, "score", "verdict"), model
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == pytest.approx(rows[1].score)
    assert rows[-1].passages == -(-60_000 // PASSAGE_WORDS)
    assert_rows_equal(score_quality(make_documents_df(spark, []), model), [])


def test_filter_preserves_columns_and_duplicate_rows(spark, spoiled, model):
    docs_df = make_documents_df(spark, spoiled[200:202] * 2, "score")
    assert_rows_equal(filter_by_quality(docs_df, model), [(*spoiled[200], "extra")] * 2)


def test_score_is_one_half_without_training_data(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert_rows_equal(
        score_quality(make_documents_df(spark, [(1, "a")]), untrained_model).select(
            "score"
        ),
        [(0.5,)],
    )


@pytest.mark.parametrize(
    "bounds, drawn", [((7, 1000), 7), ((1000, 59), 5), ((1000, 9), 0)]
)
def test_training_sample_is_bounded_and_deterministic(spark, spoiled, bounds, drawn):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(1000)])
    first, second = (
        sorted(
            quality.sample_labelled_documents(
                make_documents_df(spark, rows), labels_df, *bounds, seed=0
            ).collect()
        )
        for rows in (spoiled[:30], spoiled[29::-1] * 2)
    )
    assert len(first) == drawn and first == second


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    held_out_df = (
        jobs.classify_quality(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95
