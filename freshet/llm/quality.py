"""Document quality scoring with attention-based multiple instance learning.

Each document is a bag of passages and is labelled only at the document level. The model learns
which passages determine the label, so one low-quality passage can lower the score of a long
document instead of being averaged out.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from freshet.llm.arrays import bounds_of, run_indices, concat_ranges, run_starts
from freshet.llm.attention import ForwardPass, Weights, fit_weights, init_weights
from freshet.llm.texts import (
    unpack_arrays,
    hash_strings,
    split_words,
    make_text_udf,
    utf8_bytes,
)
from freshet.session import checkpoint

PASSAGE_WORDS = 64
MIN_QUALITY_SCORE = 0.3

_BYTES, _LENGTHS, _WORD_BUCKETS = 129, 16, 128
_BYTE_CLASSES = np.array(
    [
        [c.isupper(), c.islower(), c.isdigit(), not c.isalnum()]
        for c in map(chr, range(128))
    ]
    + [[False, True, False, False]],
    float,
)
_NUM_FEATURES = _BYTES + _BYTE_CLASSES.shape[1] + _LENGTHS + _WORD_BUCKETS + 4
_STORAGE_DTYPE = np.dtype(np.float16)
_PREDICTION_SCHEMA = "score double, passages int, key_passage int, key_attention double"


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words; an empty
    text has one empty passage. The features are the relative frequencies of bytes, character
    classes, word lengths and hashed words, plus repetition and length metrics, all square-rooted.
    """
    words, word_counts = split_words(texts)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_idx = run_indices(word_counts)
    num_passages = int(bag_sizes.sum())
    passage_idx = (
        bounds_of(bag_sizes)[text_idx]
        + concat_ranges(0, word_counts) * bag_sizes[text_idx] // word_counts[text_idx]
    )

    def histogram(
        row_offsets: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_offsets + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, offsets = utf8_bytes(words)
    word_lengths = np.diff(offsets)
    encoded_words = words.dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    word_buckets = (hash_strings(encoded_words.dictionary) % _WORD_BUCKETS).astype(
        np.int64
    )[word_ids]
    byte_freqs = histogram(
        np.repeat(passage_idx * _BYTES, word_lengths), np.minimum(data, 128), _BYTES
    )
    keys = passage_idx << 32 | word_ids
    sorted_keys = np.sort(keys)
    passage_lengths = np.bincount(passage_idx, minlength=num_passages)
    run_counts = np.bincount(passage_idx[run_starts(keys)], minlength=num_passages)
    distinct_counts = np.bincount(
        sorted_keys[run_starts(sorted_keys)] >> 32, minlength=num_passages
    )
    features = np.column_stack(
        [
            byte_freqs,
            byte_freqs @ _BYTE_CLASSES,
            histogram(
                passage_idx * _LENGTHS, np.minimum(word_lengths, _LENGTHS) - 1, _LENGTHS
            ),
            histogram(passage_idx * _WORD_BUCKETS, word_buckets, _WORD_BUCKETS),
            (passage_lengths - run_counts) / np.maximum(passage_lengths, 1),
            (passage_lengths - distinct_counts) / np.maximum(passage_lengths, 1),
            passage_lengths / PASSAGE_WORDS,
            1 / (passage_lengths + 1),
        ]
    )
    return np.sqrt(features), bag_sizes


def _serialize_passages(texts: pa.Array) -> pa.Array:
    features, bag_sizes = encode_passages(texts)
    bags = np.split(features.astype(_STORAGE_DTYPE), bounds_of(bag_sizes)[1:-1])
    return pa.array([bag.tobytes() for bag in bags], pa.binary())


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int, seed: int
) -> DataFrame:
    """Sample labelled documents in hash order, up to ``max_documents`` and ``max_passages``.

    Returns the hash as ``draw``, the ``label``, the number of ``passages`` and their serialized
    features as ``bag``.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(quality) AS label"), expr(f"xxhash64(doc_id, {seed:d}) AS draw"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy("draw")
        .limit(max_documents)
    )
    encode_udf = make_text_udf("binary", lambda: _serialize_passages)
    bags = checkpoint(
        docs.selectExpr("doc_id", "string(text) AS text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "label", encode_udf("text").alias("bag"))
        .groupBy("draw", "label")
        .agg(expr("min(bag) AS bag"))
        .selectExpr(
            "*",
            f"octet_length(bag) DIV {_NUM_FEATURES * _STORAGE_DTYPE.itemsize} AS passages",
        )
    )
    within_limit = (
        bags.filter(f"passages <= {max_passages:d}")
        .selectExpr("draw", "sum(passages) OVER (ORDER BY draw) AS so_far")
        .filter(f"so_far <= {max_passages}")
    )
    return bags.join(broadcast(within_limit), "draw", "semi")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_passages: int = 60_000,
    steps: int = 600,
    seed: int = 0,
) -> Weights:
    """Train a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1.

    Training uses a hash-based sample of whole documents, capped at ``max_documents`` documents and
    ``max_passages`` passages in total. It runs in a single task, and only the weights are collected
    to the driver.

    Null ids and null labels are skipped. Duplicate ids count once, using the mean of their labels
    and one of their texts. With no labelled documents, the model scores every text 0.5.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        features = unpack_arrays(sample["bag"], _STORAGE_DTYPE).reshape(
            -1, _NUM_FEATURES
        )
        bag_sizes = sample["passages"].to_numpy()
        targets = sample["label"].to_numpy()
        weights = fit_weights(features, bag_sizes, targets, steps, seed)
        return pa.table(
            {"name": list(weights), "values": [w.ravel() for w in weights.values()]}
        )

    model = init_weights(_NUM_FEATURES, np.random.default_rng(seed))
    sample = sample_labelled_documents(
        docs, labels, max_documents, max_passages, seed
    ).groupBy(lit(True))
    for name, values in sample.applyInArrow(
        fit, "name string, values array<double>"
    ).collect():
        model[name] = np.reshape(values, model[name].shape)
    return model


def _predict_batch(model: Weights, texts: pa.Array) -> pa.Array:
    features, bag_sizes = encode_passages(texts)
    result = ForwardPass(model, features, bag_sizes)
    bag_starts = bounds_of(bag_sizes)[:-1]
    top_passage_idx = np.lexsort((-result.attention, result.bag))[bag_starts]
    columns = {
        "score": result.scores,
        "passages": bag_sizes.astype(np.int32),
        "key_passage": (top_passage_idx - bag_starts).astype(np.int32),
        "key_attention": result.attention[top_passage_idx],
    }
    return pa.record_batch(columns).to_struct_array()


def _prediction_column(model: Weights) -> Column:
    return make_text_udf(_PREDICTION_SCHEMA, lambda: partial(_predict_batch, model))(
        col("text").cast("string")
    )


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Score each (``doc_id``, ``text``) row using all of its passages, without a shuffle.

    Returns ``doc_id``, a ``score`` from 0 to 1, the number of ``passages``, the zero-based index of
    the passage with the highest attention weight (``key_passage``; the first on ties) and that
    weight (``key_attention``).

    A null or empty text is treated as one empty passage, and long texts are not truncated. Null ids
    and duplicate rows are scored normally. Other columns are ignored, and empty input returns no
    rows.
    """
    return docs.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, model: Weights, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, preserving all columns.

    A null text is scored as empty, and long texts are not truncated. Duplicate rows are either all
    kept or all dropped. Other columns may have any name or be null, and empty input returns no
    rows.
    """
    return docs.filter(_prediction_column(model)["score"] >= threshold)
