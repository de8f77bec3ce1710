"""Tests for bit-plane scoring and hard negative mining, checked against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from freshet.llm import bit_planes, hard_negatives, jobs, sql
from freshet.llm.bit_planes import inner_products, pack_planes, subset_sums
from freshet.llm.hard_negatives import mine_hard_negatives
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    make_df,
)

VECTORS_SCHEMA = "vec_id bigint, label int, vector array<bigint>"
MAX_INT64 = 2**63 - 1


def reference_triplets(
    rows, anchors, num_positives=5, num_negatives=5, low=80, high=100
):
    for anchor_id, anchor_label, anchor_vector in anchors:
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for positive_key, positive_id, _ in [row for row in ranked if row[2]][
            :num_positives
        ]:
            band = [
                r
                for r in ranked
                if not r[2]
                and -low * positive_key <= -100 * r[0] <= -high * positive_key
            ]
            for rank, (negative_key, negative_id, _) in enumerate(
                band[:num_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, -positive_key, -negative_key


def test_lookup_table_contains_every_subset_sum():
    anchor = np.array([[3, -1, 4, 1, -5, 9, 2, 6]])
    expected = [
        sum(x for bit, x in enumerate(anchor[0]) if byte >> bit & 1)
        for byte in range(256)
    ]
    assert subset_sums(anchor).ravel().tolist() == expected


@pytest.mark.parametrize(
    "bits", [0, 1, 4, 5, 8, 10, 11, 13, 14, 26, 27, 28, 29, 30, 58, 59, 63]
)
def test_inner_products_are_exact_at_any_bit_width(bits):
    vectors = np.random.default_rng(bits).integers(-(2**bits), 2**bits, (40, 24))
    vectors[0], vectors[1], vectors[2] = -(2**bits), 2**bits - 1, 0
    planes = pack_planes(vectors)
    assert planes.shape == (bits + 1, 3, 40)
    exact = vectors[:9].astype(object) @ vectors.T.astype(object)
    assert (
        inner_products(planes, vectors[:9]) == exact.clip(-MAX_INT64, MAX_INT64)
    ).all()


def test_positive_and_negative_searches_score_each_row_once_for_single_label_block(
    monkeypatch,
):
    ids, row_counts = np.arange(50), []

    def record_row_count(planes, anchors):
        row_counts.append(planes.shape[2])
        return inner_products(planes, anchors)

    monkeypatch.setattr(bit_planes, "inner_products", record_row_count)
    anchor = pa.StructArray.from_arrays(
        [[45], [0], [[1] + [0] * 7], [[{"from": 0, "to": 47}]]],
        ["id", "label", "vector", "bands"],
    )
    batch = pa.record_batch(
        {
            "ids": [ids.tobytes()],
            "labels": [(ids % 5).tobytes()],
            "planes": [pack_planes(ids[:, None].repeat(8, axis=1)).tobytes()],
            "anchors": pa.ListArray.from_arrays([0, 1], anchor),
        }
    )
    results = [
        next(hard_negatives._search_tiles(8, same_label, 3, [batch]))
        for same_label in (True, False)
    ]
    assert [rows["vec_id"].to_pylist() for rows in results] == [
        [40, 35, 30],
        [47, 46, 44],
    ]
    assert row_counts == [10, 40]


@pytest.mark.parametrize("spread", [2, 300], ids=["many ties", "few ties"])
def test_triplets_match_brute_force_across_many_tiles(
    spark, monkeypatch, no_broadcasts, spread
):
    for name, size in {
        "_BLOCK_ANCHORS": 7,
        "_BLOCKS_PER_TILE": 2,
        "_SHARDS_PER_TILE": 1,
    }.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(spread)
    embeddings = [[rng.randint(-spread, spread) for _ in range(11)] for _ in range(400)]
    embeddings += embeddings[:1] * 200
    rows = [
        (n - 300, rng.choice([0, 0, 1, 2, 3]), vector)
        for n, vector in enumerate(embeddings)
    ]
    rows += [
        (1000, 8, embeddings[1]),
        (1020, 9, embeddings[2]),
        (1040, 9, [-x for x in embeddings[2]]),
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, rows).withColumns(
        dict.fromkeys(["shard", "bands"], lit(0))
    )
    actual = mine_hard_negatives(
        vectors, vectors.filter("vec_id % 20 = 0"), 4, 3, (70, 95), 50
    )
    anchors = [row for row in rows if row[0] % 20 == 0]
    assert_rows_equal(actual, reference_triplets(rows, anchors, 4, 3, 70, 95))
    assert "NestedLoop" not in get_executed_plan(actual)


def test_triplets_match_brute_force_when_most_shards_lack_anchor_label(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ANCHORS", 4)
    rng = random.Random(5)
    rows = [
        (n, rng.randrange(90), [rng.randint(-9, 40) for _ in range(5)])
        for n in range(300)
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    actual = mine_hard_negatives(
        vectors, vectors.filter("vec_id % 10 = 0"), shard_rows=15
    )
    assert_rows_equal(actual, reference_triplets(rows, rows[::10]))


def test_score_band_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1]),
        (1, 1, [99]),
        (2, 1, [0]),
        (3, 1, [-10]),
        (4, 2, [0]),
        (5, 2, [-9]),
    ]
    rows += [(score, 2, [score]) for score in (79, 80, 99, 100)]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    assert_rows_equal(
        mine_hard_negatives(vectors, vectors.filter("vec_id = 0")),
        [(0, 1, 1, 99, 99, 99), (0, 1, 2, 80, 99, 80), (0, 2, 1, 4, 0, 0)],
    )


def test_handles_nulls_duplicates_and_ragged_vectors(spark):
    valid_rows = [
        (0, 1, [2, 1]),
        (0, 2, [5]),
        (1, 1, [5]),
        (2, 2, [4, 1, 7]),
        (2, 2, [4, 1]),
    ]
    invalid_rows = [(None, 2, [5]), (4, None, [5]), (5, 2, None), (6, 2, [5, None])]
    vectors = make_df(spark, VECTORS_SCHEMA, [*valid_rows, (3, 2, []), *invalid_rows])
    anchors = make_df(
        spark, VECTORS_SCHEMA, [(0, 1, [2, 1, *[0] * 20]), valid_rows[1], *invalid_rows]
    )
    assert_rows_equal(
        mine_hard_negatives(vectors, anchors),
        [(0, 1, rank, 2, 10, 9) for rank in (1, 2)],
    )
    assert_rows_equal(mine_hard_negatives(vectors, anchors.limit(0)), [])
    assert_rows_equal(mine_hard_negatives(vectors.limit(0), anchors), [])
    with pytest.raises(ValueError, match="band"):
        mine_hard_negatives(vectors, anchors, band_percent=(90, 80))


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.find_hard_negatives(spark, sample), sample, sql.HARD_NEGATIVES
    )
