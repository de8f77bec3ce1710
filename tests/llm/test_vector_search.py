"""Tests for the pivot-distance index, compared with brute-force search."""

import math

import numpy as np
from pyspark.sql.functions import lit

from freshet.llm import jobs, sql, vector_search
from freshet.llm.vector_search import Shard, build_index, quantise, search_index
from tests.support import assert_matches_sql, assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in rows
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        )


def test_search_across_shards_and_blocks_with_ties_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(vector_search, "_BLOCKS_PER_TILE", 2)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (1500, 4)) * rng.integers(0, 5, (1500, 1))
    vectors[::3] = [12, 12, 0, -12]
    rows = list(enumerate(vectors.tolist(), -700))
    index = build_index(
        make_df(spark, VECTORS_SCHEMA, rows), pivots=8, sample_size=50, shard_bytes=8000
    )
    assert index.shards > 8
    result_df = search_index(index, make_df(spark, VECTORS_SCHEMA, rows[::20]), k=7)
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[::20], 7))


def test_bounds_prune_most_candidates_in_clustered_index(spark):
    rng = np.random.default_rng(1)
    centroids = rng.choice([-300, 300], (30, 16))
    vectors = centroids[rng.integers(30, size=3000)] + rng.integers(-20, 21, (3000, 16))
    rows = list(enumerate(vectors.tolist()))
    index = build_index(make_df(spark, VECTORS_SCHEMA, rows))
    shard = Shard(index.table.first().asDict(), index.pivots)
    top_k = shard.search(np.arange(20), vectors[:20], 10)
    assert top_k["vec_id"].to_pylist() == [
        n for _, _, n, _ in brute_force_top_k(rows, rows[:20], 10)
    ]
    assert shard.scored < 20 * len(rows) / 10


def test_top_k_from_earlier_shards_improves_pruning(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 5))
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    rows = list(enumerate(vectors.tolist()))
    query_ids = rng.permutation(30)
    index = build_index(make_df(spark, VECTORS_SCHEMA, rows), shard_bytes=20_000)
    top_k, baseline_scored, seeded_scored = None, 0, 0
    for row in index.table.collect():
        baseline_shard, seeded_shard = (
            Shard(row.asDict(), index.pivots) for _ in range(2)
        )
        baseline_shard.search(query_ids, vectors[query_ids], 10)
        top_k = seeded_shard.search(query_ids, vectors[query_ids], 10, top_k)
        baseline_scored = baseline_scored + baseline_shard.scored
        seeded_scored = seeded_scored + seeded_shard.scored
    expected = brute_force_top_k(rows, [rows[n] for n in query_ids], 10)
    assert top_k["vec_id"].to_pylist() == [n for _, _, n, _ in expected]
    assert seeded_scored < 0.75 * baseline_scored


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    rows = [(n, [large_value, n]) for n in (1, 2, 3)] + [
        (4, []),
        (5, [0, 1, 9]),
        (6, [-1]),
        (6, [-1]),
    ]
    invalid_rows = [(None, [1]), (7, None), (8, [1, None])]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows + invalid_rows).withColumns(
        {"shard": lit(1), "score": lit(1)}
    )
    assert_rows_equal(
        search_index(build_index(vectors_df), vectors_df),
        brute_force_top_k(rows, rows[:-1], 10),
    )


def test_scores_are_clamped_to_bigint_range(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [4]), (3, [-4])])
    result_df = search_index(build_index(vectors_df), vectors_df.filter("vec_id = 1"))
    assert_rows_equal(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    assert_rows_equal(search_index(build_index(empty_df), single_row_df), [])
    for queries_df in (empty_df, single_row_df):
        assert_rows_equal(search_index(build_index(single_row_df), queries_df), [])


def test_quantise_floors_values_and_drops_null_or_non_finite_vectors(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<float>", enumerate(embeddings)
    )
    assert_rows_equal(quantise(embeddings_df, 1024), [(0, [512, -1]), (1, [])])


def test_job_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        jobs.find_nearest_vectors(spark, sample), sample, sql.NEAREST_VECTORS
    )
