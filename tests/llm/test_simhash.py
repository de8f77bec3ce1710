"""Tests for SimHash, BK-trees and connected components, compared with brute-force results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from freshet.llm import jobs
from freshet.llm.bktree import build_tree, search_tree
from freshet.llm.components import label_components
from freshet.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash,
)
from freshet.operators.sizing import estimate_size_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_simhash,
    random_text,
)
from tests.support import assert_rows_equal, reference_connected_components, make_df


def signed(value):
    return value - (value >> 63 << 64)


def reference_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_hashes(rng, count):
    """Generate random seed hashes, plus variants within Hamming distance 3 of an earlier hash."""
    fingerprints = [rng.getrandbits(64) for _ in range(10)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(map(signed, set(fingerprints)))


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, reference_near_pairs(set(fingerprints), 2)
    )
    non_null_docs = [
        (n, value) for (n, _), value in zip(rows, fingerprints) if n is not None
    ]
    return [
        (
            n,
            f"{fingerprint:016x}",
            min(
                (m for m, value in non_null_docs if value in components[fingerprint]),
                default=None,
            ),
        )
        for (n, _), fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(spark, length):
    result_df = make_documents_df(spark, EDGE_CASE_ROWS[:-1]).select(
        simhash(col("text"), length)
    )
    assert_rows_equal(
        result_df,
        [(signed(reference_simhash(text, length)),) for _, text in EDGE_CASE_ROWS[:-1]],
    )


@pytest.mark.parametrize("radius", [0, 2, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_hashes(random.Random(5), 300)
    nodes, edges = build_tree(np.array(fingerprints))
    parent, distance = np.divmod(edges[1:], 65)
    assert (
        np.bitwise_count((nodes[1:] ^ nodes[parent]).view(np.uint64)) == distance
    ).all()
    pairs = zip(*search_tree(nodes, edges, np.array(fingerprints), radius))
    assert sorted((a, b) for a, b in pairs if a < b) == reference_near_pairs(
        fingerprints, radius
    )


@pytest.mark.parametrize("radius, bucket_limit", [(3, 8192), (2, 40)])
def test_preserves_connectivity_across_shards_and_oversized_buckets(
    spark, no_broadcasts, radius, bucket_limit
):
    fingerprints = generate_clustered_hashes(random.Random(6), 900)
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), radius, bucket_limit
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, radius)
    )


def test_contraction_labels_chain_star_and_small_components(spark):
    star_edges = [(1000, n) for n in range(1001, 1200)]
    edges = [*pairwise(range(200)), *star_edges, (-1, -2), (-2, -1), (7, 7)]
    edges_df = make_df(spark, "source bigint, target bigint", edges)
    labels = dict(label_components(edges_df, links_per_task=60).collect())
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labels) == len(components) - 3
    assert all(
        label in components[node] and label not in labels
        for node, label in labels.items()
    )


def test_contraction_converges_over_many_iterations(spark):
    chain_df = spark.range(3000).selectExpr("id AS source", "id + 1 AS target")
    labels_df = label_components(chain_df, links_per_task=1)
    assert_rows_equal(
        labels_df.selectExpr("count(DISTINCT node)", "count(DISTINCT label)"),
        [(3000, 1)],
    )
    assert estimate_size_bytes(labels_df).bit_length() <= 512


def test_groups_near_duplicates_and_edge_case_rows(spark):
    rng = random.Random(7)
    texts = [random_text(rng, 600) for _ in range(5)]
    rows = [
        (100 - n, f"{texts[n % 5]} {random_text(rng, n // 10)}") for n in range(60)
    ] + EDGE_CASE_ROWS
    expected = reference_groups(rows)
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    assert_rows_equal(
        group_near_duplicates(make_documents_df(spark, rows, "group", "fingerprint")),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [(2, "A  b"), (2, "c"), (None, "d"), (5, None)]
    duplicates = [(3, "a b"), (2, "A  b"), (None, "a b"), (6, "")]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, duplicates + expected, "identity", "row")
    )
    assert_rows_equal(deduped_df, [(*row, "extra", "extra") for row in expected])


def test_handles_empty_input(spark):
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, [])), [])


def test_job_matches_reference_on_sample_data(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(jobs.find_near_duplicates(spark, sample), reference_groups(rows))
