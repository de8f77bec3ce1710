"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-trees.

Identical fingerprints are deduplicated first. When the bits are split into ``radius + 1`` blocks,
any two fingerprints within the Hamming radius match on at least one block. Each fingerprint is
therefore assigned to one bucket per block, and only needs to be compared within its buckets.
Oversized buckets are split again on their remaining bits. Buckets are grouped into shards of
bounded size, and each shard is indexed with a BK-tree.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from freshet.llm.arrays import bounds_of, concat_ranges
from freshet.llm.bktree import build_tree, search_tree
from freshet.llm.components import label_components, relabel, reduce_to_stars
from freshet.llm.texts import hash_strings, split_words, make_text_udf
from freshet.operators.sizing import (
    broadcast_if_few_rows,
    materialize_lookup,
    enable_skew_join,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42

# Maximum number of fingerprints per bucket, and average number per shard.
BUCKET_LIMIT = 8192
_SHARD_SIZE = 1024
_PROBES_PER_SEARCH = 1024


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    offsets = bounds_of(word_counts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, np.sign(word_counts))
    first_word = concat_ranges(offsets[:-1], shingle_counts)
    text_end = np.repeat(offsets[1:], shingle_counts)
    columns = (
        words.take(pa.array(first_word + i, mask=first_word + i >= text_end))
        for i in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(
        *columns, pa.scalar(" ", words.type), null_handling="skip"
    )
    hashes = hash_strings(shingles, SHINGLE_SEED)
    non_empty = shingle_counts > 0
    starts = bounds_of(shingle_counts)[:-1][non_empty]
    threshold = shingle_counts[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(32):
        # Count two bit positions per pass, in the low and high 32 bits of each sum.
        bit_counts = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
        fingerprints[non_empty] |= ((bit_counts & 0xFFFF_FFFF) > threshold).astype(
            np.uint64
        ) << bit
        fingerprints[non_empty] |= ((bit_counts >> 32) > threshold).astype(
            np.uint64
        ) << (bit + 32)
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than one shingle is treated as a single shingle; a null text or one with
    no words has fingerprint zero.
    """
    fingerprint_udf = make_text_udf(
        "bigint", lambda: partial(_compute_fingerprints, shingle_words)
    )
    return fingerprint_udf(text.cast("string"))


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into blocks and return the mask ORed with each."""
    unset_bits = [
        bit for bit in (*(1 << n for n in range(63)), -(1 << 63)) if not mask & bit
    ]
    return [mask | sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> tuple[DataFrame, int]:
    """Return (``fingerprint``, ``bucket``) rows and their count.

    Any two fingerprints within ``radius`` share at least one bucket.
    """
    bucket_keys = ["mask", "bits"]
    pending, masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), {0}
    assignments, row_count = [], 0
    while masks:
        when_clauses = (
            f"WHEN {mask}L THEN array({'L, '.join(map(str, _refine_mask(mask, radius + 1)))}L)"
            for mask in sorted(masks)
        )
        entries = pending.selectExpr(
            "fingerprint", f"explode(CASE mask {' '.join(when_clauses)} END) AS mask"
        ).selectExpr("*", "fingerprint & mask AS bits")
        # A bucket with at most `radius` unmasked bits is tiny and can't be split further.
        is_oversized = f"count > {bucket_limit} AND bit_count(~mask) > {radius}"
        bucket_sizes, metrics = checkpoint_with_tally(
            entries.groupBy(*bucket_keys).count(),
            masks=f"collect_set(IF({is_oversized}, mask, NULL))",
            settled=f"coalesce(sum(IF({is_oversized}, 0, count)), 0)",
        )
        masks, row_count = set(metrics["masks"]), row_count + metrics["settled"]
        if masks:
            oversized_buckets = enable_skew_join(bucket_sizes.filter(is_oversized))
            pending = checkpoint(
                entries.join(oversized_buckets, bucket_keys, "semi")
                .drop("bits")
                .distinct()
            )
            entries = entries.join(oversized_buckets, bucket_keys, "anti")
        assignments.append(
            entries.selectExpr("fingerprint", "xxhash64(mask, bits) AS bucket")
        )
    return reduce(DataFrame.union, assignments), row_count


def _build_trees(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        trees = [build_tree(members.values.to_numpy()) for members in batch["members"]]
        serialized = pa.array(
            [np.concatenate(tree).tobytes() for tree in trees], pa.binary()
        )
        yield pa.record_batch({"shard": batch["shard"], "tree": serialized})


def _search_trees(radius: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for tree, probes in zip(batch["tree"], batch["probes"], strict=True):
            nodes, edges = np.split(np.frombuffer(tree.as_py(), np.int64), 2)
            pairs = search_tree(nodes, edges, probes.values.to_numpy(), radius)
            yield pa.record_batch(reduce_to_stars(*pairs))


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting distinct fingerprints within ``radius``.

    Each search emits only enough edges to connect its matches, so a dense cluster doesn't produce
    every pair. The trees are broadcast if their total node count is small enough; otherwise a
    regular join is used.
    """
    entries, node_count = _assign_buckets(fingerprints, radius, bucket_limit)
    shards = checkpoint(
        entries.groupBy(
            expr(f"pmod(bucket, {node_count // _SHARD_SIZE + 1}) AS shard")
        ).agg(expr("sort_array(collect_set(fingerprint)) AS members"))
    )
    trees = shards.mapInArrow(_build_trees, "shard bigint, tree binary")
    chunk_size = _PROBES_PER_SEARCH
    probes = shards.selectExpr(
        "shard",
        f"explode(transform(sequence(1, size(members), {chunk_size}), i -> slice(members, i, {chunk_size})))"
        " AS probes",
    )
    return probes.join(broadcast_if_few_rows(trees, node_count), "shard").mapInArrow(
        partial(_search_trees, radius), "source bigint, target bigint"
    )


def _assign_groups(df: DataFrame, radius: int) -> DataFrame:
    """Add each fingerprint's connected component as ``group``. Expects materialized input."""
    edges = link_fingerprints(checkpoint(df.select("fingerprint").distinct()), radius)
    return relabel(
        df.selectExpr("*", "fingerprint AS group"), "group", label_components(edges)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id in the connected component, where fingerprints are linked if
    their Hamming distance is at most ``max_distance``. Null and empty texts have fingerprint zero
    and are linked normally. Duplicate rows are preserved. Rows with null ids are linked too, but
    ``component_id`` is null only if every id in the component is null. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    grouped = checkpoint(
        _assign_groups(checkpoint(docs.select("doc_id", fingerprint)), max_distance)
    )
    component_ids = grouped.groupBy("group").agg(expr("min(doc_id) AS component_id"))
    return grouped.join(enable_skew_join(component_ids), "group").selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row from each group of near duplicates, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by a hash of
    ``text``. If both are equal, an arbitrary row is kept. Null and empty texts form one group.

    The lookup table holds only the keys of rows to drop. As long as it can be broadcast, text is
    shuffled only for exact duplicate rows.
    """
    row_key = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest) AS identity"
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    grouped = _assign_groups(
        checkpoint(docs.select(expr(row_key), fingerprint)), max_distance
    )
    key_counts = grouped.groupBy("group", "identity").count()
    canonical_keys = key_counts.groupBy("group").agg(expr("min(identity) AS keeper"))
    duplicate_keys, metrics = materialize_lookup(
        key_counts.join(enable_skew_join(canonical_keys), "group")
        .filter("identity != keeper OR count > 1")
        .selectExpr("identity", "identity = keeper AS one_stays"),
        repeated="count_if(one_stays)",
    )
    keyed_docs = docs.selectExpr(row_key, "struct(*) AS row")
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "anti")
    if metrics["repeated"]:
        row_number_expr = (
            "row_number() OVER (PARTITION BY identity ORDER BY identity) AS copy"
        )
        exact_duplicates = keyed_docs.join(
            duplicate_keys.filter("one_stays"), "identity", "semi"
        ).selectExpr("*", row_number_expr)
        deduplicated = deduplicated.union(
            exact_duplicates.filter("copy = 1").drop("copy")
        )
    return deduplicated.select("row.*")
