"""Hard negative mining for contrastive training on labelled integer vectors.

A negative is most informative when it scores nearly as high as a positive. One that scores higher
is more likely mislabelled. Mining therefore first finds each anchor's top positives, then, for each
positive, the top rows with other labels within a score band just below the positive's score.

Both searches are exact. Rows are hash-partitioned evenly into shards, regardless of label, and
stored as bit planes. Anchors are grouped into blocks and joined to the shards in tiles of bounded
size, and the scoring step emits only each anchor's top-k rows per shard. Anchors are sorted by
label before being split into blocks, and a search skips rows that are ineligible for every anchor
in a block. Together, the two searches therefore score each row about once per anchor.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.llm import bit_planes
from freshet.llm.arrays import run_indices, concat_ranges
from freshet.llm.binary import pack_fixed
from freshet.llm.texts import unpack_arrays
from freshet.operators.numbering import add_global_row_number
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

SHARD_ROWS = 4096
_BLOCK_ANCHORS = 256
_SHARDS_PER_TILE, _BLOCKS_PER_TILE = 64, 256
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class _CandidateIndex:
    """Sharded candidate vectors, padded to ``width``, with one ``table`` row per shard."""

    table: DataFrame
    shards: int
    width: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        "CAST(vector AS ARRAY<BIGINT>) AS vector",
    ).filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to a zero-padded matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_candidate_index(vectors: DataFrame, shard_rows: int) -> _CandidateIndex:
    valid_df, stats = checkpoint_with_tally(
        _filter_valid_vectors(vectors).selectExpr(
            "*", "monotonically_increasing_id() AS row_no"
        ),
        rows="count(*)",
        width="greatest(max(size(vector)), 1)",
    )
    num_shards = stats["rows"] // shard_rows + 1
    width = bit_planes.GROUP_SIZE * math.ceil(stats["width"] / bit_planes.GROUP_SIZE)

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        planes = bit_planes.pack_planes(_to_matrix(rows["vector"], width))
        ids, labels = (
            pack_fixed(rows[name].to_numpy()) for name in ("vec_id", "label")
        )
        packed = {"ids": ids, "labels": labels, "planes": pack_fixed(planes.ravel())}
        return pa.table({"shard": rows["shard"][:1], **packed})

    shards_df = (
        valid_df.selectExpr(
            "* EXCEPT (row_no)", f"pmod(xxhash64(row_no), {num_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "shard bigint, ids binary, labels binary, planes binary"
        )
    )
    return _CandidateIndex(checkpoint(shards_df), num_shards, width)


def _top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores in ``mask``. Ties go to the first column."""
    sentinel = np.iinfo(scores.dtype).min
    rows = np.arange(len(scores))
    indices = []
    remaining = np.where(mask, scores, sentinel)
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        indices.append(
            np.array([rows, columns])[:, remaining[rows, columns] > sentinel]
        )
        remaining[rows, columns] = sentinel
    return tuple(np.concatenate(indices, axis=1))


def _top_k_per_band(
    scores: np.ndarray, eligible: np.ndarray, bands: pa.ListArray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band index, yield the indices of every anchor's top ``k`` scores in that band."""
    bounds = (
        pa.ListArray.from_arrays(bands.offsets, bound)
        for bound in bands.values.flatten()
    )
    band_counts = bands.value_lengths().to_numpy()[:, None]
    lower, upper = (_to_matrix(bound, band_counts.max()) for bound in bounds)
    has_band = np.arange(band_counts.max()) < band_counts

    # Few scores are high enough for any band, so compact those into a narrower matrix first.
    min_score = lower.min(axis=1, where=has_band, initial=_INT64_MAX, keepdims=True)
    is_candidate = eligible & (scores >= min_score)
    sizes = is_candidate.sum(axis=1, keepdims=True)
    is_filled = np.arange(sizes.max(initial=1)) < sizes
    columns = np.zeros(is_filled.shape, np.intp)
    columns[is_filled] = np.flatnonzero(is_candidate) % scores.shape[1]
    compact_scores = np.take_along_axis(scores, columns, axis=1)

    for band in range(band_counts.max()):
        in_band = (compact_scores >= lower[:, [band]]) & (
            compact_scores <= upper[:, [band]]
        )
        anchor_idx, compact_idx = _top_k(
            compact_scores, in_band & is_filled & has_band[:, [band]], k
        )
        yield anchor_idx, columns[anchor_idx, compact_idx]


def _search_tiles(
    width: int, same_label: bool, k: int, batches: Iterator[pa.RecordBatch]
):
    """Yield the top ``k`` rows per anchor and band for each (shard, anchor block) pair."""
    num_groups = width // bit_planes.GROUP_SIZE
    for pair in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ids = unpack_arrays(pair["ids"], np.int64)
        labels = unpack_arrays(pair["labels"], np.int64)
        planes = unpack_arrays(pair["planes"], np.uint8).reshape(
            -1, num_groups, len(ids)
        )
        anchor_ids, anchor_labels, vectors, bands = pair["anchors"][0].values.flatten()
        anchor_ids = anchor_ids.to_numpy()
        anchor_labels = anchor_labels.to_numpy()
        label_mask = ((labels == np.unique(anchor_labels)[:, None]) == same_label).any(
            axis=0
        )
        if not label_mask.any():
            continue
        ids = ids[label_mask]
        labels = labels[label_mask]
        planes = planes.compress(label_mask, axis=2)
        scores = bit_planes.inner_products(planes, _to_matrix(vectors, width))
        eligible = ((labels == anchor_labels[:, None]) == same_label) & (
            ids != anchor_ids[:, None]
        )
        for band, (anchor_idx, vec_idx) in enumerate(
            _top_k_per_band(scores, eligible, bands, k)
        ):
            hits = (
                anchor_ids[anchor_idx],
                np.full(len(vec_idx), band),
                ids[vec_idx],
                scores[anchor_idx, vec_idx],
            )
            yield pa.record_batch(
                list(np.array(hits)), ["anchor_id", "band", "vec_id", "score"]
            )


def _search_candidates(
    index: _CandidateIndex,
    anchors: DataFrame,
    num_blocks: int,
    same_label: bool,
    k: int,
) -> DataFrame:
    """Find the top ``k`` rows in each of an anchor's score ``bands``. Anchors need a ``block``.

    Returns ``anchor_id``, the ``band`` index, the 1-based ``rank``, ``vec_id`` and ``score``.
    """
    num_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_rows = math.ceil(num_blocks / _BLOCKS_PER_TILE)
    grid_cols = max(
        math.ceil(index.shards / _SHARDS_PER_TILE), min(index.shards, num_partitions)
    )
    blocks_df = (
        anchors.groupBy("block")
        .agg(expr("collect_list(struct(anchor_id, label, vector, bands)) AS anchors"))
        .selectExpr(
            "anchors",
            f"block % {grid_rows} AS y",
            f"explode(sequence(0L, {grid_cols - 1})) AS x",
        )
    )
    shards_df = index.table.selectExpr(
        "*", f"shard % {grid_cols} AS x", f"explode(sequence(0L, {grid_rows - 1})) AS y"
    )
    # Repartition explicitly: Spark would size tasks by bytes, but a tile costs rows times anchors.
    join_keys = ["x", "y"]
    shards_df, blocks_df = (
        df.repartition(min(grid_rows * grid_cols, num_partitions), *join_keys)
        for df in (shards_df, blocks_df)
    )
    hits_df = shards_df.join(blocks_df.hint("merge"), join_keys).mapInArrow(
        partial(_search_tiles, index.width, same_label, k),
        "anchor_id bigint, band bigint, vec_id bigint, score bigint",
    )
    rank_expr = "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, vec_id) AS rank"
    return hits_df.selectExpr("*", rank_expr).filter(f"rank <= {k:d}")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets for ``anchors`` from ``vectors``.

    Both inputs have ``vec_id``, ``label`` and ``vector`` columns. Labels and vector components are
    integers, and a row's score is its inner product with the anchor. Rows are ranked by descending
    score, with ties broken by the smaller id. An anchor's positives are the top ``num_positives``
    rows with the same label. Each positive is paired with the top ``num_negatives`` rows that have
    a different label and score within ``band_percent`` of the positive's score, bounds inclusive.
    If fewer rows qualify, all are returned. A positive with a score below zero has no negatives.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component are dropped, and short vectors are zero-padded.
    Rows with the anchor's own id are skipped. Other duplicate rows are ranked separately, but
    anchors are deduplicated by id, keeping the smallest (label, vector). Scores are clamped to the
    bigint range. Other columns are ignored, and empty input returns no rows.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= band_percent[0] <= band_percent[1] <= 100
    ):
        raise ValueError(
            "need a positive, a negative and a band between 0 and 100 percent"
        )
    index = _build_candidate_index(vectors, shard_rows)
    deduped_df = (
        _filter_valid_vectors(anchors)
        .groupBy(expr("vec_id AS anchor_id"))
        .agg(expr("min(struct(label, vector)) AS own"))
        .select("anchor_id", "own.*")
        .withColumn("vector", expr(f"slice(vector, 1, {index.width})"))
    )
    queries_df = add_global_row_number(
        deduped_df, "place", "label", "anchor_id"
    ).selectExpr("* EXCEPT (place)", f"place DIV {_BLOCK_ANCHORS} AS block")
    num_blocks = max(math.ceil(queries_df.count() / _BLOCK_ANCHORS), 1)
    unbounded_df = queries_df.selectExpr(
        "*", f"array(struct(-{_INT64_MAX}L, {_INT64_MAX}L)) AS bands"
    )
    positives_df = checkpoint(
        _search_candidates(index, unbounded_df, num_blocks, True, num_positives)
        .groupBy("anchor_id")
        .agg(expr("sort_array(collect_list(struct(rank, vec_id, score))) AS positives"))
    )
    lower, upper = (f"{percent:d}BD * p.score / 100" for percent in band_percent)
    bands_expr = f"transform(positives, p -> struct(bigint(ceil({lower})), bigint(floor({upper}))))"
    banded_df = queries_df.join(positives_df, "anchor_id").selectExpr(
        "*", f"{bands_expr} AS bands"
    )
    return (
        _search_candidates(index, banded_df, num_blocks, False, num_negatives)
        .join(positives_df, "anchor_id")
        .selectExpr(
            "anchor_id",
            "positives[band].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[band].score AS positive_score",
            "score AS negative_score",
        )
    )
