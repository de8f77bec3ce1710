"""Exact top-k search by inner product, over a pivot-distance index (iDistance; Jagadish, 2005).

Vectors are hash-partitioned evenly into shards, regardless of cluster. Each shard sorts its vectors
by nearest pivot and distance to that pivot, and splits them into annuli. The triangle inequality
gives a lower bound on the distance from a query to an annulus, and so an upper bound on its scores.
A query scans annuli in descending order of that bound, and stops once none can beat its k-th score.
The running top-k is carried across the shards of a task, so later shards start with a tighter
pruning threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.llm.arrays import run_indices, concat_ranges, run_starts
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint

_ANNULUS_SIZE = 128
_QUERIES_PER_BLOCK = 1024
_SHARDS_PER_TILE, _BLOCKS_PER_TILE = 16, 64
_KMEANS_ITERATIONS = 8
_INT64_INFO = np.iinfo(np.int64)

# Score bounds are padded by this fraction of the squared norms, far more than any rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """A sharded index: a ``table`` with one row per shard, the shard count and shared pivots."""

    table: DataFrame
    shards: int
    pivots: np.ndarray


def quantise(embeddings: DataFrame, scale: int, *passthrough_cols: str) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Embeddings that are null or contain a null, NaN or infinity are dropped. Other columns are kept
    only if listed in ``passthrough_cols``.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    return embeddings.filter(is_finite).selectExpr(
        "vec_id",
        *passthrough_cols,
        f"transform(embedding, x -> floor({scale:d} * double(x))) AS vector",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to matrix rows, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(squared, 0))


def _choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return the k-means centroids of a sample, seeded by farthest-first traversal."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample.astype(np.float64)
    seeds = [0]
    min_sq_dist = np.full(len(sample), np.inf)
    while (
        min_sq_dist := np.minimum(
            min_sq_dist, _squared_norms(sample - sample[seeds[-1]])
        )
    ).any():
        if len(seeds) == max_pivots:
            break
        seeds.append(min_sq_dist.argmax())
    pivots = sample[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _index_shard(pivots: np.ndarray, rows: pa.Table) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"], pivots.shape[1])
    distances = _pivot_distances(vectors, pivots)
    pivot = distances.argmin(axis=1)
    distance = distances.min(axis=1)
    order = np.lexsort((ids, distance, pivot))
    arrays = {"ids": ids, "vectors": vectors, "pivot": pivot, "distance": distance}
    serialized = {name: [array[order].tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": rows["shard"][:1], **serialized})


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_size: int = 4096,
    shard_bytes: int = 2**22,
) -> PivotIndex:
    """Build an index over all rows of ``vec_id`` and integer ``vector``.

    Only the pivots are fitted on a sample, of at most ``sample_size`` rows; they affect speed but
    not results. Rows with a null id, vector or component are dropped. Short vectors are
    zero-padded.
    """
    valid_df, stats = checkpoint_with_tally(
        _filter_valid_vectors(vectors).selectExpr(
            "*", "monotonically_increasing_id() AS row_no"
        ),
        rows="count(*)",
        width="greatest(max(size(vector)), 1)",
    )
    sample_filter = f"pmod(xxhash64(row_no), {max(stats['rows'], 1)}) < {sample_size:d}"
    sample = valid_df.filter(sample_filter).limit(sample_size).toArrow()
    centroids = _choose_pivots(_to_matrix(sample["vector"], stats["width"]), pivots)
    num_shards = stats["rows"] * 8 * (stats["width"] + 3) // shard_bytes + 1
    index_df = (
        valid_df.selectExpr(
            "vec_id", "vector", f"pmod(xxhash64(row_no), {num_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _index_shard(centroids, shard),
            "shard bigint, ids binary, vectors binary, pivot binary, distance binary",
        )
    )
    return PivotIndex(checkpoint(index_df), num_shards, centroids)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact scores, falling back to Python integers if float64 could lose precision."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    exact = queries.astype(object) @ vectors.T.astype(object)
    return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _keep_top_k(
    candidates: np.ndarray, num_queries: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` (query, id, score) columns, and its k-th score and id."""
    candidates = candidates[
        :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
    ]
    rank = concat_ranges(1, np.bincount(candidates[0]))
    kth_score = np.full(num_queries, _INT64_INFO.min)
    kth_id = np.full(num_queries, _INT64_INFO.max)
    full_queries, last_id, last_score = candidates[:, rank == k]
    kth_score[full_queries], kth_id[full_queries] = last_score, last_id
    return candidates[:, rank <= k], kth_score, kth_id


class Shard:
    """One row of the index, split into annuli. ``scored`` counts the inner products computed."""

    def __init__(self, row: dict[str, bytes], pivots: np.ndarray):
        self.pivots, self.scored = pivots, 0
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(
            len(self.ids), -1
        )
        pivot = np.frombuffer(row["pivot"], np.int64)
        distance = np.frombuffer(row["distance"])
        rank = concat_ranges(0, np.diff(run_starts(pivot), append=len(pivot)))
        self.starts = np.flatnonzero(rank % _ANNULUS_SIZE == 0)
        self.ends = np.append(self.starts[1:], len(pivot))
        self.pivot = pivot[self.starts]
        self.inner, self.outer = distance[self.starts], distance[self.ends - 1]
        self.longest = np.maximum.reduceat(_squared_norms(self.vectors), self.starts)

    def _ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return score upper bounds per query and annulus, using ``2 q.x = q.q + x.x - d^2``."""
        pivot_dist = _pivot_distances(queries, self.pivots)[:, self.pivot]
        min_dist = np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )
        sq_norm_sums = _squared_norms(queries)[:, None] + self.longest
        tolerance = (
            _BOUND_TOLERANCE * (sq_norm_sums + _squared_norms(self.pivots)[self.pivot])
            + 1
        )
        return np.maximum((sq_norm_sums - min_dist**2) / 2 + tolerance, _INT64_INFO.min)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        prior_top_k: pa.RecordBatch | None = None,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` rows from this shard and other shards' ``prior_top_k``.

        Annuli are scanned in rounds of doubling size.
        """
        upper_bounds = self._ceilings(queries)
        scan_rounds = np.frexp(np.argsort(np.argsort(-upper_bounds, axis=1), axis=1))[1]
        top_k = np.empty((3, 0), np.int64)
        if prior_top_k is not None:
            top_k = np.array([col.to_numpy() for col in prior_top_k.columns])
            order = query_ids.argsort()
            top_k[0] = order[query_ids[order].searchsorted(top_k[0])]
        top_k, kth_score, kth_id = _keep_top_k(top_k, len(queries), k)
        for round_idx in range(scan_rounds.max() + 1):
            scan_mask = (scan_rounds == round_idx) & (
                upper_bounds >= kth_score[:, None]
            )
            if not scan_mask.any():
                break
            candidates = [top_k]
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                active = np.flatnonzero(scan_mask[:, annulus])
                rows = slice(self.starts[annulus], self.ends[annulus])
                ids = self.ids[rows]
                scores = _inner_products(queries[active], self.vectors[rows])
                self.scored += scores.size
                wins_tie = (scores == kth_score[active, None]) & (
                    ids <= kth_id[active, None]
                )
                qualifies = (scores > kth_score[active, None]) | wins_tie
                query_idx, row_idx = np.nonzero(
                    qualifies & (ids != query_ids[active, None])
                )
                candidates.append(
                    np.array(
                        [active[query_idx], ids[row_idx], scores[query_idx, row_idx]]
                    )
                )
            top_k, kth_score, kth_id = _keep_top_k(
                np.concatenate(candidates, axis=1), len(queries), k
            )
        return pa.record_batch(
            [query_ids[top_k[0]], *top_k[1:]], ["query_id", "vec_id", "score"]
        )


def _search_shards(pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]):
    """Search each (shard, query block) pair, buffering the results of one band at a time."""
    pairs = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, band_pairs in groupby(pairs, lambda pair: pair["band"][0].as_py()):
        top_k: dict[int, pa.RecordBatch] = {}
        for pair in band_pairs:
            row = pair.drop_columns("queries").to_pylist()[0]
            ids, vectors = pair["queries"][0].values.flatten()
            block = row["block"]
            queries = _to_matrix(vectors, pivots.shape[1])
            top_k[block] = Shard(row, pivots).search(
                ids.to_numpy(), queries, k, top_k.get(block)
            )
        yield from top_k.values()


def search_index(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the top ``k`` indexed rows by inner product for each query (``vec_id``, ``vector``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; fewer rows if fewer exist.
    Ties go to the smaller id, and rows with the query's own id are skipped. Duplicate index rows
    are ranked separately; queries are deduplicated by id, keeping the smallest vector. Queries with
    nulls are dropped. Scores are clamped to the bigint range. Other columns are ignored, and an
    empty index or query table returns no rows.

    Queries are batched into blocks, which are joined to the shards in tiles of bounded size, so
    the search scales to any number of queries and shards.
    """
    unique_queries, stats = checkpoint_with_tally(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(expr("min(vector) AS vector")),
        rows="count(*)",
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = stats["rows"] // _QUERIES_PER_BLOCK + 1
    num_bands = math.ceil(num_blocks / _BLOCKS_PER_TILE)
    num_lanes = max(
        math.ceil(index.shards / _SHARDS_PER_TILE), min(index.shards, num_partitions)
    )
    blocks = (
        unique_queries.groupBy(expr(f"pmod(xxhash64(vec_id), {num_blocks}) AS block"))
        .agg(expr("collect_list(struct(vec_id, vector)) AS queries"))
        .selectExpr(
            "*",
            f"explode(sequence(0L, {num_lanes - 1}L)) AS lane",
            f"block % {num_bands} AS band",
        )
    )
    shards = index.table.selectExpr(
        "*",
        f"shard % {num_lanes} AS lane",
        f"explode(sequence(0L, {num_bands - 1}L)) AS band",
    )
    # Repartition explicitly: Spark sizes tasks by bytes, but a tile's cost is rows times queries.
    tile_keys = ["band", "lane"]
    shards, blocks = (
        df.repartition(min(num_lanes * num_bands, num_partitions), *tile_keys)
        for df in (shards, blocks)
    )
    candidates = shards.join(blocks.hint("merge"), tile_keys).mapInArrow(
        partial(_search_shards, index.pivots, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k:d}"
    )
