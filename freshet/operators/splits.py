"""Train/test splits based on a hash of each row's key.

Unlike random sampling, hashing is deterministic across row orderings and task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

TEST_FRACTION = Fraction(1, 5)
SEED = 42

# Each pass of the cutoff search resolves this many hash bits, until few enough rows remain to sort.
HISTOGRAM_BITS = 12
MAX_ROWS_TO_SORT = 100_000


def _hash_expr(keys: Sequence[str], *seeds: int) -> str:
    return f"xxhash64({', '.join([*map(str, seeds), *keys])})"


def _with_split_label(df: DataFrame, is_test: str) -> DataFrame:
    return df.withColumn("split", expr(f"IF({is_test}, 'test', 'train')"))


def split_stable(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, labelling about ``test_fraction`` of the rows 'test', each independently."""
    bucket = f"pmod({_hash_expr(keys, seed)}, {test_fraction.denominator})"
    return _with_split_label(df, f"{bucket} < {test_fraction.numerator}")


def _find_nth_smallest(hashes: DataFrame, rows: int, n: int) -> tuple[int, int]:
    """Find the ``n``-th smallest of ``rows`` ``(draw, tiebreak)`` pairs without a global sort."""
    shift = 64
    while rows > MAX_ROWS_TO_SORT and shift >= HISTOGRAM_BITS:
        shift -= HISTOGRAM_BITS
        leading_bits = f"shiftright(draw, {shift})"
        buckets, counts = zip(
            *sorted(hashes.groupBy(expr(leading_bits)).count().collect())
        )
        bucket_index = bisect_left(list(accumulate(counts)), n)
        n = n - sum(counts[:bucket_index])
        rows = counts[bucket_index]
        hashes = hashes.filter(f"{leading_bits} = {buckets[bucket_index]}")
    smallest = hashes.orderBy("draw", "tiebreak").limit(n)
    return tuple(smallest.selectExpr("max(struct(draw, tiebreak))").first()[0])


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    rows: int | None = None,
) -> DataFrame:
    """Add ``split``, labelling exactly ``test_fraction`` of the rows 'test', rounded up.

    ``keys`` must uniquely identify a row. The rows with the smallest hashes form the test set.
    Finding the cutoff takes a few scans of the key columns, so ``df`` should be materialized. The
    full rows are never shuffled. Passing the row count as ``rows`` saves a scan.
    """
    primary_hash = _hash_expr(keys, seed)
    tiebreak_hash = _hash_expr(keys, seed, seed)
    rows = df.count() if rows is None else rows
    test_count = math.ceil(rows * test_fraction)
    if test_count == 0:
        return _with_split_label(df, "false")
    hashes = df.selectExpr(f"{primary_hash} AS draw", f"{tiebreak_hash} AS tiebreak")
    cutoff, tiebreak_cutoff = _find_nth_smallest(hashes, rows, test_count)
    return _with_split_label(
        df,
        f"{primary_hash} < {cutoff} OR ({primary_hash} = {cutoff} AND {tiebreak_hash} <= {tiebreak_cutoff})",
    )
