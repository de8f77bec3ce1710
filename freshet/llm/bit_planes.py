"""Exact inner products of integer vectors using lookup tables (the Method of Four Russians).

Candidates are stored as bit planes, with the same bit of eight components packed into one byte.
For each group of eight components, an anchor has a lookup table of all 256 subset sums. Indexing
the table with a packed byte gives the anchor's product with that plane and group. Shifting and
adding the planes then gives the full score without any multiplication.
"""

import numpy as np

GROUP_SIZE = 8

# Compute scores in chunks small enough to stay in the CPU cache.
_SCORES_PER_CHUNK = 2**16
_INT64_MAX = np.iinfo(np.int64).max


def pack_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors into two's complement bit planes indexed by (plane, group, row).

    The sign plane comes first, and the largest component determines the number of planes. The
    vector dimension must be a multiple of ``GROUP_SIZE``.
    """
    sign_bit = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length()
    bits = (
        (vectors.T >> plane & 1).astype(np.uint8) for plane in range(sign_bit, -1, -1)
    )
    return np.array([np.packbits(plane, axis=0, bitorder="little") for plane in bits])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build subset-sum lookup tables indexed by (group, byte, anchor).

    Each entry is the sum of the components selected by the byte's set bits.
    """
    components = anchors.T.reshape(-1, GROUP_SIZE, len(anchors))
    tables = np.zeros((len(components), 2**GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def _narrowest_int_type(max_abs: float) -> type:
    """Return the narrowest integer type that holds every value from -max_abs to max_abs."""
    return next(
        (t for t in (np.int16, np.int32, np.int64) if max_abs < np.iinfo(t).max), object
    )


def _plane_products(tables: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Return one bit plane's products, indexed by (candidate, anchor), with a lookup per group."""
    total = tables[0].take(plane[0], axis=0)
    for table, indices in zip(tables[1:], plane[1:], strict=True):
        total += table.take(indices, axis=0)
    return total


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return integer scores indexed by (anchor, candidate). No score equals the dtype's minimum.

    Sums use the narrowest dtype that can't overflow, usually 16 bits for a single plane's lookups.
    Scores that exceed 64 bits are computed exactly and then clipped to +/-(2^63 - 1).
    """
    max_l1_norm = np.abs(anchors.astype(np.float64)).sum(axis=1).max(initial=0)
    dtype = _narrowest_int_type(max_l1_norm * 2.0 ** len(planes))
    tables = subset_sums(anchors.astype(_narrowest_int_type(max_l1_norm)))
    scores = np.empty((len(anchors), planes.shape[2]), dtype)
    chunk_size = _SCORES_PER_CHUNK // len(anchors) + 1
    for start in range(0, planes.shape[2], chunk_size):
        sign_plane, *lower_planes = planes[:, :, start : start + chunk_size]
        total = -_plane_products(tables, sign_plane).astype(dtype)
        for plane in lower_planes:
            total <<= 1
            total += _plane_products(tables, plane)
        scores[:, start : start + chunk_size] = total.T
    return (
        scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        if dtype is object
        else scores
    )
