"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for compact approximate counts.

Each count is quantised to its bit length, called its level, and the key is inserted once for every
level up to that. A lookup probes successive levels until one misses. It never underestimates the
level, and overestimates it about 2% of the time. All bits of an entry share one 64-bit cell, and a
key's levels occupy adjacent cells, so a lookup rarely incurs more than one cache miss.
"""

import numpy as np

from freshet.llm.arrays import splitmix64

BITS_PER_ENTRY = 10

# Probability that a probe matches an entry that was never inserted, given BITS_PER_ENTRY.
FALSE_POSITIVE_RATE = 0.02

_NUM_HASH_BITS = 5
_PATTERN_BITS = 13
_MAX_LEVEL = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return each count's level (its bit length): 0 for 0, 1 for 1, 2 for 2 or 3, and so on."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _bit_patterns() -> np.ndarray:
    hashes = splitmix64(np.arange(1, 2**_PATTERN_BITS + 1, dtype=np.uint64))
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_NUM_HASH_BITS)]
    )


_PATTERNS = _bit_patterns()
_LEVEL_MULTIPLIERS = splitmix64(np.arange(1, _MAX_LEVEL + 2, dtype=np.uint64)) | 1

# A filter with no entries. Every filter has this many padding cells after its valid start indices.
EMPTY_FILTER = np.zeros(_MAX_LEVEL + 1, np.uint64)


def _first_cell_index(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) * (size - len(EMPTY_FILTER)) >> 32


def _bit_masks(hashes: np.ndarray, level: int) -> np.ndarray:
    return _PATTERNS[
        (hashes * _LEVEL_MULTIPLIERS[level] >> 64 - _PATTERN_BITS).view(np.int64)
    ]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter's cells from distinct 64-bit keys, sized for a fixed false positive rate."""
    hashes = splitmix64(keys)
    levels = quantise(counts)
    cells = np.zeros(
        int(levels.sum()) * BITS_PER_ENTRY // 64 + len(EMPTY_FILTER), np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        hashes = hashes[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            cells[level:],
            _first_cell_index(hashes, len(cells)),
            _bit_masks(hashes, level),
        )
    return cells


def probe_levels(
    cells: np.ndarray,
    keys: np.ndarray,
    start: np.ndarray | int = 0,
    size: np.ndarray | None = None,
) -> np.ndarray:
    """Look up each key's level.

    If ``cells`` holds concatenated filters, ``start`` and ``size`` give the offset and length of
    each key's filter.
    """
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    hashes = splitmix64(keys)
    cell_idx = start + _first_cell_index(hashes, len(cells) if size is None else size)
    for level in range(1, _MAX_LEVEL + 1):
        masks = _bit_masks(hashes, level)
        hits = np.flatnonzero(cells[level:][cell_idx] & masks == masks)
        if not len(hits):
            break
        active_idx = active_idx[hits]
        hashes = hashes[hits]
        cell_idx = cell_idx[hits]
        levels[active_idx] = level
    return levels
